"""Parse landed result pages from a parliament's bill search into a searchable bill store."""
