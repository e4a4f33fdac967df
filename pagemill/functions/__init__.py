"""Column expressions for text, keys, labels, and page and card markup."""
