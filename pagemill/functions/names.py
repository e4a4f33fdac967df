"""Name normalization and fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column | str) -> Column:
    """Normalize a name to uppercase, removing accents and non-letter characters."""
    # Spark has no built-in for Unicode decomposition.
    decompose = F.pandas_udf(lambda names: names.str.normalize("NFD"), "string")
    return F.upper(F.regexp_replace(decompose(name), r"\P{L}+", ""))


def edit_patterns(letters: Column | str) -> Column:
    """Return every variant of the string with one wildcard inserted or substituted for a letter.

    Two strings share a pattern if and only if their Levenshtein distance is at most 1, so an
    equi-join on the patterns finds exactly those pairs.
    """

    def wildcard_after(position: Column, n_replaced: int) -> Column:
        suffix = F.substr(letters, position + (1 + n_replaced))
        return F.concat(F.left(letters, position), F.lit("*"), suffix)

    def edits_at(position: Column) -> Column:
        return F.array(wildcard_after(position, 0), wildcard_after(position, 1))

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(0), F.length(letters)), edits_at))
    )
