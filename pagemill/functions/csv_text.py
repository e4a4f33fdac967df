"""Serialize and parse CSV with a dynamic schema, representing each row as an array of strings.

Null is written as an empty field and the empty string as a quoted empty field. Embedded quotes are
escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.text import all_matches, empty_to_null


def line(fields: Column | str) -> Column:
    """Serialize an array of strings as a newline-terminated CSV row."""

    def escape_field(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(field)

    return F.concat(
        F.array_join(F.transform(fields, escape_field), ",", ""), F.lit("\n")
    )


def split_csv_rows(text: Column | str) -> Column:
    """Split CSV text into rows in the format produced by `line`."""
    return all_matches(text, r'(?:[^"\n]++|"[^"]*+")*+\n')


def fields(row: Column | str) -> Column:
    """Parse a CSV row into an array of strings; the inverse of `line`."""

    def parse_field(field: Column) -> Column:
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        unquoted = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unquoted).otherwise(empty_to_null(field))

    return F.transform(
        all_matches(row, r'((?:[^",\n]++|"[^"]*+")*+)[,\n]', 1), parse_field
    )
