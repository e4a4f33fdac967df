"""Parse bill keys (`expediente`) and convert them to and from record file names.

A key is number-origin-year, as in `0123-D-2020`, or number/year, as in `12/2019`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.text import first_match

_ORIGIN = r"[\p{L}\p{N}_]++"
_DIGITS = r"\p{Nd}++"


def find_key(text: Column | str) -> Column:
    """Extract the key at the end of the text, or null if there is none."""
    return first_match(text, rf"(?<!\p{{Nd}}){_DIGITS}(?:-{_ORIGIN}-|/){_DIGITS}\z")


def key_number(key: Column | str = "expediente") -> Column:
    """Extract the key's number, or null if the key is invalid."""
    return first_match(key, rf"\A([0-9]+)(?:-{_ORIGIN}-|/)[0-9]+\z", 1).try_cast(
        "bigint"
    )


def key_origin(key: Column | str = "expediente") -> Column:
    """Extract the key's origin, or null if the key is invalid or in number/year format."""
    return first_match(key, rf"\A[0-9]+-({_ORIGIN})-[0-9]+\z", 1)


def key_year(key: Column | str = "expediente") -> Column:
    """Extract the key's year, or null if the key is invalid."""
    return first_match(key, rf"\A[0-9]+(?:-{_ORIGIN}-|/)([0-9]+)\z", 1).try_cast("int")


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash or backslash."""
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)


def key_of_file_name(name: Column | str) -> Column:
    """The key that a record file is named after; `12-2019.json` stands for `12/2019`."""
    stem = first_match(name, rf"\A({_DIGITS}-(?:{_ORIGIN}-)?{_DIGITS})\.json\z", 1)
    return F.regexp_replace(stem, r"\A([^-]+)-([^-]+)\z", "$1/$2")


def file_name_of_key(key: Column | str = "expediente") -> Column:
    """Return the record file name for a key."""
    return F.concat(F.translate(key, "/", "-"), F.lit(".json"))


def year_of_file_name(name: Column | str) -> Column:
    """Extract the digits before the `.json` suffix as a string, or null if there are none."""
    return first_match(name, r"(?<![0-9])([0-9]++)\.json\z", 1)
