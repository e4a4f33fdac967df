"""String cleaning and parsing functions.

Every function returns null for unparseable input, regardless of the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null placeholder used in legacy record files and sheets.
MISSING_TEXT = "None"

_YEAR = "(?:19|20)[0-9]{2}"


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract `group` from the first match; null (not an empty string) if nothing matches."""
    return F.get(all_matches(text, pattern, group), 0)


def all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract `group` from every match, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert an empty string to null."""
    # Unlike nullif, this references its argument once, so an expensive one is not evaluated twice.
    return F.get(F.array_remove(F.array(text), ""), 0)


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return strip_to_null(text).isNull()


def delete_breaks(text: Column | str) -> Column:
    """Remove line feeds and tabs."""
    return F.regexp_replace(text, r"[\n\t]+", "")


def escape_pattern(text: Column | str) -> Column:
    r"""Escape each of ``- ] \ ^ $ * .`` with a backslash."""
    return F.regexp_replace(text, r"[-\]\\^$*.]", r"\\$0")


def null_as_text(text: Column | str) -> Column:
    """Replace null with the `MISSING_TEXT` placeholder."""
    return F.coalesce(text, F.lit(MISSING_TEXT))


def text_as_null(text: Column | str) -> Column:
    """Replace the `MISSING_TEXT` placeholder with null; the inverse of `null_as_text`."""
    return F.nullif(text, F.lit(MISSING_TEXT))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, in order; null yields an empty array."""
    # Tokenize first, because lowercasing can expand a letter into a letter and a combining mark.
    joined = F.lower(F.concat_ws(" ", all_matches(text, r"\p{L}+")))
    return F.array_remove(F.split(joined, " "), "")


def parse_integer(text: Column | str) -> Column:
    """Parse the stripped text as an integer of one to nine digits."""
    return first_match(strip(text), r"\A[0-9]{1,9}\z").cast("int")


def parse_date(text: Column | str) -> Column:
    """Parse the stripped text as a valid dd/MM/yyyy or yyyy-MM-dd date in 1900-2099."""
    iso = F.regexp_replace(
        strip(text), rf"\A([0-9]{{2}})/([0-9]{{2}})/({_YEAR})\z", "$3-$2-$1"
    )
    return first_match(iso, rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z").try_cast("date")


def clean_items(items: Column | str) -> Column:
    """Strip items, drop blanks and deduplicate, preserving order; null yields an empty array."""
    stripped = F.array_compact(F.transform(items, strip_to_null))
    return or_empty(F.array_distinct(stripped))


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())
