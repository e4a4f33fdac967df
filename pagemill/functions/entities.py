"""Decode HTML character entities with built-in Spark functions."""

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store the named entities and their values in one NUL-delimited string, which is far cheaper in a
# query plan than a 2,000-entry map. Lookups scan from the end, so common names come last.
_ENTITIES_BY_PRIORITY = sorted(
    html5, key=lambda name: -name2codepoint.get(name.rstrip(";"), 0x110000)
)
_NAMED_ENTITIES = "".join(f"\0&{name}\0{html5[name]}" for name in _ENTITIES_BY_PRIORITY)
_SEMICOLON_OPTIONAL = "|".join(
    sorted((n for n in html5 if n[-1] != ";"), key=len, reverse=True)
)

# Browsers interpret numeric entities 128-159 as Windows-1252 bytes, not as control characters.
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)

_CODE_POINT_SQL = """
    try_cast(coalesce(
        conv(regexp_extract(piece, '[xX]0*([0-9A-Fa-f]{1,6});?$', 1), 16, 10), btrim(piece, '&#;')
    ) AS INT)
"""
_CHARACTER_SQL = f"""
    CASE WHEN number BETWEEN 128 AND 159 THEN substr('{_WINDOWS_1252}', number - 127, 1)
         WHEN number BETWEEN 1 AND {0xD7FF} OR number BETWEEN {0xE000} AND {0x10FFFF}
              THEN decode(unhex(lpad(hex(number), 8, '0')), 'UTF-32')
         ELSE '\N{REPLACEMENT CHARACTER}'
    END
"""
# The lookup string starts with a NUL, so an unknown name yields an empty string.
_ENTITY_LOOKUP_SQL = (
    "substring_index(substring_index(named, piece || chr(0), -1), chr(0), 1)"
)
_DECODE_PIECE_SQL = f"""
    CASE WHEN piece NOT LIKE '&%' OR piece = '&' THEN piece
         WHEN piece LIKE '&#%' THEN transform(array({_CODE_POINT_SQL}), number -> {_CHARACTER_SQL})[0]
         ELSE transform(array({_ENTITY_LOOKUP_SQL}), found -> IF(found = '', piece, found))[0]
    END
"""


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Replace named and numeric HTML entities with the corresponding characters.

    In an attribute, a named entity without a semicolon is not decoded when followed by a letter,
    a digit or `=`. This preserves URLs such as `?a=1&reg=2`.
    """
    lookahead = "(?![=A-Za-z0-9])" if in_attribute else ""
    entity_pattern = f"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z0-9]+;|(?:{_SEMICOLON_OPTIONAL}){lookahead})"
    tokens_sql = f"regexp_extract_all(encoded, '[^&]+|{entity_pattern}|&', 0)"
    decoded_sql = (
        f"array_join(transform({tokens_sql}, piece -> {_DECODE_PIECE_SQL}), '')"
    )
    decoder = F.expr(
        f"(encoded, named) -> IF(contains(encoded, '&'), {decoded_sql}, encoded)"
    )
    return F.get(
        F.call_function(
            "zip_with", F.array(text), F.array(F.lit(_NAMED_ENTITIES)), decoder
        ),
        0,
    )
