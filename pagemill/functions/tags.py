"""HTML token patterns and selectors for Spark's regex functions.

The patterns consume markup tag by tag, so text inside a comment, script or quoted attribute is
never mistaken for a tag. They use possessive quantifiers to avoid backtracking and stack overflows
on long pages.

A *selector* is a pattern that matches a start tag just after its `<`.
"""

import re

# HTML elements that have no content and no end tag.
VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
# HTML elements whose content is text, even where it looks like markup.
RAW_TEXT_TAGS = "script|style|textarea|title"

_QUOTED = r"""(?:"[^"]*"|'[^']*')"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*(?:\s*=\s*(?:{_QUOTED}|[^\s>]*))?[\s/]*"

TAG_NAME = r"[A-Za-z][^\s/>]*+"
TEXT = r"(?:[^<]+|<(?![A-Za-z/!?]))++"
# Match after `<`: a comment, and a `RAW_TEXT_TAGS` element up to its end tag or the end of input.
COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))|[!?][^>]*>"
RAW_ELEMENT = "(?i:{})".format(
    "|".join(
        rf"{name}[\s/>].*?(?=</{name}[\s/>]|\z)" for name in RAW_TEXT_TAGS.split("|")
    )
)
# The remainder of a tag, through its closing `>`.
TAG_REST = rf"(?>[^>=]*(?:=\s*{_QUOTED}?[^>=]*)*+)>"
# Matches after `<`: one token, which may contain `<` characters that do not start a tag.
TOKEN = rf"(?>/|{RAW_ELEMENT}|[A-Za-z]{TAG_REST}|{COMMENT}|)"


def tag(names: str) -> str:
    """Build a case-insensitive selector for any of the `|`-separated tag names."""
    return rf"(?i:{names})(?=[\s/>])"


def has_class(class_name: str) -> str:
    """Build a selector for elements whose class list contains `class_name`."""
    escaped = re.escape(class_name)
    quoted_value = "|".join(
        rf"{quote}(?:[^{quote}]*\s)??{escaped}[\s{quote}]" for quote in "\"'"
    )
    return rf"{up_to_attribute('class')}\s*=\s*(?:{quoted_value}|{escaped}[\s>])"


def class_is(classes: str) -> str:
    """Build a selector for elements whose class attribute equals the space-separated `classes`."""
    value = re.escape(classes)
    return rf"""{up_to_attribute("class")}\s*=\s*(?:"{value}"|'{value}')"""


def id_matches(pattern: str) -> str:
    """Build a selector for elements whose id starts with a match of `pattern`."""
    return rf"""{up_to_attribute("id")}\s*=\s*["']?(?:{pattern})"""


def id_is(value: str) -> str:
    """Build a selector for the element with the given id."""
    return id_matches(rf"""{re.escape(value)}["'\s>]""")


def intersect_selectors(selector: str, other: str) -> str:
    """Build a selector for elements that match both selectors."""
    return f"(?={selector}){other}"


def up_to_tag(selector: str, token: str = TOKEN) -> str:
    """Build a pattern for everything before the first tag that `selector` matches after its `<`."""
    return rf"(?>[^<]*)(?:<(?!{selector}){token}[^<]*)*+"


def up_to_attribute(name_pattern: str) -> str:
    """Build a selector that consumes a tag through the first matching attribute name."""
    attribute_name = rf"(?i:{name_pattern})(?=[\s/>=])"
    return rf"{TAG_NAME}[\s/]++(?:(?!{attribute_name}){_ATTRIBUTE})*+{attribute_name}"
