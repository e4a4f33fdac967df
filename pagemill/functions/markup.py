"""Column expressions that extract elements and text from HTML using selectors from `tags`.

Each page field is an ordinary column expression, so a query only evaluates the fields it selects.
Selected elements must be plain or marked, as defined in `nesting`. Use `null_unless_plain` to
check whether the elements selected from raw HTML were plain.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.binding import let
from pagemill.functions.entities import decode_entities
from pagemill.functions.nesting import (
    BRANCH_MARK,
    CHAIN_MARK,
    CONTENT,
    EMPTY_PART,
    END_MARK,
    MARK_START,
    PLAIN_CONTENT,
    START_TAG,
    START_TAG_GROUPS,
    end_mark,
    marked_content,
)
from pagemill.functions.tags import (
    COMMENT,
    RAW_ELEMENT,
    RAW_TEXT_TAGS,
    TAG_REST,
    TEXT,
    VOID_TAGS,
    tag,
    up_to_tag,
    up_to_attribute,
)
from pagemill.functions.text import all_matches, first_match

# Unsupported content matches to the end of the input, which a closed element never reaches.
_CONTENT = rf"({CONTENT}|.*)"
# Lookahead variant that allows nested matches. Unsupported content ends the search.
_CONTENT_LOOKAHEAD = rf"(?=({CONTENT}|.*(?<refused>)))(?:\k<refused>.*)?"
_CONTENT_GROUP = START_TAG_GROUPS + 1
_END_TAGS = r"(?:</[^>]*>)*+"
# An unmatched end tag inside text closes nothing, so it does not split the text node.
_TEXT_CONTINUATION = rf"(?:(?!{MARK_START})</[^>]*>)++{TEXT}"
_TEXT_NODE = rf"{TEXT}(?:{_TEXT_CONTINUATION})*+"


def first_inner_html(html: Column | str, selector: str, skip: int = 0) -> Column:
    """Return the inner HTML of the first match after skipping `skip` matches, or null if none."""
    prefix = up_to_tag(selector)
    pattern = rf"(?s)\A{f'{prefix}<{TAG_REST}' * skip}{prefix}{START_TAG}{_CONTENT}"
    return first_match(html, pattern, _CONTENT_GROUP)


def all_inner_html(html: Column | str, selector: str, nested: bool = True) -> Column:
    """Return the inner HTML of every matching element, in document order.

    With `nested=False`, the content of a match is not scanned again, which halves the work when
    the matching elements make up most of the input.
    """
    content = _CONTENT_LOOKAHEAD if nested else _CONTENT
    return all_matches(
        html, rf"(?s)\G{up_to_tag(selector)}{START_TAG}{content}", _CONTENT_GROUP
    )


def null_unless_plain(html: str, inner_html: Column) -> Column:
    """Return the `inner_html` array selected from raw `html`; null if an element was not plain."""

    def validate_plain(fragments: Column) -> Column:
        reaches_end = F.col(html).endswith(F.try_element_at(fragments, F.lit(-1)))
        return F.when(reaches_end, None).otherwise(fragments)

    return let(inner_html, validate_plain)


def outermost_elements(html: Column | str, selector: str) -> Column:
    """Return the start tag and content of each match that is not nested in another match."""
    return all_matches(html, rf"(?s)\G{up_to_tag(selector)}({START_TAG}{_CONTENT})", 1)


def without_start_tag(element: Column | str) -> Column:
    """Return the inner HTML of an element from `outermost_elements`."""
    return F.regexp_replace(element, rf"\A<{TAG_REST}", "")


def first_start_tag(html: Column | str, selector: str) -> Column:
    """Return the start tag of the first matching element, or null if none matches."""
    return first_match(html, rf"(?s)\A{up_to_tag(selector)}(<{TAG_REST})", 1)


def child_nodes(html: Column | str) -> Column:
    """Return a fragment's top-level elements (without their end tags), text nodes and comments."""
    node = rf"{_TEXT_NODE}|<(?:{COMMENT})|{START_TAG}{_CONTENT}"
    return all_matches(html, rf"(?s)\G{_END_TAGS}({node})", 1)


def labelled_values(html: Column | str, selector: str) -> Column:
    """Return a [label, value] pair for each match with a leading child element and a second child.

    The pair is the `sole_text` of the first two child nodes. Only those two nodes are copied from
    a marked element, so this scales to thousands of nested matches.
    """
    element = rf"[A-Za-z]{TAG_REST}(?:{marked_content('child', CHAIN_MARK)})?+"
    node = rf"(?>{_TEXT_NODE}|<(?>{COMMENT}|{RAW_ELEMENT}|{element}))"
    separator = rf"(?:(?!{end_mark('end')}|{MARK_START}{BRANCH_MARK})</[^>]*>)*+"
    two_nodes = rf"{MARK_START}{BRANCH_MARK}(?<end>[0-9]++)>(?:{separator}{node}){{2}}"
    pattern = (
        rf"(?s)\G{up_to_tag(selector)}{START_TAG}(?=({two_nodes}|{PLAIN_CONTENT}|))"
    )

    def is_labelled(nodes: Column) -> Column:
        return (F.size(nodes) > 1) & F.get(nodes, 0).rlike(r"\A<[A-Za-z]")

    children = F.transform(all_matches(html, pattern, _CONTENT_GROUP), child_nodes)
    labelled = F.filter(children, is_labelled)
    return F.transform(
        labelled, lambda nodes: F.transform(F.slice(nodes, 1, 2), sole_text)
    )


def inner_html_at_path(fragments: Column, tag_names: Sequence[str]) -> Column:
    """Follow a path of child tag names from each fragment and return the matches' inner HTML."""

    def select_children(parents: Column, tag_pattern: Column) -> Column:
        children = F.flatten(
            F.transform(parents, lambda html: outermost_elements(html, "[A-Za-z]"))
        )
        matches = F.filter(children, lambda child: F.regexp_like(child, tag_pattern))
        return F.transform(matches, without_start_tag)

    path = F.lit([rf"\A<{tag(name)}" for name in tag_names])
    return F.aggregate(path, fragments, select_children)


def raw_attribute(element: Column | str, name_pattern: str) -> Column:
    """Return the undecoded value of the element's first attribute matching `name_pattern`."""
    value = r"""((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return first_match(
        element, rf"""\A<{up_to_attribute(name_pattern)}(?:\s*=\s*["']?{value})?""", 1
    )


def attribute(element: Column | str, name_pattern: str) -> Column:
    """Return the decoded value of the element's first attribute matching `name_pattern`."""
    return decode_entities(raw_attribute(element, name_pattern), in_attribute=True)


def extract_text(html: Column | str) -> Column:
    """Return all text in a fragment, with entities decoded."""
    raw_element = rf"({tag(RAW_TEXT_TAGS)}){TAG_REST}(.*?)(?=</{tag(r'\1')}|\z)"
    pattern = rf"(?s)<(?:{raw_element}|/?[A-Za-z]{TAG_REST}|{COMMENT})"
    return decode_entities(F.regexp_replace(html, pattern, "$2"))


def sole_text(html: Column | str) -> Column:
    """Return the decoded text if the fragment is one text node, bare or wrapped; otherwise null."""
    start_mark = rf"(?>{MARK_START}[^{END_MARK}][0-9]++>|(?<plain>))"
    unmatched = rf"(?:(?!\k<plain>|{MARK_START})</[^>]*>)*+"
    wrappers = rf"{_END_TAGS}(?:<(?!{tag(VOID_TAGS)}|{EMPTY_PART})[A-Za-z]{TAG_REST}{start_mark}{unmatched})*+"
    return extract_text(
        first_match(html, rf"\A{wrappers}((?:{TEXT}{unmatched})++){_END_TAGS}\z", 2)
    )
