"""Regex patterns that find the end of an HTML element.

Nearly all elements are *plain*: shallowly nested, with block elements only where they are allowed,
and explicitly closed (except for table rows and cells). Descendants of a plain element are also
plain. The pattern for plain elements is conservative: it fails rather than risk a wrong match.

All other HTML must be preprocessed with `tag_walk.mark_ends`, which wraps each element's content
in a pair of *marks* with the same number. A mark is an end tag with a name that no page can use,
so it closes no element and is never treated as text.
"""

from pagemill.functions.tags import (
    COMMENT,
    TAG_NAME,
    RAW_ELEMENT,
    RAW_TEXT_TAGS,
    TAG_REST,
    VOID_TAGS,
    tag,
    up_to_tag,
    up_to_attribute,
)

# HTML element categories that determine which open elements a tag closes.
_CONTAINER = (
    "address|article|aside|blockquote|center|details|div|dl|fieldset|figure|footer|form|header|"
    "main|nav|ol|pre|section|ul"
)
HEADING = "h1|h2|h3|h4|h5|h6"
ROW_GROUP = "thead|tbody|tfoot"
_CELL = "td|th|caption"
_TABLE_PART = f"{_CELL}|tr|{ROW_GROUP}|colgroup"
# Table parts and list items, which are implicitly closed by the next one.
_PART = f"{_TABLE_PART}|li|dd|dt"
BLOCK = f"{_CONTAINER}|{HEADING}|{_PART}|table|p|hr"
# Matches after `<`: a table part that is implicitly closed before it has any content.
EMPTY_PART = "|".join(
    f"{tag(part)}{TAG_REST}<(?!{tag(child_tags)}){tag(_TABLE_PART)}"
    for part, child_tags in ((_CELL, "table"), ("tr", "td|th"), (ROW_GROUP, "tr|td|th"))
)

MARK_START = "</mark\0"
# An element is a *branch* if it or any descendant has multiple child nodes, otherwise a *chain*.
CHAIN_MARK, BRANCH_MARK, END_MARK = "c", "b", "e"
MARK = f"{MARK_START}[^>]*>"


def marked_content(group: str, mark_types: str = CHAIN_MARK + BRANCH_MARK) -> str:
    """Build a pattern for content marked with one of `mark_types`; `group` captures its number."""
    content = rf"[^<]*+(?:(?!{end_mark(group)})<[^<]*+)*+"
    return rf"{MARK_START}[{mark_types}](?<{group}>[0-9]++)>{content}"


def end_mark(group: str) -> str:
    """Build a pattern for the end mark whose number was captured in `group`."""
    return rf"{MARK_START}{END_MARK}\k<{group}>>"


def _start_tag_pattern(level: int) -> str:
    """Build a pattern for a start tag after its `<`.

    The `parts` and `blocks` groups are empty only if the element may contain table parts and
    block elements, respectively.
    """
    allows_parts = rf"(?=(?<parts{level}>(?={tag('table')})|.))"
    allows_blocks = rf"(?=(?<blocks{level}>(?={tag(f'table|{_CONTAINER}')})|.))"
    return rf"{allows_parts}{allows_blocks}(?<name{level}>{TAG_NAME}){TAG_REST}"


def _plain_content_pattern(level: int, deepest: int) -> str:
    """Build a pattern for the content between this level's `_start_tag_pattern` and its end tag."""
    end_tag = "</" + tag(rf"\k<name{level}>")
    # Only other table parts may appear between table cells.
    outside_cells = rf"(?=[^<]*+(?:</?{tag(_TABLE_PART)}|{end_tag}))"
    # A table part selectable by class or id must be a closed cell with no block elements.
    no_blocks = up_to_tag(f"/?{tag(BLOCK)}")
    text_cell = rf"(?<cell{level}>{tag('td|th')}){TAG_REST}{no_blocks}</{tag(rf'\k<cell{level}>')}"
    table_part = (
        rf"\k<parts{level}>(?<=<)(?>(?!{up_to_attribute('class|id')})|(?={text_cell}))"
        rf"(?>{tag(_CELL)}{TAG_REST}|/?{tag(_TABLE_PART)}{TAG_REST}{outside_cells})"
    )
    is_allowed = rf"(?!/)(?>\k<blocks{level}>(?<=<)|(?!{tag(BLOCK)}))"
    child = rf"{RAW_ELEMENT}(?:</[^>]*>)?+|{COMMENT}|{tag(VOID_TAGS)}{TAG_REST}|(?![A-Za-z])"
    if level < deepest:
        table_with_id = rf"(?={tag('table')}){up_to_attribute('id')}"
        is_nestable = rf"(?!{tag(f'{_PART}|body|html')}|{table_with_id})"
        content = _plain_content_pattern(level + 1, deepest)
        child += rf"|{is_nestable}{_start_tag_pattern(level + 1)}{content}</{TAG_REST}"
    # The backreference is zero-width only for a table, whose `parts` group is empty.
    start = rf"(?>(?!\k<parts{level}>(?<=>))|{outside_cells})"
    return rf"{start}[^<]*+(?:<(?>{table_part}|{is_allowed}(?>{child}))[^<]*+)*+(?={end_tag})"


START_TAG = rf"<(?>(?={tag(VOID_TAGS)})(?<void>)|(?={tag(RAW_TEXT_TAGS)})(?<raw>)|){_start_tag_pattern(0)}"
START_TAG_GROUPS = 5
# Matches after `START_TAG`: the content of a plain, unmarked element.
PLAIN_CONTENT = rf"(?>\k<void>|\k<raw>.*?(?=</{tag(r'\k<name0>')}|\z)|{_plain_content_pattern(0, deepest=6)})"
# Matches after `START_TAG`: the content of a marked or plain element.
CONTENT = rf"(?>(?!\k<void>){marked_content('end')}|{PLAIN_CONTENT})"
