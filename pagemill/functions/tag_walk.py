"""Stack-based HTML tag walker that marks where each element ends.

The walker closes elements as a browser does. It handles arbitrary nesting depth and omitted,
unmatched or mismatched end tags, in time linear in the page length. It runs in Python on Arrow
batches and is a fallback for the few pages that the `nesting` pattern rejects.
"""

import re
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions import nesting
from pagemill.functions.nesting import (
    BRANCH_MARK,
    CHAIN_MARK,
    END_MARK,
    MARK,
    MARK_START,
)
from pagemill.functions.tags import (
    COMMENT,
    TAG_NAME,
    RAW_ELEMENT,
    TAG_REST,
    TEXT,
    VOID_TAGS,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    rf"({TEXT})|<(?:{RAW_ELEMENT}|(/?)({TAG_NAME}){TAG_REST}|{COMMENT}|[^>]*>?)".replace(
        r"\z", r"\Z"
    ),
    re.ASCII | re.DOTALL,
)
_VOIDS, _BLOCKS, _HEADINGS, _ROW_GROUPS = (
    frozenset(names.split("|"))
    for names in (VOID_TAGS, nesting.BLOCK, nesting.HEADING, nesting.ROW_GROUP)
)
# Sentinel for any block element; no real tag has this name.
_ANY_BLOCK = "#block"
# A table part closes every element open inside its nearest valid parent.
_PARENT_TAGS = {
    **dict.fromkeys(("td", "th"), ("tr", *_ROW_GROUPS, "table")),
    "tr": (*_ROW_GROUPS, "table"),
    **dict.fromkeys((*_ROW_GROUPS, "caption", "colgroup"), ("table",)),
}
# Maps a tag to (sibling tags it implicitly closes, scope boundaries that stop the search).
_SIBLINGS = {
    "table": (("table",), ("td", "th", "caption")),
    "li": (("li",), ("ul", "ol", "table")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", "table"))),
}


def mark_ends(html: Column | str) -> Column:
    """Insert the marks defined in `nesting` at the start and end of each element's content."""
    return F.arrow_udf(_mark_pages, "string")(html)


def as_written(html: Column | str) -> Column:
    """Remove all marks from the HTML."""
    return F.regexp_replace(html, MARK, "")


def _mark_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [html and _TagWalker().mark(html) for html in pages.to_pylist()], pa.string()
    )


class _Element:
    """An open element and the output index reserved for its start mark."""

    def __init__(self, names: tuple[str, ...], mark_index: int):
        self.names = names
        self.place = mark_index
        self.has_child = self.branches = self.ends_in_text = False


class _TagWalker:
    """Tracks open elements on a stack, indexing their depths by tag name to avoid stack scans."""

    def __init__(self):
        self._output: list[str] = []
        self._stack = [_Element((), 0)]
        self._depths = defaultdict(lambda: [0])

    def mark(self, html: str) -> str:
        """Return one page's HTML with marks inserted."""
        for token in _TOKEN.finditer(re.sub(MARK, "", html)):
            text, is_end_tag, name = token.groups()
            if name is None:
                self._add_child(token[0], is_text=bool(text))
            elif is_end_tag:
                self._end_tag(name.lower())
                self._output.append(token[0])
            else:
                self._start_tag(name.lower(), token[0])
        self._close_inside(0)
        return "".join(self._output)

    def _start_tag(self, name: str, source: str) -> None:
        if name in _PARENT_TAGS:
            self._close_for_part(name)
        elif name in _BLOCKS:
            if not (name in _SIBLINGS and self._close(*_SIBLINGS[name])):
                self._close(("p",), ("table",))
            if name in _HEADINGS and not _HEADINGS.isdisjoint(self._stack[-1].names):
                self._close(_HEADINGS, ())
        self._add_child(source, is_text=False)
        if name not in _VOIDS:
            names = (name, _ANY_BLOCK) if name in _BLOCKS else (name,)
            for alias in names:
                self._depths[alias].append(len(self._stack))
            self._stack.append(_Element(names, len(self._output)))
            self._output.append("")

    def _end_tag(self, name: str) -> None:
        if name in ("body", "html"):
            self._close_inside(0)
        elif name == "tr":
            self._close_for_part(name)
        elif name in _BLOCKS:
            self._close(_HEADINGS if name in _HEADINGS else (name,), ("table",))
        else:
            self._close((name,), (_ANY_BLOCK,))

    def _add_child(self, source: str, is_text: bool) -> None:
        parent = self._stack[-1]
        parent.branches |= parent.has_child and not (is_text and parent.ends_in_text)
        parent.has_child, parent.ends_in_text = True, is_text
        self._output.append(source)

    def _innermost(self, names: tuple | frozenset) -> int:
        return max((self._depths[name][-1] for name in names), default=0)

    def _close(self, names: tuple | frozenset, scope_boundaries: tuple) -> bool:
        """Close the innermost open element in `names` if it is in scope; return whether it was."""
        depth = self._innermost(names)
        in_scope = depth > 0 and depth >= self._innermost(scope_boundaries)
        if in_scope:
            self._close_inside(depth - 1)
        return in_scope

    def _close_for_part(self, name: str) -> None:
        if depth := self._innermost(_PARENT_TAGS[name]):
            self._close_inside(depth)

    def _close_inside(self, depth: int) -> None:
        if len(self._stack) == depth + 1:
            return
        mark_id = len(self._output)
        self._output.append(f"{MARK_START}{END_MARK}{mark_id}>")
        while len(self._stack) > depth + 1:
            element = self._stack.pop()
            for name in element.names:
                self._depths[name].pop()
            self._stack[-1].branches |= element.branches
            mark_type = BRANCH_MARK if element.branches else CHAIN_MARK
            self._output[element.place] = f"{MARK_START}{mark_type}{mark_id}>"
