"""Parse HTML tables into grids of cell text, following browser layout rules.

Omitted end tags are inferred, captions are ignored, nested tables are flattened into their parent
cell's text, and a spanning cell fills every position it covers. `thead` comes first and `tfoot`
last, regardless of source order.

This is the only extraction step that runs in Python: cell placement carries state across rows,
which is several times slower with array expressions. Spark locates the table first, so only the
table's HTML is sent to the Python workers, in Arrow batches.
"""

import re
import sys
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.text import WHITE_SPACE

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum spans allowed by the HTML standard.
_MAX_COLSPAN = 1000
_MAX_ROWSPAN = 65534
# Limit how many tables are held as Python objects, which use many times more memory than Arrow.
_TABLE_BATCH_SIZE = 256

_SECTION_TAGS = {"thead", "tbody", "tfoot", "caption", "colgroup"}
_SECTION_ORDER = {"thead": -1, "tfoot": 1}
_TAG = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>",
    re.DOTALL,
)
_SPAN = re.compile(r"""(?<![\w-])(colspan|rowspan)\s*=\s*["']?\s*\+?0*([0-9]{1,9})""")
_WHITESPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")
_STRING_LIST_TYPE = pa.list_(pa.string())
_TABLE_TYPE = pa.struct(
    {"header": _STRING_LIST_TYPE, "rows": pa.list_(_STRING_LIST_TYPE)}
)


def read_table(table_html: Column | str) -> Column:
    """Parse a table's inner HTML into `struct<header, rows>`, returning null for null input.

    The header and each row are arrays of cell text, with `''` for an empty cell and null where
    no cell covers the position. The header is null unless the first row has only `th` cells.
    """
    schema = "struct<header:array<string>,rows:array<array<string>>>"
    return F.arrow_udf(_read_tables, schema)(table_html)


def _read_tables(tables: pa.Array) -> pa.Array:
    encoded = tables.dictionary_encode()
    offsets = range(0, len(encoded.dictionary), _TABLE_BATCH_SIZE)
    batches = (
        encoded.dictionary.slice(offset, _TABLE_BATCH_SIZE) for offset in offsets
    )
    grids = [pa.array(map(_read, batch.to_pylist()), _TABLE_TYPE) for batch in batches]
    return pa.chunked_array(grids, _TABLE_TYPE).combine_chunks().take(encoded.indices)


def _read(html: str) -> dict:
    sections = _parse_sections(html)
    grid = [row for rows in sections for row in _build_grid(rows)]
    first_row = next((rows[0] for rows in sections if rows), [])
    if first_row and all(tag == "th" for tag, _, _ in first_row):
        return {"header": grid[0], "rows": grid[1:]}
    return {"header": None, "rows": grid}


def _parse_sections(html: str) -> list:
    """Parse HTML into sections of rows, where each cell is `(tag, attributes, text fragments)`."""
    sections = [[]]
    sort_keys = [0]
    row = None
    fragments = None
    depth = 0
    parts = _TAG.split(html)
    for is_end, tag, attributes, text in zip(
        parts[1::4], parts[2::4], parts[3::4], parts[4::4]
    ):
        tag = tag and tag.lower()
        if tag == "table":
            depth += -1 if is_end else 1
        elif depth == 0 and tag in ("td", "th"):
            fragments = None if is_end else []
            if not is_end:
                if row is None:
                    sections[-1].append(row := [])
                row.append((tag, attributes, fragments))
        elif depth == 0 and (tag == "tr" or tag in _SECTION_TAGS):
            row = fragments = None
            if tag != "tr":
                sections.append([])
                sort_keys.append(0 if is_end else _SECTION_ORDER.get(tag, 0))
            elif not is_end:
                sections[-1].append(row := [])
        if text and fragments is not None:
            fragments.append(unescape(text))
    return [
        sections[i] for i in sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
    ]


def _build_grid(rows: list) -> list:
    grid = [{} for _ in rows]
    for row_idx, cells in enumerate(rows):
        col_idx = 0
        for _, attributes, fragments in cells:
            while col_idx in grid[row_idx]:
                col_idx += 1
            spans = dict(_SPAN.findall(attributes.lower())) if attributes else {}
            colspan = min(int(spans.get("colspan", 1)) or 1, _MAX_COLSPAN)
            # A rowspan of zero extends to the end of the section.
            rowspan = min(int(spans.get("rowspan", 1)) or _MAX_ROWSPAN, _MAX_ROWSPAN)
            text = _WHITESPACE_RUN.sub(
                " ", "".join(fragments).replace("\n", "").replace("\t", "")
            ).strip(" ")
            for row in grid[row_idx : row_idx + rowspan]:
                row.update(dict.fromkeys(range(col_idx, col_idx + colspan), text))
    return [
        [row.get(col_idx) for col_idx in range(max(row, default=-1) + 1)]
        for row in grid
    ]
