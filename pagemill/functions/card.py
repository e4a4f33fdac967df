"""Column expressions that extract bill card fields from the `MARKUP` column.

Missing fields are null. The expressions are large and never change, so each is built once per
process and cached.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions import html_tables, markup, tags
from pagemill.functions.binding import let
from pagemill.functions.keys import find_key
from pagemill.functions.labels import label as label_value
from pagemill.functions.labels import label_entry
from pagemill.functions.text import empty_to_null, or_empty, strip, strip_to_null

# Column containing a card's inner HTML, either plain or annotated as described in `nesting`.
MARKUP = "card_markup"


@dataclass(frozen=True)
class ChildTable:
    """Definition of one of a bill's three child tables."""

    title: str
    css_class: str
    stored_as: str
    fields: tuple[str, ...]

    @property
    def column(self) -> str:
        """Name of the record column that holds this table's rows."""
        return self.title.lower()

    def cell_name(self, header: str = "") -> str:
        """Return the export column name for one of this table's headers."""
        return f"{self.title}.{header}"

    def pick_fields(self, row: Column) -> list[Column]:
        """Select a row's standard fields; the site's headers are the capitalised field names."""
        return [row[field.capitalize()].alias(field) for field in self.fields]


# Table definitions and selectors for the site's card markup.
SIGNERS = ChildTable(
    "Firmantes", "dp-firmantes", "bill_signers", ("firmante", "distrito", "bloque")
)
REFERRALS = ChildTable("Giros", "dp-giros-diputados", "bill_referrals", ("comision",))
STEPS = ChildTable(
    "Tramites",
    "dp-tramites",
    "bill_steps",
    ("camara", "movimiento", "fecha", "resultado"),
)
CHILD_TABLES = (SIGNERS, REFERRALS, STEPS)
_TABLE_STYLE = "table table-condensed table-striped"
_METADATA_CLASS = "dp-metadata"
_TITLE_CLASS = "dp-texto"
_LINK_CLASSES = "btn btn-info"
_LINK_ATTRIBUTE = r"[^\s/>=]*href[^\s/>=]*"
_SUMMARY_ID = r"sumario[\p{L}\p{N}_]"


@cache
def metadata() -> Column:
    """Extract the inner HTML of the metadata block."""
    return markup.first_inner_html(MARKUP, tags.has_class(_METADATA_CLASS))


@cache
def key_text() -> Column:
    """Extract the stripped text of the second metadata span, which should contain the key."""
    return strip(
        markup.extract_text(
            markup.first_inner_html(metadata(), tags.tag("span"), skip=1)
        )
    )


@cache
def key() -> Column:
    """Extract the bill key."""
    return find_key(key_text())


@cache
def bill_type() -> Column:
    """Extract the bill type from the card's heading, or null if it mixes text and markup."""
    return markup.sole_text(markup.first_inner_html(MARKUP, tags.tag("h4")))


@cache
def title() -> Column:
    """Extract the bill title, or null if it mixes text and markup."""
    return markup.sole_text(
        markup.first_inner_html(MARKUP, tags.has_class(_TITLE_CLASS))
    )


@cache
def link() -> Column:
    """Extract the URL of the card's first button."""
    button = markup.first_start_tag(MARKUP, tags.class_is(_LINK_CLASSES))
    return markup.attribute(button, _LINK_ATTRIBUTE)


@cache
def summary() -> Column:
    """Extract the stripped text of the summary block's first child node."""
    block = markup.first_inner_html(MARKUP, tags.id_matches(_SUMMARY_ID))
    return strip_to_null(markup.sole_text(F.get(markup.child_nodes(block), 0)))


@cache
def label_spans() -> Column:
    """Extract label-value pairs from well-formed metadata spans in page order, with duplicates."""
    pairs = or_empty(markup.labelled_values(metadata(), tags.tag("span")))
    valid_pairs = F.filter(pairs, lambda pair: F.isnotnull(pair[0]))
    return F.transform(valid_pairs, lambda pair: label_entry(pair[0], pair[1]))


@cache
def labels() -> Column:
    """Return entries deduplicated and sorted by label, keeping the last value of each."""

    def deduplicate_labels(reversed_entries: Column) -> Column:
        names = reversed_entries["etiqueta"]
        return F.filter(
            reversed_entries,
            lambda entry, i: F.array_position(names, entry["etiqueta"]) == i + 1,
        )

    return F.sort_array(let(F.reverse(label_spans()), deduplicate_labels))


@cache
def label(name: str) -> Column:
    """Return the stripped value of a label's last span, or null if it is blank or missing."""
    return label_value(name, label_spans())


@cache
def table_html(table: ChildTable) -> Column:
    """Extract the inner HTML of a child table, or null if the card does not contain it."""
    class_selector = tags.class_is(f"{table.css_class} {_TABLE_STYLE}")
    return markup.first_inner_html(
        MARKUP, tags.intersect_selectors(tags.tag("table"), class_selector)
    )


@cache
def all_table_html() -> Column:
    """Return an array of `table_html` for each child table, in `CHILD_TABLES` order."""
    return F.array(*map(table_html, CHILD_TABLES))


def read_grids(tables_col: str) -> Column:
    """Parse each table in an `all_table_html` column into a grid."""
    return F.array(
        *(
            html_tables.read_table(F.get(tables_col, i))
            for i in range(len(CHILD_TABLES))
        )
    )


@cache
def rows_of_grids(grids: str) -> Column:
    """Apply `by_header` to each grid in a `read_grids` column."""
    return F.transform(grids, by_header)


def read_rows_as_maps(html_col: str) -> Column:
    """Parse a column of table inner HTML into rows, each a map from header to cell text."""
    return let(html_tables.read_table(html_col), by_header)


def by_header(grid: Column) -> Column:
    """Convert grid rows to maps from header to cell text, keeping the leftmost duplicate header."""
    header = or_empty(grid["header"])
    names = F.array_distinct(F.array_remove(header, ""))

    def row_to_map(row: Column) -> Column:
        def get_cell(name: Column) -> Column:
            position = F.array_position(header, name).cast("int")
            return empty_to_null(F.try_element_at(row, position))

        return F.map_from_arrays(names, F.transform(names, get_cell))

    return F.transform(or_empty(grid["rows"]), row_to_map)
