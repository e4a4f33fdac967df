"""Convert bills between three formats: nested records, sheet rows and long-format cells.

On a sheet, a bill's n-th keyword, signer, referral and step share the row with `ord` n, and its
scalar values are at `ord` 0. The site's labels and table headers are not a fixed set, so a *sheet
row* stores its values in `cells`, a map keyed by cell name. Only the export pivots them to columns.
"""

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.binding import let, compute_once
from pagemill.functions.card import CHILD_TABLES, ChildTable
from pagemill.functions.keys import key_year
from pagemill.functions.labels import (
    CHAMBER,
    LAW,
    STATE,
    label,
    label_entry,
    stored_keywords,
)
from pagemill.functions.text import or_empty, strip_to_null
from pagemill.operators.joins import lookup

# The names of a record's fixed cells.
KEYWORD_CELL = "Palabra Clave"
TYPE_CELL = "Tipo de Proyecto"
TITLE_CELL = "Título"
FIXED_CELLS = {
    TYPE_CELL: "tipo",
    TITLE_CELL: "titulo",
    "Link": "link",
    "Sumario": "sumario",
}

_MAX_MISSING_ROWS = 10_000
_CHILD_TITLE = f"({'|'.join(table.title for table in CHILD_TABLES)})"
# Matches the start of any cell name that does not come from a label.
_RESERVED_CELL_PATTERN = "|".join(
    [rf"{name}\z" for name in (KEYWORD_CELL, *FIXED_CELLS)]
    + [rf"{table.title}\." for table in CHILD_TABLES]
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@cache
def aligned_cells() -> Column:
    """Return an array with one `cells` map for each of a record's sheet rows."""
    zipped_rows = F.arrays_zip(
        F.array(_scalar_cells()).alias("single"),
        "keywords",
        *(table.column for table in CHILD_TABLES),
    )

    def prefix_headers(row: Column, table: ChildTable) -> Column:
        prefix = F.lit(table.cell_name())
        return F.transform_keys(
            row[table.column], lambda header, _: F.concat(prefix, header)
        )

    def merge_cells(row: Column) -> Column:
        parts = [row["single"], *(prefix_headers(row, table) for table in CHILD_TABLES)]
        keyword = F.create_map(F.lit(KEYWORD_CELL), row["keywords"])
        return F.map_concat(
            keyword, *(F.coalesce(part, F.create_map()) for part in parts)
        )

    return F.transform(zipped_rows, merge_cells)


def records_to_sheet_rows(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each record into one sheet row per index of its longest array, without a shuffle."""
    rows = F.posexplode(aligned_cells()).alias("ord", "cells")
    return records.select("expediente", *keep_cols, rows)


def unpivot_cells(rows: DataFrame) -> DataFrame:
    """Explode each sheet row's `cells` map into one row per entry, keeping null values."""
    return rows.select(
        "expediente", "ord", F.explode("cells").alias("column_name", "cell")
    )


def nest_cells(cells: DataFrame) -> DataFrame:
    """Invert `unpivot_cells`. A cell with a null name creates its row but adds no map entry."""
    entries = F.collect_list(
        F.when(F.isnotnull("column_name"), F.struct("column_name", "cell"))
    )
    return cells.groupBy("expediente", "ord").agg(
        F.map_from_entries(entries).alias("cells")
    )


def child_cells(rows: DataFrame, table: ChildTable) -> DataFrame:
    """Deduplicate a stored child table and unpivot it to long-format cells, keeping null values."""
    value_cols = [
        F.col(name).alias(table.cell_name(name.capitalize())) for name in table.fields
    ]
    return rows.distinct().unpivot(
        ["expediente", "ord"], value_cols, "column_name", "cell"
    )


def build_stored_sheet_rows(
    bills: DataFrame, children: Iterable[DataFrame], selected_bills: DataFrame
) -> DataFrame:
    """Build fixed-schema sheet rows for the stored bills in `selected_bills`.

    `selected_bills` must have one row per bill; its extra columns are repeated on all of that
    bill's rows. A single aggregation on the bill key and `ord` replaces a chain of full outer joins
    and also removes duplicate rows.
    """
    keywords = bills.select(
        "expediente", F.posexplode(stored_keywords()).alias("ord", "keyword")
    )
    scalar_values = bills.select(
        "expediente",
        F.lit(0).alias("ord"),
        "tipo",
        "titulo",
        label(CHAMBER).alias("iniciado_en"),
        label(STATE).alias("estado"),
        label(LAW).alias("ley"),
        "link_url",
        "sumario",
    )
    combined = lookup(
        union_all([keywords, scalar_values, *children]), selected_bills, "expediente"
    )
    value_cols = combined.drop("expediente", "ord").columns
    # Range partitioning suits the aggregation as well as hashing and avoids the export's sort shuffle.
    return (
        combined.repartitionByRange("expediente", "ord")
        .groupBy("expediente", "ord")
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in value_cols))
    )


def child_rows_from_cells(
    bills: DataFrame, table: ChildTable, *keep_cols: str
) -> DataFrame:
    """Build a child table from each bill's non-empty `cells`, with one row per populated `ord`."""
    table_cells = F.filter(
        "cells", lambda item: item["column_name"].startswith(table.cell_name())
    )
    bill_cells = bills.select(
        "expediente", *keep_cols, compute_once(table_cells).alias("cells")
    )

    def extract_field(name: str) -> Column:
        key = F.struct("ord", F.lit(table.cell_name(name.capitalize())))
        matches = F.filter(
            "cells", lambda item: F.struct(item["ord"], item["column_name"]) == key
        )
        return F.get(matches, 0)["cell"].alias(name)

    rows = bill_cells.withColumn("ord", F.explode(F.array_distinct("cells.ord")))
    return rows.select(
        "expediente", "ord", *map(extract_field, table.fields), *keep_cols
    )


@cache
def content_cells() -> Column:
    """Return a record's stripped, non-blank cells, excluding keywords.

    Each element is a `struct<ord, column_name, cell>`.
    """

    def to_structs(cells: Column, index: Column) -> Column:
        return F.transform(
            F.map_entries(cells),
            lambda item: _cell_struct(index, item["key"], item["value"]),
        )

    def strip_cell(item: Column) -> Column:
        return _cell_struct(
            item["ord"], item["column_name"], strip_to_null(item["cell"])
        )

    def is_content(item: Column) -> Column:
        return F.isnotnull(item["cell"]) & (item["column_name"] != KEYWORD_CELL)

    cells = F.concat(
        F.flatten(F.transform(aligned_cells(), to_structs)), or_empty("other_cells")
    )
    return F.filter(F.transform(cells, strip_cell), is_content)


@cache
def is_placeholder() -> Column:
    """Return whether a record is a placeholder for a key whose record files were all corrupt."""
    return F.isnull("fetch_id") & F.isnull("other_cells") & (F.size("meta") == 0)


def records_from_cells(bills: DataFrame, *keep_cols: str) -> DataFrame:
    """Build records matching `schemas.RECORD` from each bill's array of non-empty `cells`.

    The array holds one `struct<ord, column_name, cell>` per cell. A null array produces a
    placeholder record. Child rows keep their `ord` as their index, with gaps padded by nulls. Cells
    whose `ord` is so large that padding would bloat the record go into `other_cells` instead.
    """

    def is_in_range(item: Column) -> Column:
        return item["ord"] < F.size("cells") + _MAX_MISSING_ROWS

    def find_cells(pattern: str) -> Column:
        return F.filter(
            or_empty("cells"), lambda item: item["column_name"].rlike(pattern)
        )

    def find_scalars(pattern: str) -> Column:
        return F.filter(find_cells(pattern), lambda item: item["ord"] == 0)

    def to_rows(cells: Column) -> Column:
        def build_row(position: Column) -> Column:
            row_cells = F.filter(cells, lambda item: item["ord"] == position)
            row_map = F.map_from_entries(F.transform(row_cells, _header_and_cell))
            return F.when(F.array_contains(cells["ord"], position), row_map)

        max_ord = F.array_max(F.filter(cells, is_in_range)["ord"])
        return or_empty(F.transform(F.sequence(F.lit(0), max_ord), build_row))

    tables = F.transform(
        F.array(*(find_cells(rf"\A{t.title}\.") for t in CHILD_TABLES)), to_rows
    )
    labels = find_scalars(rf"\A(?!{_RESERVED_CELL_PATTERN})")
    non_array_cells = find_cells(rf"\A(?!{KEYWORD_CELL}\z|{_CHILD_TITLE}\.)")
    overflow = F.filter(
        find_cells(rf"\A{_CHILD_TITLE}\."), lambda item: ~is_in_range(item)
    )
    other_cells = F.concat(
        F.filter(non_array_cells, lambda item: item["ord"] > 0), overflow
    )
    return bills.withColumn("tables", compute_once(tables)).select(
        "expediente",
        *keep_cols,
        F.sort_array(find_cells(rf"\A{KEYWORD_CELL}\z"))["cell"].alias("keywords"),
        *(
            F.get(find_scalars(rf"\A{cell}\z"), 0)["cell"].alias(field)
            for cell, field in FIXED_CELLS.items()
        ),
        F.transform(labels, lambda x: label_entry(x["column_name"], x["cell"])).alias(
            "meta"
        ),
        *(
            F.get("tables", index).alias(t.column)
            for index, t in enumerate(CHILD_TABLES)
        ),
        F.when(F.isnotnull("cells"), other_cells).alias("other_cells"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("int").alias("card_pos"),
        key_year().alias("anio"),
    )


@cache
def record_file_body() -> Column:
    """Serialise a record to the column-major JSON format used by record files."""

    def to_column_major(rows: Column) -> Column:
        names = F.array_distinct(F.flatten(F.transform(rows, F.map_keys)))
        row_labels = F.transform(
            rows, lambda _, i: F.format_string("('%s', %d)", "expediente", i)
        )

        def build_column(name: Column) -> Column:
            return F.map_from_arrays(
                row_labels, F.transform(rows, lambda row: row[name])
            )

        return F.map_from_arrays(
            F.transform(names, _to_record_file_cell_name),
            F.transform(names, build_column),
        )

    return F.to_json(let(aligned_cells(), to_column_major))


def _to_record_file_cell_name(cell_name: Column) -> Column:
    """Convert a name like `Firmantes.Bloque` to its record file form, `('Firmantes', 'Bloque')`."""
    return F.regexp_replace(cell_name, rf"(?s)\A{_CHILD_TITLE}\.(.*)", "('$1', '$2')")


def _cell_struct(position: Column, name: Column, value: Column) -> Column:
    stripped = strip_to_null(value)
    return F.struct(
        position.alias("ord"), name.alias("column_name"), stripped.alias("cell")
    )


def _header_and_cell(item: Column) -> Column:
    return F.struct(
        F.regexp_replace(item["column_name"], r"\A[^.]*\.", ""), item["cell"]
    )


def _scalar_cells() -> Column:
    """Return a map of the fixed cells and all labels whose names are not reserved."""
    labels = F.filter(
        "meta",
        lambda entry: ~entry["etiqueta"].rlike(rf"\A(?:{_RESERVED_CELL_PATTERN})"),
    )
    fixed_cells = F.map_from_arrays(
        F.lit(list(FIXED_CELLS)), F.array(*FIXED_CELLS.values())
    )
    return F.map_concat(fixed_cells, F.map_from_entries(labels))
