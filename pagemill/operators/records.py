"""Parse bill records from cards and convert them to and from the bill store's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions import card
from pagemill.functions.binding import compute_once
from pagemill.functions.card import CHILD_TABLES, ChildTable
from pagemill.functions.keys import key_year
from pagemill.schemas import OTHER_CELLS


def parse_records(cards: DataFrame) -> DataFrame:
    """Parse each card's HTML into the fields of `schemas.RECORD` and drop the HTML.

    Parsing is expensive, so filter the cards down to one per new bill first.
    """
    tables = F.col("_tables")
    fields = {
        "tipo": card.bill_type(),
        "titulo": card.title(),
        "link": card.link(),
        "sumario": card.summary(),
        "meta": card.labels(),
        **{table.column: tables[index] for index, table in enumerate(CHILD_TABLES)},
        "other_cells": F.array().cast(OTHER_CELLS),
        "anio": key_year(),
    }
    with_html = cards.withColumn("_tables", compute_once(card.all_table_html()))
    with_grids = with_html.withColumn("_tables", card.read_grids("_tables"))
    with_tables = with_grids.withColumn(
        "_tables", compute_once(card.rows_of_grids("_tables"))
    )
    return with_tables.withColumns(fields).drop("card_html", card.MARKUP, "_tables")


def summarise_records(records: DataFrame) -> DataFrame:
    """Return each record's scalar fields and keywords, with its label and child row counts."""

    def count_rows(table: ChildTable) -> Column:
        overflow = F.filter(
            "other_cells", lambda x: x["column_name"].startswith(table.cell_name())
        )
        n_overflow_rows = F.zeroifnull(F.array_size(F.array_distinct(overflow["ord"])))
        return F.size(F.array_compact(table.column)) + n_overflow_rows

    return records.select(
        "expediente",
        "anio",
        "keywords",
        "tipo",
        "titulo",
        "link",
        "sumario",
        F.size("meta").alias("n_labels"),
        count_rows(card.SIGNERS).alias("n_signers"),
        count_rows(card.REFERRALS).alias("n_referrals"),
        count_rows(card.STEPS).alias("n_steps"),
    )


def records_to_bills(records: DataFrame, as_of: str = "fetched_at") -> DataFrame:
    """Convert records to the `bills` schema. `stored_at` defaults to the card's fetch time."""
    return records.select(
        "expediente",
        F.col(as_of).alias("stored_at"),
        "tipo",
        "titulo",
        "meta",
        F.col("link").alias("link_url"),
        "sumario",
        "keywords",
    )


def records_to_child_tables(records: DataFrame) -> list[DataFrame]:
    """Explode the records' signers, referrals and steps into the stored child table schemas."""
    return [explode_child_rows(records, table, table.column) for table in CHILD_TABLES]


def explode_child_rows(
    bills: DataFrame, table: ChildTable, rows: Column | str, *keep_cols: str
) -> DataFrame:
    """Explode an array of header-to-cell maps into rows with `ord` and the table's fields."""
    exploded = bills.select(
        "expediente", *keep_cols, F.posexplode(rows).alias("ord", "_row")
    )
    non_null_rows = exploded.filter(F.isnotnull("_row"))
    return non_null_rows.select(
        "expediente", "ord", *table.pick_fields(F.col("_row")), *keep_cols
    )


def nest_child_rows(rows: DataFrame, table: ChildTable) -> DataFrame:
    """Collect each bill's stored child rows into a deduplicated array sorted by `ord`."""
    fields = [name for name in table.fields if name in rows.columns]
    nested_rows = F.sort_array(F.collect_set(F.struct("ord", *fields)))
    return rows.groupBy("expediente").agg(nested_rows.alias(table.column))
