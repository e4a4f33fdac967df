"""Detect source site changes during harvesting: pagination drift and card layout drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import card
from pagemill.functions.binding import compute_once
from pagemill.functions.card import CHILD_TABLES
from pagemill.functions.text import or_empty
from pagemill.functions.times import month_start
from pagemill.operators.cards import (
    extract_cards,
    deduplicate_cards,
    extract_cards_outer,
)
from pagemill.operators.fetches import SEARCH_KEY_COLUMNS
from pagemill.sources.tables import read_pages
from pagemill.workspace import materialize

_FIELD_SCHEMA = "struct<kind:string,field_name:string>"


def find_pagination_drift(pages: DataFrame) -> DataFrame:
    """Find bills listed on multiple pages of one search, meaning results shifted between fetches.

    `min_total` and `max_total` show whether the reported result count also changed.
    """
    return (
        extract_cards_outer(pages)
        .filter(F.isnotnull("expediente"))
        .groupBy(*SEARCH_KEY_COLUMNS, "expediente")
        .agg(
            F.sort_array(F.collect_set("page_no")).alias("pages"),
            F.min("stated_total").alias("min_total"),
            F.max("stated_total").alias("max_total"),
        )
        .filter(F.size("pages") > 1)
    )


def track_layout_drift(pages: DataFrame) -> DataFrame:
    """Compute the monthly share of cards that contain each label and child table header.

    `change` flags the months in which a field appeared or vanished.
    """
    month = month_start("fetched_at").alias("month")
    raw_cards = extract_cards(pages).withColumn(
        "tables", compute_once(card.all_table_html())
    )
    cards = deduplicate_cards(raw_cards, month, _extract_card_fields().alias("fields"))
    # Append a null sentinel field to each card so the same aggregation also counts total cards.
    fields = cards.select(
        "month", F.inline(F.array_append("fields", F.lit(None).cast(_FIELD_SCHEMA)))
    )
    counts = materialize(fields.groupBy("month", "kind", "field_name").count())

    # The collected month list and per-field count maps stay small: at most one entry per month.
    totals = counts.filter(F.isnull("kind"))
    months = totals.agg(
        F.sort_array(F.collect_list(F.struct("month", "count")))
    ).scalar()
    field_months = (
        counts.filter(F.isnotnull("kind"))
        .groupBy("kind", "field_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("seen")
        )
        .withColumn("months", months)
        .select("*", F.posexplode("months").alias("position", "all"))
    )
    counts_by_month = F.col("seen")
    count = F.zeroifnull(counts_by_month[F.col("all.month")])
    prev_month = F.get("months", F.col("position") - 1)["month"]
    prev_count = F.when(
        F.isnotnull(prev_month), F.zeroifnull(counts_by_month[prev_month])
    )
    change = F.when(
        (count > 0) != (prev_count > 0),
        F.when(count > 0, "appeared").otherwise("vanished"),
    )
    return field_months.select(
        "all.month",
        "kind",
        "field_name",
        count.alias("n_cards"),
        (count / F.col("all.count")).alias("share"),
        change.alias("change"),
    )


def pagination_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_pagination_drift` on the pages in `data_dir`."""
    return find_pagination_drift(read_pages(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `track_layout_drift` on the pages in `data_dir`."""
    return track_layout_drift(read_pages(spark, data_dir))


def _extract_card_fields() -> Column:
    """Return a card's distinct labels and child table headers, each tagged with its kind."""

    def tag_fields(kind: Column, names: Column) -> Column:
        return F.transform(names, lambda name: F.struct(kind, name).cast(_FIELD_SCHEMA))

    def extract_headers(title: Column, grid: Column) -> Column:
        return tag_fields(title, F.array_remove(or_empty(grid["header"]), ""))

    titles = F.lit([table.title for table in CHILD_TABLES])
    headers = F.zip_with(titles, card.read_grids("tables"), extract_headers)
    return F.array_union(
        tag_fields(F.lit("label"), card.label_spans()["etiqueta"]), F.flatten(headers)
    )
