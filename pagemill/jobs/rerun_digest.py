"""Detect changes between consecutive runs of the same parameter sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.text import or_empty
from pagemill.operators.cards import (
    CARD_KEY,
    CARD_ORDER,
    OBSERVATION_COLUMNS,
    add_card_html,
    extract_cards_outer,
)
from pagemill.operators.fetches import check_search_completeness
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import first_per_group
from pagemill.operators.records import parse_records
from pagemill.operators.reshape import content_cells
from pagemill.operators.sequences import GroupOrder
from pagemill.sinks.reports import publish_report
from pagemill.sources.tables import read_pages, read_table
from pagemill.workspace import materialize, create_scratch_dir


def write_rerun_digest(
    runs: DataFrame, pages: DataFrame, results_dir: str
) -> DataFrame:
    """Write the `rerun_digest` report of bills that are `new`, `gone` or `altered` in each run.

    Each run is compared with the previous run of the same sheet, using each bill's first card per
    run. `changed_cells` lists the columns that differ. A new or gone bill is flagged `in_doubt`
    if the run it is missing from did not fetch all its pages.
    """
    run_order = GroupOrder(["sheet_id"], ["started_at", "run_id"])
    run_history = materialize(
        run_order.previous(runs, F.col("run_id"), "previous_run_id")
    )
    observations = materialize(card_versions(pages))
    keyed_cards = observations.select(
        "run_id", *CARD_ORDER, "expediente", "version"
    ).dropna()
    cards = materialize(
        first_per_group(keyed_cards, ["run_id", "expediente"], CARD_ORDER)
    )

    next_runs = run_history.selectExpr(
        "previous_run_id AS run_id", "run_id AS next_run_id"
    )
    current = cards.selectExpr("run_id", "expediente", "version AS now")
    previous = lookup(cards, next_runs, "run_id").selectExpr(
        "next_run_id AS run_id", "expediente", "version AS before"
    )
    diffs = current.join(previous, ["run_id", "expediente"], "full").filter(
        "NOT now <=> before"
    )
    compared = _add_changed_cells(
        materialize(lookup(diffs, run_history, "run_id")), cards, pages
    )

    is_new = F.isnull("before")
    is_removed = F.isnull("now")
    missing_from = F.when(is_new, F.col("previous_run_id")).when(
        is_removed, F.col("run_id")
    )
    changes = compared.filter(is_new | is_removed | (F.size("changed_cells") > 0))
    searches = check_search_completeness(observations).withColumnRenamed(
        "run_id", "lacking"
    )
    completeness = searches.groupBy("lacking").agg(
        F.bool_and("is_complete").alias("is_complete")
    )
    report = lookup(
        changes.withColumn("lacking", missing_from), completeness, "lacking", how="left"
    ).select(
        *("run_id", "expediente", "sheet_id", "previous_run_id"),
        F.when(is_new, "new")
        .when(is_removed, "gone")
        .otherwise("altered")
        .alias("change"),
        "changed_cells",
        (F.isnotnull("lacking") & ~F.equal_null("is_complete", F.lit(True))).alias(
            "in_doubt"
        ),
    )
    return publish_report(report, results_dir, "rerun_digest")


def card_versions(pages: DataFrame) -> DataFrame:
    """Return `extract_cards_outer` rows with the card HTML replaced by its hash, `version`."""
    version = F.unhex(F.sha2("card_html", 256)).alias("version")
    return extract_cards_outer(pages).select(*OBSERVATION_COLUMNS, version)


def rerun_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `write_rerun_digest` on the runs and pages in `data_dir`."""
    runs = read_table(spark, data_dir, "harvest_runs")
    return write_rerun_digest(
        runs, read_pages(spark, data_dir), create_scratch_dir(spark, "results")
    )


def _add_changed_cells(
    diffs: DataFrame, cards: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add `changed_cells`. Only cards whose HTML differs are read and parsed, once per version."""
    modified = diffs.dropna(subset=["now", "before"])
    hashes = modified.select(
        F.explode(F.array("now", "before")).alias("version")
    ).distinct()
    versions = first_per_group(cards, ["version"], CARD_KEY).join(
        hashes, "version", "left_semi"
    )
    parsed = parse_records(add_card_html(materialize(versions), pages))
    records = parsed.withColumn("keywords", F.array().cast("array<string>"))
    cells = materialize(records.select("version", content_cells().alias("cells")))
    for side in ("now", "before"):
        diffs = lookup(diffs, cells.toDF(side, f"cells_{side}"), side, how="left")
    added = F.array_except("cells_now", "cells_before")
    removed = F.array_except("cells_before", "cells_now")
    changed_columns = F.array_union(added["column_name"], removed["column_name"])
    return diffs.withColumn("changed_cells", F.sort_array(or_empty(changed_columns)))
