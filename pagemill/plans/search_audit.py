"""Reconcile local and site search results to check whether the store can replace site searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.page import GOOD
from pagemill.functions.text import or_empty
from pagemill.operators.cards import OBSERVATION_COLUMNS, extract_cards_outer
from pagemill.operators.fetches import (
    check_search_completeness,
    has_state,
    filter_planned_pages,
)
from pagemill.operators.joins import lookup
from pagemill.operators.reshape import union_all
from pagemill.operators.search import find_failed_predicates, search_bills
from pagemill.sources.tables import read_child_tables, read_pages, read_tables
from pagemill.workspace import materialize

_SAVED_SEARCH_KEY = ["sheet_id", "keyword"]
_HIT_KEY = [*_SAVED_SEARCH_KEY, "expediente"]


def audit_searches(
    params: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    bills: DataFrame,
    *child_tables: DataFrame
) -> DataFrame:
    """Compare site and local hits for each sheet and keyword with a successfully fetched page.

    `status` is `unstored`, `both`, `site_only` or `local_only`. For a `site_only` bill,
    `failed_params` lists the form fields that the stored bill does not match. A `local_only` bill
    is flagged `in_doubt` if none of the corresponding site searches was fetched completely.
    """
    planned_pages = filter_planned_pages(params, runs, pages)
    observations = materialize(
        extract_cards_outer(planned_pages)
        .filter(has_state(GOOD))
        .select(OBSERVATION_COLUMNS)
    )
    run_sheets = runs.select("run_id", "sheet_id")
    audited_searches = materialize(
        lookup(check_search_completeness(observations), run_sheets, "run_id")
        .groupBy(_SAVED_SEARCH_KEY)
        .agg(F.bool_or("is_complete").alias("is_complete"))
    )
    site_hits = lookup(observations.dropna(subset="expediente"), run_sheets, "run_id")
    local_hits = search_bills(params, bills, *child_tables).withColumn(
        "keyword", F.explode("keywords")
    )
    sources = {"on_site": site_hits, "in_store": local_hits}
    all_hits = union_all(
        df.select(*_HIT_KEY, F.lit(1).alias(source)) for source, df in sources.items()
    )
    hits = (
        lookup(all_hits, audited_searches, *_SAVED_SEARCH_KEY)
        .groupBy(*_HIT_KEY, "is_complete")
        .agg(*((F.count(source) > 0).alias(source) for source in sources))
    )
    status = (
        F.when(F.isnull("is_stored"), "unstored")
        .when(~F.col("on_site"), "local_only")
        .when(~F.col("in_store"), "site_only")
        .otherwise("both")
    )
    stored_keys = bills.select("expediente", F.lit(True).alias("is_stored"))
    flagged_hits = materialize(lookup(hits, stored_keys, "expediente", how="left"))
    classified_hits = flagged_hits.withColumn("status", status)
    site_only_hits = classified_hits.filter("status = 'site_only'").select(_HIT_KEY)
    return classified_hits.join(
        find_failed_predicates(params, site_only_hits, bills, *child_tables),
        _HIT_KEY,
        "left",
    ).select(
        *_HIT_KEY,
        "status",
        or_empty("failed_params").alias("failed_params"),
        F.expr("status = 'local_only' AND NOT is_complete").alias("in_doubt"),
    )


def site_search_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `audit_searches` on the sheets, runs, pages and stored bills in `data_dir`."""
    params, runs, bills = read_tables(
        spark, data_dir, "search_params", "harvest_runs", "bills"
    )
    child_tables = read_child_tables(spark, data_dir)
    return audit_searches(
        params, runs, read_pages(spark, data_dir), bills, *child_tables
    )
