"""Crawl health reports: planned searches, fetch progress and server failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.page import FAILED, GOOD
from pagemill.functions.text import strip
from pagemill.functions.times import seconds_between
from pagemill.operators.cards import OBSERVATION_COLUMNS, extract_cards_outer
from pagemill.operators.fetches import (
    FETCH_ORDER,
    PAGE_KEY_COLUMNS,
    SEARCH_KEY_COLUMNS,
    get_fetch_states,
    first_read,
    has_state,
    is_fetched_page,
    get_search_totals,
    state_counts,
    strip_keyword,
)
from pagemill.operators.joins import lookup
from pagemill.operators.sequences import GroupOrder
from pagemill.sources.sheets import get_keyword_cells
from pagemill.sources.tables import read_pages, read_tables
from pagemill.workspace import materialize

# Lower bounds, in seconds, of the buckets for the delay between consecutive requests.
REQUEST_DELAY_BUCKETS = (0, 1, 2, 5, 10, 60)


def plan_searches(params: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode each run's keyword cell into ordered searches with their fetched page counts.

    Empty and duplicate keywords are kept to reflect the sheet's actual contents. A run without
    keywords produces one search with an empty keyword.
    """
    keywords = F.transform(F.split(F.coalesce("form_text", F.lit("")), ","), strip)
    planned_searches = (
        runs.join(get_keyword_cells(params), "sheet_id", "left")
        .select("run_id", keywords.alias("items"))
        .select("run_id", "items", F.posexplode("items").alias("seq", "keyword"))
    )
    page_counts = (
        strip_keyword(pages)
        .groupBy(SEARCH_KEY_COLUMNS)
        .agg(F.count_distinct("page_no").alias("n_pages"))
    )
    return planned_searches.join(page_counts, SEARCH_KEY_COLUMNS, "left").select(
        "run_id",
        "seq",
        "keyword",
        (F.array_position("items", F.col("keyword")) <= F.col("seq")).alias(
            "is_repeat"
        ),
        F.zeroifnull("n_pages").alias("n_pages"),
    )


def report_searches(pages: DataFrame) -> DataFrame:
    """Summarise each search: total pages, pages read, fetch outcomes, and card and bill counts."""
    observations = materialize(
        extract_cards_outer(pages).select(OBSERVATION_COLUMNS).distinct()
    )
    result_counts = observations.groupBy(SEARCH_KEY_COLUMNS).agg(
        F.count("card_pos").alias("n_cards"),
        F.count_distinct("expediente").alias("n_keys"),
    )
    fetches = observations.filter(F.zeroifnull("card_pos") == 0)
    per_page = fetches.groupBy(PAGE_KEY_COLUMNS).agg(first_read(), *state_counts())
    count_columns = ["n_good", "n_failed", "n_broken"]
    progress = (
        lookup(per_page, get_search_totals(per_page), *SEARCH_KEY_COLUMNS)
        .groupBy(*SEARCH_KEY_COLUMNS, "total")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_if(is_fetched_page()).alias("pages_read"),
        )
    )
    is_complete = F.col("pages_read") == F.col("total")
    return progress.join(result_counts, SEARCH_KEY_COLUMNS).withColumn(
        "is_complete", is_complete
    )


def find_failure_streaks(pages: DataFrame) -> DataFrame:
    """Find streaks of consecutive pages whose first fetch failed, and count recoveries on retry."""
    per_page = (
        get_fetch_states(pages)
        .groupBy(PAGE_KEY_COLUMNS)
        .agg(
            F.min_by(has_state(FAILED), F.struct(*FETCH_ORDER)).alias("is_down"),
            F.min("fetched_at").alias("first_at"),
            F.bool_or(has_state(GOOD)).alias("recovered"),
        )
    )
    failed_pages = GroupOrder(SEARCH_KEY_COLUMNS, ["page_no"]).position(
        per_page.filter("is_down"), "position"
    )
    # Gaps and islands: page number minus position among failed pages is constant within a streak.
    streak_id = F.col("page_no") - F.col("position")
    return (
        failed_pages.groupBy(*SEARCH_KEY_COLUMNS, streak_id.alias("streak"))
        .agg(
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.count("*").alias("n_pages"),
            F.min("first_at").alias("started_at"),
            F.max("first_at").alias("ended_at"),
            F.count_if("recovered").alias("n_recovered"),
        )
        .drop("streak")
    )


def compute_failure_rate_by_delay(pages: DataFrame) -> DataFrame:
    """Compute the failure rate by request delay bucket and whether the previous request failed."""
    fetches = get_fetch_states(pages)
    outcomes = fetches.select("run_id", *FETCH_ORDER, has_state(FAILED).alias("failed"))
    request_order = GroupOrder(["run_id"], FETCH_ORDER)
    with_previous = request_order.previous(
        outcomes, F.struct("fetched_at", "failed"), "before"
    )
    delay = seconds_between(F.col("before.fetched_at"), F.col("fetched_at"))
    delay_bucket = F.greatest(
        *(F.when(delay >= start, start) for start in REQUEST_DELAY_BUCKETS)
    )
    return (
        with_previous.filter(F.isnotnull("before"))
        .groupBy(
            delay_bucket.alias("pause_from"),
            F.col("before.failed").alias("after_failure"),
        )
        .agg(F.count("*").alias("n_fetches"), F.count_if("failed").alias("n_failed"))
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_fetches"))
    )


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `plan_searches` on the sheets, runs and pages in `data_dir`."""
    params, runs, pages = read_tables(
        spark, data_dir, "search_params", "harvest_runs", "result_pages"
    )
    return plan_searches(params, runs, pages)


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `report_searches` on the pages in `data_dir`."""
    return report_searches(read_pages(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_failure_streaks` on the pages in `data_dir`."""
    return find_failure_streaks(read_pages(spark, data_dir))


def failure_by_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_failure_rate_by_delay` on the pages in `data_dir`."""
    return compute_failure_rate_by_delay(read_pages(spark, data_dir))
