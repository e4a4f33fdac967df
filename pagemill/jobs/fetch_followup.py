"""Post-run jobs that write the failure log and refetch plan for the fetcher and its operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.page import FAILED, RESULTS_URL, page_url
from pagemill.functions.text import or_empty
from pagemill.operators.fetches import (
    FETCH_ORDER,
    PAGE_KEY_COLUMNS,
    SEARCH_KEY_COLUMNS,
    classify_fetches,
    first_read,
    has_state,
    get_landed_outcomes,
    get_search_totals,
    strip_keyword,
)
from pagemill.operators.reshape import union_all
from pagemill.sinks.failure_log import read_log_by_run, write_log_by_run
from pagemill.sinks.reports import publish_report
from pagemill.sinks.results import publishing
from pagemill.sources.sheets import get_sheet_keywords
from pagemill.sources.tables import read_pages, read_table, read_tables
from pagemill.workspace import materialize, create_scratch_dir

_PAGES_PER_BLOCK = 10_000


def log_failures(pages: DataFrame, results_dir: str) -> None:
    """Overwrite each run's log with the pages that returned a server error, even if retried."""
    with publishing(pages.sparkSession, results_dir) as run_dir:
        write_log_by_run(classify_fetches(pages).filter(has_state(FAILED)), run_dir)


def plan_refetch(
    params: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    results_dir: str,
    base_url: str = RESULTS_URL,
) -> DataFrame:
    """Write and return each search's expected pages that have no successful fetch.

    Searches requested by a run's sheet are included even if none of their pages landed. `reason`
    is `missing` for a page that was never fetched, otherwise the state of the latest attempt.
    """
    attempts = materialize(
        get_landed_outcomes(pages)
        .drop("url")
        .distinct()
        .groupBy(PAGE_KEY_COLUMNS)
        .agg(
            first_read(),
            F.count("*").alias("n_attempts"),
            F.max_by("state", F.struct(*FETCH_ORDER)).alias("reason"),
        )
    )
    planned = (
        runs.join(get_sheet_keywords(params), "sheet_id", "left")
        .select(SEARCH_KEY_COLUMNS)
        .fillna("")
    )
    pages_to_refetch = (
        _generate_page_numbers(get_search_totals(union_all([attempts, planned])))
        .join(attempts, PAGE_KEY_COLUMNS, "left")
        .filter(F.isnull("first_read"))
        .fillna({"n_attempts": 0, "reason": "missing"})
        .select(
            *PAGE_KEY_COLUMNS,
            "total",
            "n_attempts",
            "reason",
            page_url("page_no", base_url).alias("url"),
        )
    )
    return publish_report(pages_to_refetch, results_dir, "refetch")


def failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's failure log, then read back the failed pages and log lines per search."""
    results_dir = create_scratch_dir(spark, "failure-log")
    pages = read_table(spark, data_dir, "result_pages")
    log_failures(pages, results_dir)
    entries = F.sort_array(F.collect_list(F.struct("page_no", "log_line"))).alias(
        "entries"
    )
    failures = (
        read_log_by_run(spark, results_dir).groupBy(SEARCH_KEY_COLUMNS).agg(entries)
    )
    searches = strip_keyword(pages).select(SEARCH_KEY_COLUMNS).distinct()
    return searches.join(failures, SEARCH_KEY_COLUMNS, "left").select(
        *SEARCH_KEY_COLUMNS,
        or_empty("entries.page_no").alias("failed_pages"),
        or_empty("entries.log_line").alias("log_lines"),
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that still have no successful fetch, with the URL to refetch each."""
    params, runs = read_tables(spark, data_dir, "search_params", "harvest_runs")
    return plan_refetch(
        params, runs, read_pages(spark, data_dir), create_scratch_dir(spark, "refetch")
    )


def _generate_page_numbers(searches: DataFrame) -> DataFrame:
    """Generate pages 1 to `total` per search, in blocks to spread large searches across tasks."""
    starts = F.sequence(F.lit(1), "total", F.lit(_PAGES_PER_BLOCK))
    blocks = searches.filter(F.col("total") > 0).withColumn("start", F.explode(starts))
    end = F.least(F.col("start") + (_PAGES_PER_BLOCK - 1), "total")
    repartitioned = blocks.repartition(*SEARCH_KEY_COLUMNS, "start")
    return repartitioned.select(
        *SEARCH_KEY_COLUMNS,
        "total",
        F.explode(F.sequence("start", end)).alias("page_no"),
    )
