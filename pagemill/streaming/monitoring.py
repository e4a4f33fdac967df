"""Streaming jobs that monitor fetch activity.

The HTML is dropped before the first shuffle, and each micro-batch processes only the affected
groups. Results are independent of page arrival order and batch boundaries.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions.page import BROKEN, FAILED, GOOD
from pagemill.functions.times import month_start, seconds_between, time_bucket
from pagemill.operators.fetches import (
    FETCH_ORDER,
    PAGE_KEY_COLUMNS,
    SEARCH_KEY_COLUMNS,
    first_read,
    has_state,
    is_fetched_page,
    get_landed_outcomes,
    get_landed_states,
    get_search_totals,
)
from pagemill.operators.joins import lookup
from pagemill.schemas import PAGE_KEY
from pagemill.sinks.change_log import run_bucket
from pagemill.sinks.failure_log import append_failure_log, format_log_line
from pagemill.sinks.fetch_ledger import FetchLedger
from pagemill.sources.tables import stream_landed_pages
from pagemill.streaming.base import PageStreamJob
from pagemill.workspace import materialize, create_scratch_dir


class FetchMonitor(PageStreamJob):
    """Base class for jobs that deduplicate fetches across micro-batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = FetchLedger(spark, f"{folder}/fetches")

    def transform(self, pages: DataFrame) -> DataFrame:
        return get_landed_states(pages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.take_in(self.ledger.enter(batch, batch_id), batch_id)

    @abstractmethod
    def take_in(self, fetches: DataFrame, batch_id: int) -> None:
        """Update the output tables with the fetches first seen in this batch."""


class FailureLog(FetchMonitor):
    """Maintains the failure log and flags failed pages that also have a successful fetch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"""
            {PAGE_KEY}, n_failures bigint, first_failed_at timestamp_ntz, recovered boolean,
            logged_by bigint
        """
        self.pages = self._table("pages", schema, PAGE_KEY_COLUMNS, run_bucket())

    def take_in(self, fetches: DataFrame, batch_id: int) -> None:
        outcomes = fetches.select(
            *PAGE_KEY_COLUMNS,
            _state_indicator(FAILED).alias("n_failures"),
            F.when(has_state(FAILED), F.col("fetched_at")).alias("first_failed_at"),
            has_state(GOOD).alias("recovered"),
            F.when(has_state(FAILED), batch_id).cast("bigint").alias("logged_by"),
        )
        min_aggs = {"first_failed_at": F.min, "logged_by": F.min}
        updated = self.pages.accumulate(
            outcomes, batch_id, n_failures=F.sum, recovered=F.bool_or, **min_aggs
        )
        append_failure_log(
            updated.filter(F.col("logged_by") == batch_id), self.folder, batch_id
        )

    def result(self) -> DataFrame:
        failed_pages = self.pages.current().filter("n_failures > 0").drop("logged_by")
        return failed_pages.withColumn("log_line", format_log_line())


class FailureWindows(FetchMonitor):
    """Computes the server's failure rate over one-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, n_fetches bigint, n_failed bigint, n_broken bigint"
        self.windows = self._table(
            "windows", schema, ["window_start"], month_start("window_start")
        )

    def take_in(self, fetches: DataFrame, batch_id: int) -> None:
        counts = fetches.select(
            F.window("fetched_at", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("n_fetches"),
            _state_indicator(FAILED).alias("n_failed"),
            _state_indicator(BROKEN).alias("n_broken"),
        )
        self.windows.accumulate(
            counts, batch_id, n_fetches=F.sum, n_failed=F.sum, n_broken=F.sum
        )

    def result(self) -> DataFrame:
        failure_rate = F.col("n_failed") / F.col("n_fetches")
        return self.windows.current().withColumn("failure_rate", failure_rate)


class SearchProgress(PageStreamJob):
    """Tracks each search's pages read, the page to resume from, and its completion time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        read_ddl = "first_read struct<fetched_at:timestamp_ntz,fetch_id:bigint,stated_total:int>"
        self.pages = self._table(
            "pages", f"{PAGE_KEY}, {read_ddl}", PAGE_KEY_COLUMNS, run_bucket()
        )
        schema = """
            run_id bigint, keyword string, total int, pages_read bigint, next_page int,
            completed_at timestamp_ntz
        """
        self.searches = self._table(
            "searches", schema, SEARCH_KEY_COLUMNS, run_bucket()
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        return get_landed_outcomes(pages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_reads = materialize(batch.groupBy(PAGE_KEY_COLUMNS).agg(first_read()))
        updated = self.pages.accumulate(first_reads, batch_id, first_read=F.min)
        pages = self.pages.current(
            of=updated.select(SEARCH_KEY_COLUMNS), before=batch_id + 1
        )
        self.searches.write(_compute_search_progress(pages), batch_id)

    def result(self) -> DataFrame:
        return self.searches.current()


class FetchSessions(FetchMonitor):
    """Sessionizes each run's fetches; an inactivity gap longer than `gap_seconds` ends a session.

    Fetches are pre-aggregated into time buckets of `gap_seconds`. A bucket cannot contain such a
    gap, so each session is a union of buckets. This spreads a high-volume run over many tasks, and
    a late-arriving fetch that merges two sessions updates only one row.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 300):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        schema = """
            run_id bigint, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz,
            n_fetches bigint, n_failed bigint
        """
        self.slots = self._table("slots", schema, ["run_id", "slot"], run_bucket())

    def take_in(self, fetches: DataFrame, batch_id: int) -> None:
        counts = fetches.select(
            "run_id",
            time_bucket("fetched_at", self.gap_seconds).alias("slot"),
            F.col("fetched_at").alias("first_at"),
            F.col("fetched_at").alias("last_at"),
            F.lit(1).alias("n_fetches"),
            _state_indicator(FAILED).alias("n_failed"),
        )
        self.slots.accumulate(
            counts,
            batch_id,
            first_at=F.min,
            last_at=F.max,
            n_fetches=F.sum,
            n_failed=F.sum,
        )

    def result(self) -> DataFrame:
        run_window = Window.partitionBy("run_id").orderBy("slot")
        gap = seconds_between(F.lag("last_at").over(run_window), F.col("first_at"))
        return (
            self.slots.current()
            .withColumn("session", F.count_if(gap > self.gap_seconds).over(run_window))
            .groupBy("run_id", "session")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                F.sum("n_fetches").alias("n_fetches"),
                F.sum("n_failed").alias("n_failed"),
            )
            .drop("session")
        )


class RetryMatch(FetchMonitor):
    """Matches each failed fetch to the next successful fetch of its page within `within_seconds`.

    The two may arrive in either order. A page's fetches are grouped into time buckets of
    `within_seconds`, and successful fetches are also replicated to the preceding bucket. Each
    bucket can then be matched independently, so a batch recomputes only the affected buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, within_seconds: int = 3600):
        super().__init__(spark, folder)
        self.within_seconds = within_seconds
        schema = (
            f"fetch_id bigint, {PAGE_KEY}, retry_fetch_id bigint, wait_seconds double"
        )
        self.matches = self._table("matches", schema, ["fetch_id"], run_bucket())

    def take_in(self, fetches: DataFrame, batch_id: int) -> None:
        slot = time_bucket("fetched_at", self.within_seconds)
        slots = F.when(has_state(GOOD), F.array(slot, slot - 1)).when(
            has_state(FAILED), F.array(slot)
        )
        affected_slots = fetches.select(
            *PAGE_KEY_COLUMNS, F.explode(slots).alias("slot")
        ).distinct()
        nearby_fetches = self.ledger.around(fetches, 2 * self.within_seconds)
        bucketed = nearby_fetches.withColumn("slot", F.explode(slots))
        candidates = lookup(
            bucketed, affected_slots, *affected_slots.columns, how="left_semi"
        )
        self.matches.write(_match_retries(candidates, self.within_seconds), batch_id)

    def result(self) -> DataFrame:
        return self.matches.current()


def stream_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages through `FailureLog` and return the failed pages."""
    return _run_catch_up(FailureLog, spark, data_dir)


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages through `FailureWindows` and return all windows."""
    return _run_catch_up(FailureWindows, spark, data_dir)


def stream_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages through `SearchProgress` and return each search's progress."""
    return _run_catch_up(SearchProgress, spark, data_dir)


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages through `FetchSessions` and return all sessions."""
    return _run_catch_up(FetchSessions, spark, data_dir)


def stream_retry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages through `RetryMatch` and return one row per failed fetch."""
    return _run_catch_up(RetryMatch, spark, data_dir)


def _run_catch_up(
    job_class: type[PageStreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    pages = stream_landed_pages(spark, data_dir)
    return job_class(spark, create_scratch_dir(spark, "stream")).catch_up(pages)


def _state_indicator(state: str) -> Column:
    return has_state(state).cast("bigint")


def _compute_search_progress(pages: DataFrame) -> DataFrame:
    # The first unread page is page 1 or follows a known page, so no other candidates are needed.
    page_no = F.col("page_no").cast("bigint")
    candidate_pages = (
        pages.withColumn("listed", F.explode(F.array(F.lit(1), page_no, page_no + 1)))
        .groupBy(*SEARCH_KEY_COLUMNS, F.col("listed").alias("page_no"))
        .agg(
            F.max(F.when(F.col("listed") == page_no, F.col("first_read"))).alias(
                "first_read"
            )
        )
    )
    is_unread = F.isnull("first_read") & page_no.between(1, F.col("total"))
    next_page = F.min(F.when(is_unread, page_no)).cast("int")
    last_read_at = F.max(F.when(is_fetched_page(), F.col("first_read.fetched_at")))
    return (
        lookup(candidate_pages, get_search_totals(candidate_pages), *SEARCH_KEY_COLUMNS)
        .groupBy(*SEARCH_KEY_COLUMNS, "total")
        .agg(
            F.count_if(is_fetched_page()).alias("pages_read"),
            next_page.alias("next_page"),
            F.when(F.isnull(next_page), last_read_at).alias("completed_at"),
        )
    )


def _match_retries(fetches: DataFrame, within_seconds: int) -> DataFrame:
    """As-of join failures to retries with one sort per page and slot, avoiding a pairwise join."""
    # Sort newest first; on equal timestamps, failures come before successful fetches.
    desc_window = (
        Window.partitionBy(*PAGE_KEY_COLUMNS, "slot")
        .orderBy(F.desc("fetched_at"), has_state(GOOD), F.desc("fetch_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    retry = F.last(
        F.when(has_state(GOOD), F.struct(*FETCH_ORDER)), ignorenulls=True
    ).over(desc_window)
    wait_seconds = seconds_between(F.col("fetched_at"), F.col("retry.fetched_at"))
    is_within_limit = wait_seconds <= within_seconds
    return (
        fetches.withColumn("retry", retry)
        .filter(has_state(FAILED))
        .select(
            "fetch_id",
            *PAGE_KEY_COLUMNS,
            F.when(is_within_limit, F.col("retry.fetch_id")).alias("retry_fetch_id"),
            F.when(is_within_limit, wait_seconds.cast("double")).alias("wait_seconds"),
        )
    )
