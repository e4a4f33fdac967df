"""Deduplicate and classify landed fetches, and aggregate them by page and by search.

A *fetch* is one request; it may have landed several times. A *search* is identified by a run and a
stripped keyword, where `''` is the empty search that lists every bill. A *page* is identified by a
search and a page number; it may have been fetched any number of times.
"""

from collections.abc import Callable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions import markup, page
from pagemill.functions.binding import compute_all_once, compute_once
from pagemill.functions.page import BROKEN, FAILED, GOOD
from pagemill.functions.tag_walk import mark_ends
from pagemill.functions.text import strip
from pagemill.operators.joins import MAX_BROADCAST_ROWS, lookup
from pagemill.sources.sheets import get_run_keywords
from pagemill.workspace import materialize, measure

SEARCH_KEY_COLUMNS = ["run_id", "keyword"]
PAGE_KEY_COLUMNS = [*SEARCH_KEY_COLUMNS, "page_no"]
FETCH_ORDER = ["fetched_at", "fetch_id"]


def has_state(state: str) -> Column:
    """Return whether the fetch is in the given state."""
    return F.col("state") == state


def strip_keyword(pages: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from `keyword` for use in the search key."""
    return pages.withColumn("keyword", strip("keyword"))


def filter_keyword_searches(pages: DataFrame) -> DataFrame:
    """Keep pages from searches with a non-empty keyword."""
    return pages.filter(strip("keyword") != "")


def filter_empty_searches(pages: DataFrame) -> DataFrame:
    """Keep pages from searches with an empty keyword."""
    return pages.filter(strip("keyword") == "")


def filter_planned_pages(
    params: DataFrame, runs: DataFrame, pages: DataFrame
) -> DataFrame:
    """Keep pages whose keyword is on their run's sheet. Pages from unlogged runs are dropped."""
    return strip_keyword(pages).join(
        materialize(get_run_keywords(params, runs)), SEARCH_KEY_COLUMNS, "left_semi"
    )


def deduplicate_fetches(pages: DataFrame) -> DataFrame:
    """Deduplicate landed rows by `fetch_id`.

    The ids are scanned first so that only the HTML of duplicated fetches is shuffled. If there are
    too many duplicate ids to broadcast, all rows are shuffled instead.
    """
    ids = pages.groupBy("fetch_id").count().filter("count > 1").select("fetch_id")
    duplicate_ids, metrics = measure(ids, n=F.count("*"))
    if metrics["n"] > MAX_BROADCAST_ROWS:
        return pages.dropDuplicates(["fetch_id"])
    deduplicated = pages.join(
        F.broadcast(duplicate_ids), "fetch_id", "left_semi"
    ).dropDuplicates(["fetch_id"])
    return pages.join(F.broadcast(duplicate_ids), "fetch_id", "left_anti").unionByName(
        deduplicated
    )


def classify_fetches(pages: DataFrame, **parts: Callable[[str], Column]) -> DataFrame:
    """Strip the keyword, add the fetch's `state`, and extract the named `parts` of good pages.

    A fetch is `failed` if it shows the server's error banner, `broken` if its page is missing or
    truncated, and `good` otherwise. Each part, such as `page.cards`, extracts an array of inner
    HTML. The fast path runs regexes on the raw page. Only pages that they cannot handle, or that
    may show the banner, fall back to the tag walker.
    """
    fast_path, fallback_html = _fast_path_columns(**parts)
    fetches = (
        strip_keyword(pages)
        .select("*", fast_path)
        .withColumn("_doubtful", fallback_html)
        .withColumn("_marked", mark_ends("_doubtful"))
    )
    for name, column in _columns_with_fallback(**parts):
        fetches = fetches.withColumn(name, column)
    return fetches.drop("_is_whole", "_doubtful", "_marked")


@cache
def _fast_path_columns(**parts: Callable[[str], Column]) -> tuple[Column, Column]:
    """Build columns for the regex results and for the HTML of pages that need the tag walker."""
    regex_parts = {
        name: markup.null_unless_plain("html", extract("html"))
        for name, extract in parts.items()
    }
    regex_failed = F.col("_is_whole") & reduce(or_, map(F.isnull, parts), F.lit(False))
    fallback_html = F.when(regex_failed | page.may_show_banner("html"), F.col("html"))
    return compute_all_once(
        _is_whole=page.is_whole("html"), **regex_parts
    ), compute_once(fallback_html)


@cache
def _columns_with_fallback(
    **parts: Callable[[str], Column],
) -> tuple[tuple[str, Column], ...]:
    """Build `state` and then each part, using the marked HTML where the fast path returned null."""
    state = F.when(page.shows_banner("_marked"), FAILED).when(F.col("_is_whole"), GOOD)
    columns = {"state": state.otherwise(BROKEN)}
    for name, extract in parts.items():
        columns[name] = F.when(has_state(GOOD), F.coalesce(name, extract("_marked")))
    return tuple((name, compute_once(column)) for name, column in columns.items())


def get_landed_outcomes(pages: DataFrame) -> DataFrame:
    """Return each landed row's identifiers, `state` and, if good, `stated_total`, without HTML."""
    fetches = classify_fetches(pages, paginator=page.paginator)
    stated_total = F.when(has_state(GOOD), page.stated_total("paginator"))
    return fetches.select(
        *PAGE_KEY_COLUMNS,
        *FETCH_ORDER,
        "url",
        "state",
        stated_total.alias("stated_total"),
    )


def get_landed_states(pages: DataFrame) -> DataFrame:
    """Return each landed row's identifiers and `state`."""
    return classify_fetches(pages).select(*PAGE_KEY_COLUMNS, *FETCH_ORDER, "state")


def get_fetch_states(pages: DataFrame) -> DataFrame:
    """Return one row per fetch, with its identifiers and `state`.

    Deduplication runs after the HTML is parsed and dropped, so the HTML is never shuffled.
    """
    return get_landed_states(pages).distinct()


def state_counts() -> list[Column]:
    """Return aggregate expressions for `n_good`, `n_failed` and `n_broken`."""
    return [
        F.count_if(has_state(state)).alias(f"n_{state}")
        for state in (GOOD, FAILED, BROKEN)
    ]


def first_read() -> Column:
    """Aggregate to the time, id and stated total of a page's first good fetch, or null if none."""
    return F.min(F.when(has_state(GOOD), F.struct(*FETCH_ORDER, "stated_total"))).alias(
        "first_read"
    )


def get_search_totals(page_reads: DataFrame) -> DataFrame:
    """Return each search's page count, `total`, from its first good fetch of page 1 (default 1)."""
    stated_total = F.max(
        F.when(F.col("page_no") == 1, F.col("first_read.stated_total"))
    )
    return page_reads.groupBy(SEARCH_KEY_COLUMNS).agg(
        F.coalesce(stated_total, F.lit(1)).alias("total")
    )


def is_fetched_page() -> Column:
    """Return whether the page has a good fetch and is within its search's expected page range."""
    return F.isnotnull("first_read") & F.col("page_no").between(1, F.col("total"))


def check_search_completeness(outcomes: DataFrame) -> DataFrame:
    """Compute `is_complete` for each fetched search: whether all its pages have a good fetch."""
    page_reads = outcomes.groupBy(PAGE_KEY_COLUMNS).agg(first_read())
    return (
        lookup(page_reads, get_search_totals(page_reads), *SEARCH_KEY_COLUMNS)
        .groupBy(*SEARCH_KEY_COLUMNS, "total")
        .agg((F.count_if(is_fetched_page()) == F.col("total")).alias("is_complete"))
    )
