"""Extract bill cards from result pages and deduplicate them to one row per bill."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions import card, page
from pagemill.functions.binding import compute_once
from pagemill.functions.tag_walk import as_written
from pagemill.operators.fetches import (
    FETCH_ORDER,
    PAGE_KEY_COLUMNS,
    classify_fetches,
    has_state,
)
from pagemill.operators.joins import MAX_BROADCAST_ROWS
from pagemill.operators.ranking import first_per_group, last_per_group
from pagemill.operators.records import parse_records
from pagemill.workspace import materialize

CARD_KEY = ["fetch_id", "card_pos"]
CARD_ORDER = [*FETCH_ORDER, "card_pos"]
# The non-HTML columns of `extract_cards_outer`.
OBSERVATION_COLUMNS = [
    *PAGE_KEY_COLUMNS,
    *CARD_ORDER,
    "state",
    "stated_total",
    "expediente",
]


def extract_cards(pages: DataFrame) -> DataFrame:
    """Explode each good landed row into one row per card, with `card_pos` and `expediente`.

    `card_html` is the card's raw inner HTML, and its fields are parsed from `card.MARKUP`. There is
    no shuffle, so duplicate fetches produce duplicate cards; see `deduplicate_cards`.
    """
    return _explode_cards(classify_fetches(pages, cards=page.cards), F.posexplode).drop(
        "state"
    )


def extract_cards_outer(pages: DataFrame) -> DataFrame:
    """Extract cards with `state` and `stated_total`, keeping one row for a fetch with no cards."""
    fetches = classify_fetches(pages, cards=page.cards, paginator=page.paginator)
    stated_total = F.when(has_state(page.GOOD), page.stated_total("paginator"))
    return _explode_cards(
        fetches.withColumn("stated_total", stated_total).drop("paginator"),
        F.posexplode_outer,
    )


def extract_keyed_cards(pages: DataFrame) -> DataFrame:
    """Extract the cards that have a non-null bill key."""
    return extract_cards(pages).filter(F.isnotnull("expediente"))


def deduplicate_cards(cards: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the card key and `columns`, dropping duplicates from fetches that landed repeatedly."""
    return cards.select(*CARD_KEY, *columns).distinct()


def get_first_cards(cards: DataFrame) -> DataFrame:
    """Return the earliest card for each bill."""
    return first_per_group(cards, ["expediente"], CARD_ORDER)


def get_latest_cards(cards: DataFrame) -> DataFrame:
    """Return the latest card for each bill."""
    return last_per_group(cards, ["expediente"], CARD_ORDER)


def aggregate_card_keywords(
    cards: DataFrame, keys: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cards by `keys` into `keywords`, ordered by first occurrence, and `n_cards`.

    The result includes the first card's `CARD_ORDER` columns and `extra_columns`. Pre-aggregating
    by keyword leaves each task one row per bill and keyword, however often the bill was listed.
    """
    per_keyword = cards.groupBy(*keys, "keyword").agg(
        F.min(F.struct(*CARD_ORDER, *extra_columns)).alias("first"),
        F.count("*").alias("n_cards"),
    )
    first_occurrence = F.struct(*(f"first.{name}" for name in CARD_ORDER), "keyword")
    aggregated = per_keyword.groupBy(*keys).agg(
        F.sort_array(F.collect_list(first_occurrence))["keyword"].alias("keywords"),
        F.sum("n_cards").alias("n_cards"),
        F.min("first").alias("first"),
    )
    return aggregated.select(*keys, "keywords", "n_cards", "first.*")


def add_card_html(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Join `card.MARKUP` to `cards` by card key without shuffling pages. Reads `cards` twice.

    The card keys are aggregated into a bitmap filter with a row per page and a bit per card, so
    only matching pages are parsed again and only matching cards' HTML is shuffled. Pages are hashed
    into a bounded number of buckets, so the filter can always be broadcast. With many millions of
    cards it admits some false positives, which the final join removes.
    """
    bucket = F.pmod(F.xxhash64("fetch_id"), F.lit(MAX_BROADCAST_ROWS))
    bit_mask = F.expr("shiftleft(1L, pmod(hash(fetch_id), 64) + card_pos % 64)")
    bitmap_filter = cards.groupBy(bucket.alias("_slot")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    candidate_pages = classify_fetches(
        pages.join(F.broadcast(bitmap_filter), bucket == F.col("_slot")),
        cards=page.cards,
    )
    exploded = candidate_pages.select(
        "fetch_id", "_bits", F.posexplode("cards").alias("card_pos", card.MARKUP)
    )
    candidate_cards = exploded.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_bits"
    )
    return candidate_cards.dropDuplicates(CARD_KEY).join(cards, CARD_KEY)


class PageScanResult(NamedTuple):
    """The bills, keyless cards and failed fetches found in a set of pages."""

    pages: DataFrame
    bills: DataFrame
    """One row per bill key, with its `keywords` and the identifying columns of its first card."""
    keyless: DataFrame
    """Cards with no bill key."""
    failed: DataFrame
    """Fetches that returned a server error."""

    def records(self, bills: DataFrame) -> DataFrame:
        """Parse a record from the first card of each bill in the given subset of `self.bills`."""
        return parse_records(add_card_html(bills, self.pages))


def scan_pages(pages: DataFrame, per: Sequence[str] = ()) -> PageScanResult:
    """Scan pages for the bills, keyless cards and failed fetches that a harvest must process.

    If `per` names grouping columns, each bill has one row per group.
    """
    scanned = materialize(scan_cards(pages, per))
    null_key_rows = scanned.filter(F.isnull("expediente"))
    return PageScanResult(
        pages,
        bills=scanned.filter(F.isnotnull("expediente")).drop("card_html"),
        keyless=null_key_rows.filter(F.isnotnull("card_html")).select(
            *CARD_KEY, *PAGE_KEY_COLUMNS, "card_html"
        ),
        failed=null_key_rows.filter(F.isnull("card_html")).select(
            *PAGE_KEY_COLUMNS, *FETCH_ORDER
        ),
    )


def scan_cards(pages: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute all `PageScanResult` rows in a single scan. Only keyless cards retain their HTML."""
    # Represent a failed fetch as one card with null HTML to avoid a separate scan.
    fetches = classify_fetches(pages, cards=page.cards).filter(
        has_state(page.FAILED) | (F.size("cards") > 0)
    )
    keyless_columns = {"unkeyed": F.struct(*CARD_KEY), "card_html": F.col("card_html")}
    cards = _explode_cards(fetches, F.posexplode_outer).withColumns(
        {
            name: F.when(F.isnull("expediente"), column)
            for name, column in keyless_columns.items()
        }
    )
    extra_columns = [
        name for name in (*PAGE_KEY_COLUMNS, "card_html") if name not in per
    ]
    return aggregate_card_keywords(
        cards, [*per, "expediente", "unkeyed"], extra_columns
    ).drop("unkeyed", "n_cards")


def _explode_cards(
    fetches: DataFrame, explode_fn: Callable[[str], Column]
) -> DataFrame:
    cards = fetches.select("*", explode_fn("cards").alias("card_pos", card.MARKUP))
    keyed = cards.drop("html", "cards").withColumn(
        "expediente", compute_once(card.key())
    )
    return keyed.withColumn("card_html", as_written(card.MARKUP))
