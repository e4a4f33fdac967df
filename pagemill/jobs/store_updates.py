"""Jobs that update the bill store.

Each job commits its changes atomically, so an interrupted run leaves the previous version readable.
All jobs are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import card, labels
from pagemill.functions.binding import compute_once
from pagemill.functions.card import CHILD_TABLES, STEPS
from pagemill.functions.labels import label, label_entry, stored_keywords
from pagemill.functions.text import clean_items, or_empty, strip_to_null
from pagemill.operators.cards import (
    CARD_ORDER,
    add_card_html,
    extract_keyed_cards,
    get_latest_cards,
    aggregate_card_keywords,
)
from pagemill.operators.fetches import filter_keyword_searches
from pagemill.operators.joins import lookup
from pagemill.operators.merges import (
    build_keyword_update,
    insert_bills,
    insert_records,
    parse_new_bills,
    missing_keywords,
)
from pagemill.operators.records import (
    records_to_bills,
    records_to_child_tables,
    explode_child_rows,
    parse_records,
)
from pagemill.operators.reshape import child_rows_from_cells, is_placeholder
from pagemill.operators.sequences import GroupOrder
from pagemill.operators.substrings import PhraseFinder
from pagemill.sinks.bill_store import INSERT, REPLACE, BillStore, TableChange
from pagemill.sources.sheets import get_sheet_keywords
from pagemill.sources.tables import read_pages, read_table, ensure_min_partitions
from pagemill.workspace import materialize

# Fields updated by a refresh: two columns, and two labels keyed by their output column names.
_REFRESHED_COLUMNS = ("tipo", "titulo")
_REFRESHED_LABELS = {"estado": labels.STATE, "ley": labels.LAW}
_REFRESHED_FIELDS = (*_REFRESHED_COLUMNS, *_REFRESHED_LABELS)


def keyword_hits(pages: DataFrame) -> DataFrame:
    """Return each bill found by keyword searches, with its `keywords` and first card's location."""
    return aggregate_card_keywords(
        extract_keyed_cards(filter_keyword_searches(pages)), ["expediente"]
    )


def upsert_keywords(pages: DataFrame, store: BillStore) -> DataFrame:
    """Add search hit keywords to existing bills and insert full records for new keys.

    Returns every bill in the updated store with its keywords and its merge action: `inserted`,
    `updated` or `kept`.
    """
    bills = store.read("bills")
    hits = materialize(keyword_hits(pages))
    new_hits = add_card_html(
        hits.join(bills, "expediente", "left_anti"), filter_keyword_searches(pages)
    )
    records = materialize(parse_records(new_hits))
    store.commit(build_keyword_update(bills, hits), *insert_records(records, store))

    before = bills.select("expediente", F.size(stored_keywords()).alias("n_before"))
    after = store.read("bills").withColumn("keywords", stored_keywords())
    n_added = F.size("keywords") - F.zeroifnull("n_before")
    action = _merge_action(inserted=F.isnull("n_before"), updated=n_added > 0)
    return after.join(before, "expediente", "left").select(
        "expediente", "keywords", n_added.alias("n_added"), action, "titulo"
    )


def import_records(records: DataFrame, store: BillStore) -> None:
    """Import record store documents: insert new bills and merge keywords into existing ones."""
    tagged = materialize(records.withColumn("keywords", stored_keywords()))
    bills = store.read("bills")
    # Documents from record files have no fetch time. Default to the epoch so any card is newer.
    as_of = F.coalesce("fetched_at", F.expr("TIMESTAMP_NTZ '1970-01-01'"))
    new_records = tagged.filter(~is_placeholder()).join(
        bills, "expediente", "left_anti"
    )
    new_records = materialize(new_records.withColumn("fetched_at", as_of))
    overflow_cells = new_records.withColumnRenamed("other_cells", "cells")
    child_tables = [
        child_rows.unionByName(child_rows_from_cells(overflow_cells, table))
        for table, child_rows in zip(
            CHILD_TABLES, records_to_child_tables(new_records), strict=True
        )
    ]
    store.commit(
        build_keyword_update(bills, tagged),
        *insert_bills(records_to_bills(new_records), child_tables, store),
    )


def retag_bills(params: DataFrame, store: BillStore) -> DataFrame:
    """Tag each bill with the saved keywords found in its title or summary (case-insensitive).

    Returns one row per bill and matched keyword, with where it matched and an `is_new` flag.
    """
    bills = store.read("bills")
    finder = PhraseFinder(
        get_sheet_keywords(params).select("keyword"), ignore_case=True
    )
    searched = finder.add_found(ensure_min_partitions(bills), "titulo", "in_title")
    searched = finder.add_found(searched, "sumario", "in_summary")
    matches = materialize(
        searched.select("expediente", "keywords", "in_title", "in_summary")
    )
    matched_keywords = F.array_union("in_title", "in_summary")
    tagged = matches.filter(F.size(matched_keywords) > 0).withColumn(
        "keywords", missing_keywords(matched_keywords)
    )
    store.commit(build_keyword_update(bills, tagged))

    keyword = F.col("keyword")
    return tagged.withColumn("keyword", F.explode(matched_keywords)).select(
        "expediente",
        "keyword",
        F.array_contains("in_title", keyword).alias("in_title"),
        F.array_contains("in_summary", keyword).alias("in_summary"),
        F.array_contains("keywords", keyword).alias("is_new"),
    )


def refresh_bills(pages: DataFrame, store: BillStore) -> DataFrame:
    """Update each bill's type, title, state and law number from its latest card, if it is newer.

    Fields missing from the card keep their stored values, and new keys are inserted as full
    records. Returns every bill's four fields, its `action` and the names of the `changed` fields.
    """
    card_fields = F.struct(
        card.bill_type().alias("tipo"),
        card.title().alias("titulo"),
        card.label_spans().alias("meta"),
    )
    cards = (
        get_latest_cards(extract_keyed_cards(pages))
        .withColumn("keywords", clean_items(F.array("keyword")))
        .select(
            "expediente",
            "keywords",
            *CARD_ORDER,
            card.MARKUP,
            F.inline(F.array(card_fields)),
        )
    )
    latest = materialize(
        cards.withColumn("on_card", _extract_refreshed_fields()).drop(
            "tipo", "titulo", "meta"
        )
    )
    bills = store.read("bills")
    refreshed = _apply_card_updates(
        bills, latest.select("expediente", "fetched_at", "on_card")
    )
    inserts = insert_records(parse_new_bills(latest, bills), store)
    store.commit(TableChange("bills", REPLACE, refreshed), *inserts)

    before = bills.select("expediente", _extract_refreshed_fields().alias("old"))
    after = store.read("bills").select(
        "expediente", _extract_refreshed_fields().alias("new")
    )
    field_diffs = (
        F.when(F.isnotnull("old") & ~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in sorted(_REFRESHED_FIELDS)
    )
    changed_fields = F.array_compact(F.array(*field_diffs))
    action = _merge_action(inserted=F.isnull("old"), updated=F.size(changed_fields) > 0)
    return after.join(before, "expediente", "left").select(
        "expediente", "new.*", action, changed_fields.alias("changed")
    )


def merge_new_steps(pages: DataFrame, store: BillStore) -> DataFrame:
    """Append card steps that are missing from the store, in first-seen order.

    Steps are deduplicated by bill, chamber, type and date text. Returns the merged step table,
    with `is_new` set on the appended rows.
    """
    # A bill's step table rarely changes, so each distinct version of it is parsed only once.
    step_tables = materialize(
        extract_keyed_cards(pages)
        .withColumn("table_html", compute_once(card.table_html(STEPS)))
        .dropna(subset="table_html")
        .groupBy("expediente", "table_html")
        .agg(F.min(F.struct(*CARD_ORDER)).alias("card"))
    )
    # Wrap the join key in a struct so that its fields are compared null-safely.
    step_key = F.struct("expediente", "camara", "movimiento", "fecha").alias("step")
    bill_keys = step_tables.select("expediente").distinct()
    stored_steps = lookup(
        store.read(STEPS.stored_as), bill_keys, "expediente", how="left_semi"
    )
    new_steps = (
        explode_child_rows(
            step_tables, STEPS, card.read_rows_as_maps("table_html"), "card"
        )
        .groupBy(step_key)
        .agg(F.min(F.struct("card.*", "ord", "resultado")).alias("first"))
        .join(stored_steps.select(step_key).distinct(), "step", "left_anti")
        .select("step.*", "first.*")
    )
    first_seen_order = GroupOrder(["expediente"], [*CARD_ORDER, "ord"])
    last_ordinals = stored_steps.groupBy("expediente").agg(
        F.max("ord").alias("last_ord")
    )
    appended = materialize(
        first_seen_order.position(new_steps, "position")
        .transform(lookup, last_ordinals, "expediente", how="left")
        .withColumn(
            "ord", (F.coalesce("last_ord", F.lit(-1)) + F.col("position")).cast("int")
        )
    )
    store.commit(TableChange(STEPS.stored_as, INSERT, appended))

    new_flags = appended.select("expediente", "ord", F.lit(True).alias("is_new"))
    merged = store.read(STEPS.stored_as).dropDuplicates(["expediente", "ord"])
    return merged.join(new_flags, ["expediente", "ord"], "left").fillna(False)


def keyword_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `upsert_keywords` on a copy of the store in `data_dir`."""
    return upsert_keywords(
        read_pages(spark, data_dir), BillStore.trial_copy(spark, data_dir)
    )


def keyword_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `retag_bills` on a copy of the store in `data_dir`."""
    params = read_table(spark, data_dir, "search_params")
    return retag_bills(params, BillStore.trial_copy(spark, data_dir))


def store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `refresh_bills` on a copy of the store in `data_dir`."""
    return refresh_bills(
        read_pages(spark, data_dir), BillStore.trial_copy(spark, data_dir)
    )


def new_steps_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `merge_new_steps` on a copy of the store in `data_dir`."""
    return merge_new_steps(
        read_pages(spark, data_dir), BillStore.trial_copy(spark, data_dir)
    )


def _merge_action(inserted: Column, updated: Column) -> Column:
    return (
        F.when(inserted, "inserted")
        .when(updated, "updated")
        .otherwise("kept")
        .alias("action")
    )


def _extract_refreshed_fields() -> Column:
    """Extract the refreshed fields from `tipo`, `titulo` and `meta`, converting blanks to null."""
    return F.struct(
        *(strip_to_null(name).alias(name) for name in _REFRESHED_COLUMNS),
        *(label(text).alias(name) for name, text in _REFRESHED_LABELS.items()),
    )


def _apply_card_updates(bills: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the bills that have a newer card, with the card's changed fields applied."""

    def has_changed(name: str) -> Column:
        card_value = F.col(f"on_card.{name}")
        return F.isnotnull(card_value) & ~F.equal_null(card_value, f"in_store.{name}")

    # A label's last entry takes precedence, so append the new value and keep the old as history.
    entries = [
        F.when(has_changed(name), label_entry(F.lit(text), F.col(f"on_card.{name}")))
        for name, text in _REFRESHED_LABELS.items()
    ]
    updated_meta = F.concat(or_empty("meta"), F.array_compact(F.array(*entries)))
    updates = {
        name: F.when(has_changed(name), F.col(f"on_card.{name}")).otherwise(F.col(name))
        for name in _REFRESHED_COLUMNS
    }
    updates["meta"] = F.when(F.isnotnull(F.coalesce(*entries)), updated_meta).otherwise(
        F.col("meta")
    )
    updates["stored_at"] = F.col("fetched_at")
    stale_bills = bills.join(cards, "expediente").filter(
        F.col("fetched_at") > F.col("stored_at")
    )
    return stale_bills.withColumn("in_store", _extract_refreshed_fields()).withColumns(
        updates
    )
