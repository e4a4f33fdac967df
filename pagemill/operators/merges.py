"""Merge data extracted from result pages into the bill store tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.labels import stored_keywords
from pagemill.functions.text import or_empty
from pagemill.operators.records import (
    records_to_bills,
    records_to_child_tables,
    parse_records,
)
from pagemill.schemas import CHILD_TABLE_NAMES
from pagemill.sinks.bill_store import INSERT, REMOVE, REPLACE, BillStore, TableChange
from pagemill.workspace import materialize


def missing_keywords(keywords: Column | str) -> Column:
    """Return the given keywords that are missing from the stored bill, preserving their order."""
    return F.array_except(or_empty(keywords), stored_keywords())


def append_new_keywords(stored_bills: DataFrame, hits: DataFrame) -> DataFrame:
    """Append missing `keywords` from `hits` to stored bills, returning only the changed rows."""
    hit_keywords = hits.select("expediente", F.col("keywords").alias("_found"))
    new_keywords = missing_keywords("_found")
    bills_to_update = stored_bills.join(hit_keywords, "expediente").filter(
        F.size(new_keywords) > 0
    )
    return bills_to_update.withColumn(
        "keywords", F.concat(or_empty("keywords"), new_keywords)
    ).drop("_found")


def build_keyword_update(bills: DataFrame, hits: DataFrame) -> TableChange:
    """Build the change that appends new `keywords` to stored bills, preserving existing values."""
    return TableChange("bills", REPLACE, append_new_keywords(bills, hits))


def parse_new_bills(cards: DataFrame, bills: DataFrame) -> DataFrame:
    """Parse only the cards whose bill is not already stored. Expects one card per bill key."""
    return materialize(parse_records(cards.join(bills, "expediente", "left_anti")))


def insert_records(records: DataFrame, store: BillStore) -> list[TableChange]:
    """Build the changes that insert new bill records into the bills table and its child tables."""
    return insert_bills(
        records_to_bills(records), records_to_child_tables(records), store
    )


def insert_bills(
    bills: DataFrame, child_tables: list[DataFrame], store: BillStore
) -> list[TableChange]:
    """Build the changes that insert new bills with their signers, referrals and steps.

    Existing orphaned child rows under a new bill's key are kept unless their `ord` conflicts with
    an incoming row. Conflicting rows are moved out of the table by a `REMOVE` change.
    """
    changes = [TableChange("bills", INSERT, bills)]
    for table_name, new_rows in zip(CHILD_TABLE_NAMES, child_tables, strict=True):
        conflicting_rows = store.read(table_name).join(
            new_rows, ["expediente", "ord"], "left_semi"
        )
        changes += [
            TableChange(table_name, REMOVE, conflicting_rows),
            TableChange(table_name, INSERT, new_rows),
        ]
    return changes
