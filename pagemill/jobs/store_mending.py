"""Jobs that backfill and repair the bill store from record files and cards.

Like the other store updates, each job makes a single commit and is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions import card
from pagemill.functions.card import CHILD_TABLES, REFERRALS, SIGNERS, STEPS, ChildTable
from pagemill.functions.labels import filing_date, stored_keywords
from pagemill.functions.text import or_empty
from pagemill.operators.cards import CARD_ORDER, extract_keyed_cards
from pagemill.operators.joins import lookup
from pagemill.operators.merges import build_keyword_update, insert_bills
from pagemill.operators.ranking import first_per_group, last_per_group
from pagemill.operators.records import (
    records_to_bills,
    explode_child_rows,
    nest_child_rows,
)
from pagemill.operators.reshape import (
    child_rows_from_cells,
    records_from_cells,
    union_all,
)
from pagemill.sinks.bill_store import INSERT, REMOVE, REPLACE, BillStore, TableChange
from pagemill.sinks.reports import write_rejects, write_report
from pagemill.sinks.results import publishing
from pagemill.sources.record_files import (
    check_files,
    filled_cells,
    name_files,
    newest_first,
    sort_out_files,
    stated_cells,
)
from pagemill.sources.tables import read_pages, read_record_files
from pagemill.workspace import materialize, run_concurrently, create_scratch_dir

_LIST_KEY = ["table_name", "expediente"]
_ROW_KEY = [*_LIST_KEY, "ord"]


def consolidate_files(
    files: DataFrame, store: BillStore, results_dir: str
) -> DataFrame:
    """Upsert each key's latest readable record file into the store and reject invalid files.

    New bills are inserted in full, as of their file's modification time. Existing bills are only
    updated with the file's new keywords. Returns every bill in the updated store, with `source`
    set to `file` or `stored`.
    """
    documents, rejected_files = sort_out_files(files, cells=stated_cells())
    records = records_from_cells(documents, "modified_at").withColumn(
        "keywords", stored_keywords()
    )
    bills = store.read("bills")
    new_docs = materialize(documents.join(bills, "expediente", "left_anti"))
    new_bills = records_to_bills(
        records.join(new_docs, "expediente", "left_semi"), as_of="modified_at"
    )
    new_rows = [child_rows_from_cells(new_docs, table) for table in CHILD_TABLES]
    with publishing(store.spark, results_dir) as run_dir:
        write_rejects(rejected_files, run_dir)
        store.commit(
            build_keyword_update(bills, records),
            *insert_bills(new_bills, new_rows, store),
        )

    inserted = new_docs.select("expediente", "file_path")
    merged = store.read("bills").join(inserted, "expediente", "left")
    for table, rows in zip(CHILD_TABLES, store.read_children(), strict=True):
        merged = merged.join(nest_child_rows(rows, table), "expediente", "left")
    return merged.select(
        "expediente",
        F.when(F.isnull("file_path"), "stored").otherwise("file").alias("source"),
        *("stored_at", "tipo", "titulo", "link_url", "sumario"),
        filing_date().alias("filed_on"),
        stored_keywords().alias("keywords"),
        or_empty(f"{SIGNERS.column}.firmante").alias("firmantes"),
        or_empty(f"{REFERRALS.column}.comision").alias("comisiones"),
        or_empty(f"{STEPS.column}.movimiento").alias("movimientos"),
    )


def repair_children(
    store: BillStore, pages: DataFrame, files: DataFrame, results_dir: str
) -> DataFrame:
    """Deduplicate child rows, quarantine orphans in `orphans` and restore missing rows.

    A gap is a missing `ord` below a bill's maximum. It is filled from the latest card that has the
    row, falling back to the latest record file. Only sources that match all of the bill's stored
    rows in that table are eligible. `open_gaps` lists the bills that are still incomplete.
    Returns every row's `fields` and `status`: `kept`, `restored` or `orphan`.
    """
    row_counts = (
        _union_child_tables(store.read_children()).groupBy(*_ROW_KEY, "fields").count()
    )
    bill_keys = store.read("bills").select("expediente", F.lit(True).alias("has_bill"))
    stored = materialize(
        lookup(row_counts, bill_keys, "expediente", how="left").fillna(False)
    )
    valid_rows = stored.filter("has_bill")
    list_stats = valid_rows.groupBy(_LIST_KEY).agg(
        F.max("ord").alias("last_ord"),
        (F.max("ord") - F.count_if(F.col("ord") >= 0) + 1).alias("n_gaps"),
        F.count_if(_has_value()).alias("n_filled"),
    )
    incomplete = materialize(list_stats.filter("n_gaps > 0"))
    candidates = union_all(
        [
            _candidate_rows_from_cards(pages, incomplete),
            _candidate_rows_from_files(files, incomplete),
        ]
    )
    restored = materialize(
        _fill_gaps(candidates.filter(_has_value()), valid_rows, incomplete)
    )

    orphans = stored.filter("NOT has_bill").select(*_ROW_KEY, "fields")
    rows_by_action = {
        REMOVE: orphans,
        REPLACE: valid_rows.filter("count > 1"),
        INSERT: restored,
    }
    store.commit(
        *(
            TableChange(table.stored_as, action, _extract_child_table(rows, table))
            for action, rows in rows_by_action.items()
            for table in CHILD_TABLES
        )
    )
    restored_counts = restored.groupBy(_LIST_KEY).count()
    open_gaps = incomplete.join(restored_counts, _LIST_KEY, "left").select(
        *_LIST_KEY, (F.col("n_gaps") - F.zeroifnull("count")).alias("n_gaps")
    )
    quarantined = _union_child_tables(
        [store.set_aside(table.stored_as) for table in CHILD_TABLES]
    )
    with publishing(store.spark, results_dir) as run_dir:
        run_concurrently(
            store.spark,
            lambda: write_report(quarantined, run_dir, "orphans"),
            lambda: write_report(open_gaps.filter("n_gaps > 0"), run_dir, "open_gaps"),
        )
    statuses = restored.select(*_ROW_KEY, F.lit("restored").alias("status"))
    repaired = (
        _union_child_tables(store.read_children())
        .join(statuses, _ROW_KEY, "left")
        .fillna("kept", "status")
    )
    return repaired.unionByName(orphans.withColumn("status", F.lit("orphan")))


def store_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `consolidate_files` on a copy of the store in `data_dir`."""
    store = BillStore.trial_copy(spark, data_dir)
    results_dir = create_scratch_dir(spark, "results")
    return consolidate_files(read_record_files(spark, data_dir), store, results_dir)


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `repair_children` on a copy of the store in `data_dir`."""
    store = BillStore.trial_copy(spark, data_dir)
    results_dir = create_scratch_dir(spark, "results")
    pages = read_pages(spark, data_dir)
    files = read_record_files(spark, data_dir)
    return repair_children(store, pages, files, results_dir)


def _candidate_rows_from_cards(pages: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Extract rows for incomplete child lists from cards, parsing each distinct HTML table once."""
    names = F.lit([table.stored_as for table in CHILD_TABLES])
    tables = F.explode(F.map_from_arrays(names, card.all_table_html())).alias(
        "table_name", "html"
    )
    card_tables = (
        extract_keyed_cards(pages).select("expediente", *CARD_ORDER, tables).dropna()
    )
    versions = last_per_group(
        card_tables.join(incomplete, _LIST_KEY, "left_semi"),
        [*_LIST_KEY, "html"],
        CARD_ORDER,
    )
    parsed = materialize(
        versions.withColumn("rows", card.read_rows_as_maps("html")).drop("html")
    )
    per_table = (
        parsed.filter(F.col("table_name") == table.stored_as) for table in CHILD_TABLES
    )
    rows = [
        explode_child_rows(*pair, "rows", *CARD_ORDER)
        for pair in zip(per_table, CHILD_TABLES)
    ]
    return _union_child_tables(rows, *CARD_ORDER)


def _candidate_rows_from_files(files: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Extract child rows from every readable record file of bills with an incomplete list."""
    file_columns = ("modified_at", "file_path")
    validated = check_files(
        name_files(files).join(incomplete, "expediente", "left_semi")
    )
    cells = filled_cells(F.col("document")).alias("cells")
    documents = materialize(
        validated.filter(F.isnull("problem")).select("expediente", *file_columns, cells)
    )
    return _union_child_tables(
        [child_rows_from_cells(documents, t, *file_columns) for t in CHILD_TABLES],
        *file_columns,
    )


def _fill_gaps(
    candidates: DataFrame, valid_rows: DataFrame, incomplete: DataFrame
) -> DataFrame:
    stored = valid_rows.select(*_ROW_KEY, F.col("fields").alias("stored"))
    compared = lookup(
        lookup(candidates, incomplete, *_LIST_KEY), stored, *_ROW_KEY, how="left"
    )
    source_window = Window.partitionBy(*_LIST_KEY, "fetch_id", "card_pos", "file_path")
    n_matches = F.count_if(F.col("fields") == F.col("stored")).over(source_window)
    is_consistent = (n_matches == F.col("n_filled")) & (
        n_matches == F.count("stored").over(source_window)
    )
    eligible_rows = compared.withColumn("is_witness", is_consistent).filter(
        "is_witness AND stored IS NULL AND ord < last_ord"
    )
    selected = first_per_group(
        eligible_rows, _ROW_KEY, [*map(F.desc, CARD_ORDER), newest_first()]
    )
    return selected.select(*_ROW_KEY, "fields")


def _has_value() -> Column:
    return F.exists("fields", F.isnotnull)


def _union_child_tables(children: list[DataFrame], *extra_columns: str) -> DataFrame:
    """Union the three child tables, packing each row's values into the `fields` array."""
    return union_all(
        rows.withColumns(
            {"table_name": F.lit(table.stored_as), "fields": F.array(*table.fields)}
        )
        for table, rows in zip(CHILD_TABLES, children, strict=True)
    ).select(*_ROW_KEY, "fields", *extra_columns)


def _extract_child_table(rows: DataFrame, table: ChildTable) -> DataFrame:
    fields = (
        F.get("fields", index).alias(name) for index, name in enumerate(table.fields)
    )
    return rows.filter(F.col("table_name") == table.stored_as).select(
        "expediente", "ord", *fields
    )
