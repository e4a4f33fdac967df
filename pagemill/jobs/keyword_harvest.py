"""Keyword harvest jobs: parse, store and export bills from parameter sheets and landed pages.

Every variant publishes `failure_log` and `rejects` to the results directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import key_year
from pagemill.functions.labels import stored_keywords
from pagemill.functions.text import is_blank
from pagemill.operators.cards import CARD_ORDER, PageScanResult, scan_pages
from pagemill.operators.fetches import filter_planned_pages
from pagemill.operators.merges import (
    build_keyword_update,
    insert_records,
    append_new_keywords,
)
from pagemill.operators.records import records_to_child_tables
from pagemill.operators.reshape import (
    content_cells,
    records_from_cells,
    records_to_sheet_rows,
    build_stored_sheet_rows,
    union_all,
)
from pagemill.sinks.bill_store import BillStore
from pagemill.sinks.document_table import RecordStore, record_store
from pagemill.sinks.harvest_results import publish_harvest
from pagemill.sinks.reports import write_report
from pagemill.sinks.sheet_export import SheetExport, export_sheet, export_table
from pagemill.sources.record_files import filed_keys, filled_cells, sort_out_files
from pagemill.sources.tables import read_pages, read_record_files, read_tables
from pagemill.workspace import materialize, run_concurrently, create_scratch_dir


def harvest_keywords(
    params: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    store_dir: str,
    results_dir: str,
) -> SheetExport:
    """Parse each bill from its first card, store it as JSON and export all bills as one sheet.

    The sheet has a column for every label and table header on any card, and lists the bills in
    discovery order. Existing documents are only updated with new keywords.
    """
    store = record_store(pages.sparkSession, store_dir)
    scan = scan_pages(filter_planned_pages(params, runs, pages))

    def store_and_export(run_dir: str) -> SheetExport:
        records = materialize(scan.records(scan.bills))
        sheet, _ = run_concurrently(
            store.spark,
            lambda: export_sheet(
                records_to_sheet_rows(records, *CARD_ORDER), run_dir, CARD_ORDER
            ),
            lambda: store.write(
                document_changes(records, store, parse=lambda parsed: parsed)
            ),
        )
        return sheet

    return publish_harvest(scan, results_dir, store_and_export)


def document_changes(
    hits: DataFrame, store: RecordStore, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents to upsert for the bills and `keywords` in `hits`.

    Only new bills and those stored as placeholders are passed to `parse`. The rest are compared
    against the store's index, and a document is read only if it has new keywords.
    """
    if store.is_new():
        return parse(hits)
    index_entries = materialize(store.look_up(hits.withColumn("anio", key_year())))
    valid_entries = index_entries.filter("NOT is_placeholder")
    updated = append_new_keywords(
        store.fetch(append_new_keywords(valid_entries, hits)), hits
    )
    states = index_entries.select("expediente", "revision", "is_placeholder")
    to_parse = hits.join(states, "expediente", "left").filter(
        "is_placeholder IS NOT false"
    )
    return union_all([updated, parse(to_parse)])


def reharvest_documents(
    params: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    store: RecordStore,
    results_dir: str,
) -> None:
    """Backfill the store from each key's latest readable record file, then run the harvest.

    Unrecognised and unreadable files are written to `file_rejects` with the reason.
    """
    documents, rejected_files = sort_out_files(
        files, cells=filled_cells(F.col("document"))
    )
    store.write(records_from_cells(store.lacking(documents)))
    scan = scan_pages(filter_planned_pages(params, runs, pages))

    def write_outputs(run_dir: str) -> None:
        write_report(rejected_files, run_dir, "file_rejects")
        store.write(document_changes(scan.bills, store, scan.records))

    publish_harvest(scan, results_dir, write_outputs)


def merge_hits(scan: PageScanResult, store: BillStore) -> DataFrame:
    """Upsert the scanned bills into the bill store and return the inserted records.

    Existing bills are only updated with new keywords; their cards are never parsed.
    """
    bills = store.read("bills")
    new_records = materialize(
        scan.records(scan.bills.join(bills, "expediente", "left_anti"))
    )
    store.commit(
        build_keyword_update(bills, scan.bills), *insert_records(new_records, store)
    )
    return new_records


def harvest_keywords_into_store(
    params: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    store: BillStore,
    results_dir: str,
) -> DataFrame:
    """Run `merge_hits`, export the scanned bills and read the export back.

    `source` is `stored` for existing bills and `parsed` for new ones. A parsed bill is exported
    from its card only, excluding any orphan rows that the store had under its key.
    """
    scan = scan_pages(filter_planned_pages(params, runs, pages))

    def merge_and_export(run_dir: str) -> DataFrame:
        inserted = merge_hits(scan, store)
        parsed_keys = inserted.select("expediente", F.lit("parsed").alias("source"))
        children = (
            stored.join(parsed_keys, "expediente", "left_anti").unionByName(new)
            for stored, new in zip(
                store.read_children(), records_to_child_tables(inserted), strict=True
            )
        )
        keys = scan.bills.select("expediente")
        sources = keys.join(parsed_keys, "expediente", "left").fillna("stored")
        return export_table(
            build_stored_sheet_rows(store.read("bills"), children, sources), run_dir
        )

    return publish_harvest(scan, results_dir, merge_and_export)


def keyword_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all keyword searches into an empty store and return the export's non-blank cells."""
    params, runs = read_tables(spark, data_dir, "search_params", "harvest_runs")
    scratch_dir = create_scratch_dir(spark, "keyword-harvest")
    pages = read_pages(spark, data_dir)
    sheet = harvest_keywords(
        params, runs, pages, f"{scratch_dir}/store", f"{scratch_dir}/results"
    )
    return sheet.read_cells().filter(~is_blank("cell"))


def keyword_harvest_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all keyword searches into a bill store copy and return the export's main columns."""
    params, runs = read_tables(spark, data_dir, "search_params", "harvest_runs")
    store = BillStore.trial_copy(spark, data_dir)
    results_dir = create_scratch_dir(spark, "results")
    pages = read_pages(spark, data_dir)
    export = harvest_keywords_into_store(params, runs, pages, store, results_dir)
    main_columns = [
        "keyword",
        "source",
        "tipo",
        "titulo",
        "firmante",
        "comision",
        "movimiento",
    ]
    return export.select("expediente", "ord", *main_columns)


def document_store_reharvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reharvest_documents` on a new store and return each document's summary and `action`."""
    params, runs = read_tables(spark, data_dir, "search_params", "harvest_runs")
    pages = read_pages(spark, data_dir)
    files = read_record_files(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "reharvest")
    store = record_store(spark, f"{scratch_dir}/store")
    reharvest_documents(params, runs, pages, files, store, f"{scratch_dir}/results")
    action = (
        F.when(F.isnull("had_file"), "inserted")
        .when(F.isnotnull("fetch_id"), "rebuilt")
        .when(F.col("revision") > 0, "updated")
        .otherwise("kept")
    )
    file_keys = filed_keys(files).select("expediente", F.lit(True).alias("had_file"))
    return (
        store.read()
        .join(file_keys, "expediente", "left")
        .select(
            "expediente",
            stored_keywords().alias("keywords"),
            "titulo",
            F.size(content_cells()).alias("n_cells"),
            action.alias("action"),
        )
    )
