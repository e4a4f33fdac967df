"""Convert column-major JSON record files to cells, a sheet or documents, and write new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import file_name_of_key, key_year
from pagemill.operators.cards import scan_pages
from pagemill.operators.records import summarise_records
from pagemill.operators.reshape import (
    nest_cells,
    record_file_body,
    records_from_cells,
    union_all,
)
from pagemill.sinks.document_table import RecordStore, record_store
from pagemill.sinks.named_files import write_files
from pagemill.sinks.reports import write_rejects, write_report
from pagemill.sinks.results import publishing
from pagemill.sinks.sheet_export import SheetExport, export_sheet
from pagemill.sources.record_files import (
    check_files,
    column_names,
    filed_keys,
    filled_cells,
    newest_files,
    row_ords,
    scan_record_folder,
    sort_out_files,
    stated_cells,
)
from pagemill.sources.tables import read_pages, read_record_files, read_table
from pagemill.workspace import materialize, run_concurrently, create_scratch_dir


def import_cells(files: DataFrame, results_dir: str) -> DataFrame:
    """Write the populated cells of each key's latest readable file, partitioned by year.

    The string `None` is treated as missing. Unrecognised and unreadable files are written to the
    rejects with a reason.
    """
    documents, rejected_files = sort_out_files(files, cells=stated_cells())
    cells = documents.withColumn("anio", key_year()).select(
        "expediente", F.inline("cells"), "file_path", "anio"
    )
    with publishing(files.sparkSession, results_dir) as run_dir:
        table, _ = run_concurrently(
            files.sparkSession,
            lambda: write_report(cells, run_dir, "cells", folders_by="anio"),
            lambda: write_rejects(rejected_files, run_dir),
        )
    return table


def export_documents(files: DataFrame, results_dir: str) -> SheetExport:
    """Export each key's latest readable file to one sheet with the union of their columns."""
    document = F.col("document")
    documents, rejected_files = sort_out_files(
        files,
        cells=filled_cells(document),
        ords=row_ords(document),
        names=column_names(document),
    )
    cells = documents.select("expediente", F.inline("cells"))
    row_keys = documents.select("expediente", F.explode("ords").alias("ord"))
    rows = nest_cells(union_all([cells, row_keys]))
    with publishing(files.sparkSession, results_dir) as run_dir:
        sheet, _ = run_concurrently(
            files.sparkSession,
            lambda: export_sheet(
                rows, run_dir, names=documents.select(F.explode("names"))
            ),
            lambda: write_rejects(rejected_files, run_dir),
        )
    return sheet


def compute_column_completeness(sheet: SheetExport) -> DataFrame:
    """Count the bills with a value, non-null rows and null rows for each column of a sheet."""
    cells = sheet.read_cells()
    n_rows = cells.agg(F.count_distinct("expediente", "ord")).scalar()
    per_bill = cells.groupBy("column_name", "expediente").agg(
        F.count("cell").alias("n_filled")
    )
    per_column = (
        per_bill.dropna(subset="column_name")
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("n_filled") > 0).alias("n_records"),
            F.sum("n_filled").alias("n_filled"),
        )
    )
    return per_column.withColumn("n_null", n_rows - F.col("n_filled"))


def backfill_store_from_files(files: DataFrame, store: RecordStore) -> None:
    """Insert a document for each key that has a record file but is missing from the store.

    If all of a key's files are unreadable, its document contains only the key. Backfilled
    documents have no `fetch_id`.
    """
    keyed_files = (
        check_files(files)
        .dropna(subset="expediente")
        .withColumn("cells", stated_cells())
    )
    latest_files = newest_files(
        keyed_files, "expediente", preferring=F.isnull("problem")
    )
    store.write(records_from_cells(store.lacking(latest_files)))


def write_new_bill_files(
    pages: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Write `<key>.json` to `output_dir` for each bill in `pages` that has no record file.

    Each file contains the bill's first card and the keywords that matched it. Existing files are
    not overwritten. Returns each file's `path` and `outcome`.
    """
    scan = scan_pages(pages)
    new_bills = scan.bills.join(filed_keys(files), "expediente", "left_anti")
    records = scan.records(
        new_bills.withColumn("keywords", F.array_remove("keywords", ""))
    )
    new_files = records.select(file_name_of_key(), record_file_body()).toDF(
        "path", "content"
    )
    # Materialize first: parsing and writing in one task would need two Python workers, each
    # holding its own batches.
    return write_files(materialize(new_files), output_dir)


def record_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the record files and read back one row per populated cell."""
    files = read_record_files(spark, data_dir)
    return import_cells(files, create_scratch_dir(spark, "record-import")).drop("anio")


def record_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the record files as one sheet and return completeness metrics per column."""
    files = read_record_files(spark, data_dir)
    return compute_column_completeness(
        export_documents(files, create_scratch_dir(spark, "record-export"))
    )


def record_files_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new record store from the record files and summarise each stored document."""
    store = record_store(spark, create_scratch_dir(spark, "record-adoption"))
    backfill_store_from_files(read_record_files(spark, data_dir), store)
    return summarise_records(store.read())


def record_files_from_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write record files for bills that have none and read back their populated cells."""
    pages = read_pages(spark, data_dir)
    files = read_table(spark, data_dir, "record_files")
    output_dir = create_scratch_dir(spark, "record-filing")
    write_new_bill_files(pages, files, output_dir)
    written_files = check_files(scan_record_folder(spark, output_dir))
    return written_files.select("expediente", F.inline(filled_cells(F.col("document"))))
