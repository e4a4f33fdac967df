"""Export the bill store as denormalised documents, a wide sheet or long-format cells."""

from pyspark.sql import DataFrame, SparkSession

from pagemill.functions.card import CHILD_TABLES
from pagemill.functions.keys import key_year
from pagemill.functions.text import or_empty
from pagemill.operators.records import nest_child_rows
from pagemill.operators.reshape import child_cells, build_stored_sheet_rows, union_all
from pagemill.schemas import BILL_DOCUMENT
from pagemill.sinks.append_table import JSON_OPTIONS, AppendTable
from pagemill.sinks.results import publishing
from pagemill.sinks.sheet_export import export_table
from pagemill.sources.tables import read_child_tables, read_table
from pagemill.workspace import create_scratch_dir


def write_documents(
    bills: DataFrame, children: list[DataFrame], results_dir: str
) -> AppendTable:
    """Write one JSON document per bill with signers, referrals and steps, partitioned by year."""
    nested = bills.withColumn("anio", key_year())
    for table, rows in zip(CHILD_TABLES, children, strict=True):
        nested = nested.join(nest_child_rows(rows, table), "expediente", "left")
        nested = nested.withColumn(table.column, or_empty(table.column))
    spark = bills.sparkSession
    table_args = (BILL_DOCUMENT, "expediente", "json", "anio", JSON_OPTIONS)
    with publishing(spark, results_dir) as run_dir:
        documents = AppendTable(spark, f"{run_dir}/documents", *table_args)
        documents.write(nested)
    return documents


def export_store(
    bills: DataFrame, children: list[DataFrame], results_dir: str
) -> DataFrame:
    """Export the whole store as one CSV sheet and read it back."""
    with publishing(bills.sparkSession, results_dir) as run_dir:
        return export_table(
            build_stored_sheet_rows(bills, children, bills.select("expediente")),
            run_dir,
        )


def store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored bill as a document and read the documents back."""
    bills = read_table(spark, data_dir, "bills")
    children = read_child_tables(spark, data_dir)
    documents = write_documents(
        bills, children, create_scratch_dir(spark, "store-documents")
    ).read()
    bill_columns = [
        "expediente",
        "anio",
        "tipo",
        "titulo",
        "link_url",
        "sumario",
        "meta",
        "keywords",
    ]
    return documents.select(*bill_columns, *(table.column for table in CHILD_TABLES))


def store_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store with a bill's n-th keyword, signer, referral and step on one row."""
    bills = read_table(spark, data_dir, "bills")
    children = read_child_tables(spark, data_dir)
    return export_store(bills, children, create_scratch_dir(spark, "store-export"))


def child_cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three child tables into one long-format table from which they can be rebuilt."""
    return union_all(map(child_cells, read_child_tables(spark, data_dir), CHILD_TABLES))
