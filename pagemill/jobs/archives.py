"""Jobs that build and update yearly archives of the record files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import file_name_of_key, key_year, year_of_file_name
from pagemill.jobs.full_harvest import unsearched_records
from pagemill.operators.cards import add_card_html, scan_pages
from pagemill.operators.fetches import filter_empty_searches
from pagemill.operators.reshape import record_file_body, union_all
from pagemill.schemas import TABLE_SCHEMAS
from pagemill.sinks.document_table import DocumentTable, yearly_archives
from pagemill.sinks.reports import write_rejects
from pagemill.sinks.results import current, publishing
from pagemill.sources.record_files import name_files, newest_files
from pagemill.sources.tables import create_empty_df, read_pages, read_table
from pagemill.workspace import materialize, run_concurrently, create_scratch_dir

_ARCHIVES_DIR = "archives"


def pack_files(files: DataFrame, results_dir: str) -> DocumentTable:
    """Rebuild the archives from `files`, partitioned by the year suffix of each file name.

    Files are deduplicated by name, keeping the latest. Bodies are not validated. Files with no year
    in their name are reported as rejects. Readers see the previous archives until all writes finish.
    """
    spark = files.sparkSession
    named_files = name_files(files).withColumn("anio", year_of_file_name("file_name"))
    members = newest_files(named_files.dropna(subset="anio"), "file_name").fillna(
        "", "body"
    )
    rejects = named_files.filter(F.isnull("anio")).select("file_path", "modified_at")
    with publishing(spark, results_dir) as run_dir:
        archives = yearly_archives(spark, f"{run_dir}/{_ARCHIVES_DIR}")
        run_concurrently(
            spark,
            lambda: archives.write(members),
            lambda: write_rejects(rejects, run_dir),
        )
    return archives


def current_archives(spark: SparkSession, results_dir: str) -> DocumentTable:
    """Return the most recently published archives, including any members appended since."""
    return yearly_archives(spark, current(spark, results_dir, _ARCHIVES_DIR))


def add_to_archives(pages: DataFrame, results_dir: str) -> DataFrame:
    """Append a record file for each bill from the empty search that is not yet archived.

    New members are written as new part files in their year's directory; existing parts are never
    rewritten. Returns per-year member counts (before, added, after) and a `touched` flag.
    """
    spark = pages.sparkSession
    try:
        archives = current_archives(spark, results_dir)
    except FileNotFoundError:
        archives = pack_files(
            create_empty_df(spark, TABLE_SCHEMAS["record_files"]), results_dir
        )
    existing_keys = archives.keys()
    scan = scan_pages(filter_empty_searches(pages))
    bills = scan.bills.filter(F.isnotnull(key_year())).withColumn(
        "file_name", file_name_of_key()
    )
    records = unsearched_records(add_card_html(archives.lacking(bills), scan.pages))
    year = year_of_file_name("file_name").alias("anio")
    new_members = materialize(
        records.select("file_name", record_file_body().alias("body"), year)
    )
    archives.write(new_members)

    stages = {
        "n_before": existing_keys,
        "n_added": new_members,
        "n_after": archives.keys(),
    }
    return (
        union_all(
            df.select("anio", F.lit(1).alias(name)) for name, df in stages.items()
        )
        .groupBy(F.col("anio").try_cast("int").alias("anio"))
        .agg(*(F.count(name).alias(name) for name in stages))
        .withColumn("touched", F.col("n_after") != F.col("n_before"))
    )


def yearly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the record files by year, then read back each member's size and checksum."""
    files = read_table(spark, data_dir, "record_files")
    members = pack_files(files, create_scratch_dir(spark, "yearly-archive")).read()
    return members.select(
        "anio",
        "file_name",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.sha2("body", 256).alias("sha256"),
    )


def archive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files named after a bill key, append the full harvest and return per-year counts."""
    files = name_files(read_table(spark, data_dir, "record_files")).filter(
        F.isnotnull(key_year())
    )
    results_dir = create_scratch_dir(spark, "archive-update")
    pack_files(files, results_dir)
    return add_to_archives(read_pages(spark, data_dir), results_dir)
