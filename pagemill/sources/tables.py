"""Batch and streaming readers for the Parquet tables in a data directory.

Each table in `schemas.TABLE_SCHEMAS` is stored as `<table>.parquet`, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.schemas import CHILD_TABLE_NAMES, TABLE_SCHEMAS
from pagemill.workspace import exists


class DataFolder(str):
    """A data directory path, with `tables` that override some of its stored tables."""

    def __new__(cls, path: str, tables: dict[str, DataFrame]):
        instance = super().__new__(cls, path)
        instance.tables = tables
        return instance


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if _has_table_override(data_dir, name):
        return data_dir.tables[name]
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if _has_table_override(data_dir, name) or exists(
        spark, f"{data_dir}/{name}.parquet"
    ):
        return read_table(spark, data_dir, name)
    return create_empty_df(spark, TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_child_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the stored signers, referrals and steps."""
    return read_tables(spark, data_dir, *CHILD_TABLE_NAMES)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed result pages, partitioned for parallel HTML parsing."""
    return ensure_min_partitions(read_table(spark, data_dir, "result_pages"))


def read_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the record files, partitioned for parallel processing of their bodies."""
    return ensure_min_partitions(read_table(spark, data_dir, "record_files"))


def read_bill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bills, partitioned for parallel processing of titles and summaries."""
    return ensure_min_partitions(read_table(spark, data_dir, "bills"))


def stream_pages(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream result pages from the Parquet files arriving under a directory or glob pattern."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["result_pages"])
    # By default Spark skips a file that is a week older than the newest one it has seen.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result pages of a data directory."""
    # A streaming source cannot be a single file, but a glob matches both files and directories.
    return stream_pages(spark, f"{data_dir}/{{result_pages.parquet}}")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def _has_table_override(data_dir: str, name: str) -> bool:
    return isinstance(data_dir, DataFolder) and name in data_dir.tables
