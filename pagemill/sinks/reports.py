"""Writers for a job run's Parquet tables and a stream's per-batch partitions."""

from pyspark.sql import DataFrame

from pagemill.sinks.results import publishing
from pagemill.workspace import create_append_writer, exists

REJECTS = "rejects"


def write_report(
    df: DataFrame, run_dir: str, name: str, folders_by: str | None = None
) -> DataFrame:
    """Write `df` as the new Parquet table `name` and return the written table."""
    balanced = df.hint("rebalance", folders_by) if folders_by else df
    balanced.write.parquet(f"{run_dir}/{name}", partitionBy=folders_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{run_dir}/{name}")


def publish_report(df: DataFrame, results_dir: str, name: str) -> DataFrame:
    """Write and publish a report in its own run, superseding the table's previous version."""
    with publishing(df.sparkSession, results_dir) as run_dir:
        return write_report(df, run_dir, name)


def write_rejects(df: DataFrame, run_dir: str) -> DataFrame:
    """Quarantine a job's rejected input rows for inspection and repair."""
    return write_report(df, run_dir, REJECTS)


def write_batch(
    df: DataFrame, table_dir: str, batch_id: int, file_format: str = "parquet"
) -> DataFrame:
    """Write a micro-batch to its own partition and return the written rows.

    A batch replayed after a restart appends only the rows missing from its partition.
    """
    spark = df.sparkSession
    path = f"{table_dir}/batch={batch_id}"
    reader = spark.read.schema(df.schema).format(file_format)
    if not exists(spark, f"{path}/_SUCCESS"):
        missing = df.exceptAll(reader.load(path)) if exists(spark, path) else df
        create_append_writer(missing).save(path, file_format)
    return reader.load(path)
