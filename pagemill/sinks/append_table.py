"""Insert-only tables, such as the page tables and JSON document tables.

A row is inserted only if its key does not exist yet, which makes loads idempotent: a rerun after a
failure adds only the missing rows, and existing rows are never rewritten. Concurrent writes to a
table are not supported.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemill.sources.tables import create_empty_df
from pagemill.workspace import create_append_writer, exists

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class AppendTable:
    """A file-based, append-only table with an explicit schema and a unique key."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    file_format: str = "parquet"
    folders_by: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    in_key_order: bool = False

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later writes are not visible in the result."""
        return self.read_files([self.path] if exists(self.spark, self.path) else [])

    def read_files(self, paths: list[str]) -> DataFrame:
        """Read the given files or directories of the table."""
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            **self.options, basePath=self.path
        )
        return reader.load(paths, self.file_format)

    def keys(self) -> DataFrame:
        """Return the stored keys."""
        return self.read().select(self.key)

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return rows.join(self.keys(), self.key, "left_anti")

    def add(self, rows: DataFrame) -> None:
        """Append the rows whose key is not in the table. The input must be unique by key."""
        self.write(self.lacking(rows))

    def write(self, rows: DataFrame, observation: Observation | None = None) -> None:
        """Append rows without checking for existing keys.

        Partitioned writes are rebalanced to coalesce small files and split large partitions.
        `observation` collects a `folders` metric: the non-null `folders_by` values written.
        """
        rows = rows.select(StructType.fromDDL(self.schema).names)
        if self.folders_by:
            rows = rows.hint("rebalance", self.folders_by)
        if self.in_key_order:
            rows = rows.sortWithinPartitions(*filter(None, (self.folders_by, self.key)))
        if observation:
            rows = rows.observe(
                observation, F.collect_set(self.folders_by).alias("folders")
            )
        writer = create_append_writer(rows).options(**self.options)
        writer.save(self.path, self.file_format, partitionBy=self.folders_by)
