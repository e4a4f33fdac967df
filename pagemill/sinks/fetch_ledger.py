"""An on-disk ledger of a stream's fetches, used to detect duplicates however late they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.times import epoch_seconds, time_bucket
from pagemill.schemas import PAGE_KEY
from pagemill.sources.tables import create_empty_df
from pagemill.workspace import create_append_writer, list_dir, materialize

_DAY_SECONDS = 86_400
_LEDGER_SCHEMA = f"""
    {PAGE_KEY}, fetched_at timestamp_ntz, fetch_id bigint, state string, day bigint, batch bigint
"""


@dataclass(frozen=True)
class FetchLedger:
    """One narrow row per fetch, partitioned by fetch day and batch ID.

    Duplicates share a fetch time, so a batch reads only its own day partitions, however long the
    stream has run. A batch replayed after a restart appends only the rows that are still missing.
    """

    spark: SparkSession
    path: str

    def enter(self, fetches: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's fetches and return the distinct ones not seen in an earlier batch."""
        deduped = materialize(fetches.distinct())
        recorded = self.around(deduped)
        batch = F.col("batch")
        new = materialize(
            deduped.join(recorded.filter(batch < batch_id), "fetch_id", "left_anti")
        )
        missing = new.join(recorded.filter(batch == batch_id), "fetch_id", "left_anti")
        partition_cols = {
            "day": time_bucket("fetched_at", _DAY_SECONDS),
            "batch": F.lit(batch_id),
        }
        by_day = missing.withColumns(partition_cols).hint("rebalance", "day")
        create_append_writer(by_day).partitionBy(*partition_cols).parquet(self.path)
        return new

    def around(self, fetches: DataFrame, seconds: int = 0) -> DataFrame:
        """Read every day partition within `seconds` of any of the given fetches."""
        epoch = epoch_seconds("fetched_at")
        bounds = (
            F.floor((epoch + dt) / _DAY_SECONDS).cast("bigint")
            for dt in (-seconds, seconds)
        )
        # Safe to collect: there is at most one row per calendar day.
        days = fetches.select(F.explode(F.sequence(*bounds))).distinct().collect()
        partitions = {f"day={day}" for (day,) in days}.intersection(
            list_dir(self.spark, self.path)
        )
        if not partitions:
            return create_empty_df(self.spark, _LEDGER_SCHEMA)
        reader = self.spark.read.schema(_LEDGER_SCHEMA).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))
