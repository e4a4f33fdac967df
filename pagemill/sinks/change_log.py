"""A keyed table for streaming upserts, where each micro-batch writes only the rows it changed.

Keys are bucketed by range rather than by hash, so bucket size stays constant as the table grows and
each batch touches only a few buckets. A batch reads only the buckets that contain its keys.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import key_number, key_year
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import last_per_group
from pagemill.sources.tables import create_empty_df
from pagemill.workspace import create_append_writer, create_marker, exists, list_dir

_PART_RE = re.compile("part=([0-9]+)(-whole)?")


def run_bucket(bucket_size: int = 32) -> Column:
    """Bucket rows into ranges of `bucket_size` consecutive `run_id` values."""
    return F.expr(f"run_id div {bucket_size}")


def bill_bucket(bucket_size: int = 5000) -> Column:
    """Bucket bills by year and ranges of `bucket_size` numbers. Unparseable keys are hashed."""
    range_bucket = F.concat(
        key_year().cast("string"), F.lit("-"), F.floor(key_number() / bucket_size)
    )
    return F.coalesce(
        range_bucket, F.pmod(F.hash("expediente"), F.lit(16)).cast("string")
    )


@dataclass(frozen=True)
class ChangeLog:
    """A change log partitioned by `bucket`, with one `part` per batch that changed the bucket.

    Reads return each key's row from the latest batch, so replaying a batch after a restart is
    idempotent. A bucket that reaches `max_parts` is compacted into a snapshot part (suffixed
    `-whole`). Readers need nothing older than that, so earlier parts can be deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    bucket: Column
    max_parts: int = 32

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's changed rows and return them as read back from storage."""
        buckets = self._append(changes, batch_id, f"{batch_id}")
        bucket_parts = (
            self._parts(bucket, batch_id + 1, batch_id) for bucket in buckets
        )
        if to_compact := [
            path
            for parts in bucket_parts
            if len(parts) >= self.max_parts
            for path in parts
        ]:
            self._append(
                self._latest(self._read(to_compact)), batch_id, f"{batch_id}-whole"
            )
        if not exists(self.spark, marker_path := f"{self.path}/_done/{batch_id}"):
            create_marker(self.spark, marker_path)
        written_paths = [
            f"{self.path}/bucket={bucket}/part={batch_id}" for bucket in buckets
        ]
        return self._latest(self._read(written_paths, changes.schema.toDDL()))

    def accumulate(
        self, rows: DataFrame, batch_id: int, **agg_funcs: Callable[[str], Column]
    ) -> DataFrame:
        """Merge `rows` with each key's previous row using per-column aggregates, then `write`."""
        previous = self.current(of=rows.select(*self.keys), before=batch_id)
        aggregates = (
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        )
        combined = previous.unionByName(rows.select(previous.columns))
        return self.write(combined.groupBy(*self.keys).agg(*aggregates), batch_id)

    def current(
        self, of: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        If given, `of` limits the result to rows that match on its columns, and `before` is an
        exclusive upper bound on the batch ID.
        """
        if before is None:
            before = 1 + max(
                map(int, list_dir(self.spark, f"{self.path}/_done")), default=-1
            )
        buckets = self._buckets(of) if before else []
        rows = self._read(
            [part for name in buckets for part in self._parts(name, before, before)]
        )
        if of is not None:
            rows = lookup(rows, of.distinct(), *of.columns, how="left_semi")
        return self._latest(rows)

    def _buckets(self, of: DataFrame | None) -> list[str]:
        if of is not None:
            # Safe to collect: a batch has a bounded number of files, and therefore of buckets.
            return [bucket for (bucket,) in of.select(self.bucket).distinct().collect()]
        names = (
            name
            for name in list_dir(self.spark, self.path)
            if name.startswith("bucket=")
        )
        return [name.removeprefix("bucket=") for name in names]

    def _parts(self, bucket: str, before: int, snapshot_before: int) -> list[str]:
        """Return the paths of a bucket's latest snapshot and the delta parts written after it.

        `snapshot_before` and `before` are exclusive batch ID bounds for snapshots and deltas.
        """
        bucket_dir = f"{self.path}/bucket={bucket}"
        matches = filter(
            None, map(_PART_RE.fullmatch, list_dir(self.spark, bucket_dir))
        )
        part_paths = {(int(m[1]), bool(m[2])): f"{bucket_dir}/{m[0]}" for m in matches}
        visible = [
            (n, is_snapshot)
            for n, is_snapshot in part_paths
            if n < (snapshot_before if is_snapshot else before)
        ]
        latest_snapshot = max((part for part in visible if part[1]), default=(0, False))
        return [part_paths[part] for part in visible if part >= latest_snapshot]

    def _read(self, paths: list[str], schema: str | None = None) -> DataFrame:
        read_schema = f"{schema or self.schema}, batch bigint"
        if not paths:
            return create_empty_df(self.spark, read_schema)
        return self.spark.read.schema(read_schema).parquet(*paths)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return last_per_group(rows, self.keys, ["batch"]).drop("batch")

    def _append(self, rows: DataFrame, batch_id: int, part: str) -> list[str]:
        """Append the rows to `part` in each of their buckets, and return the buckets written."""
        partition_cols = {"bucket": self.bucket, "part": F.lit(part)}
        observation = Observation()
        bucketed = rows.withColumn("batch", F.lit(batch_id).cast("bigint")).withColumns(
            partition_cols
        )
        rebalanced = bucketed.hint("rebalance", "bucket")
        observed = rebalanced.observe(
            observation, F.collect_set("bucket").alias("buckets")
        )
        create_append_writer(observed).partitionBy(*partition_cols).parquet(self.path)
        return observation.get["buckets"]
