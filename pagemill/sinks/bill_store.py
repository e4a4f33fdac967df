"""A versioned, merge-on-read bill store on plain Parquet. Updates write only the changed rows."""

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemill.operators.reshape import union_all
from pagemill.schemas import CHILD_TABLE_NAMES, TABLE_SCHEMAS
from pagemill.sources.tables import DataFolder, create_empty_df, read_optional_table
from pagemill.workspace import (
    create_marker,
    list_dir,
    run_concurrently,
    create_scratch_dir,
)

INSERT = "insert"
REPLACE = "replace"
REMOVE = "remove"

_PRIMARY_KEYS = {"bills": ["expediente"]} | dict.fromkeys(
    CHILD_TABLE_NAMES, ["expediente", "ord"]
)
_VERSION_RE = re.compile(r"v[0-9]{8}")
_COMMITTED, _COMPLETE = "_COMMITTED", "_COMPLETE"


class TableChange(NamedTuple):
    """A change to one table: rows to `INSERT` (new keys), `REPLACE` (existing keys) or `REMOVE`."""

    table: str
    action: str
    rows: DataFrame


class BillStore:
    """Versioned storage for `bills`, `bill_signers`, `bill_referrals` and `bill_steps`.

    The initial state comes from the tables in `seed_dir`, which is never modified. Each update
    writes its changes to a new version directory under `path`, followed by a commit marker.
    Readers see only committed versions, so an interrupted update leaves the previous state intact.

    After `max_updates` updates the store is compacted into a full snapshot. Readers need nothing
    older than that, so earlier versions can then be deleted. Concurrent writes are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed_dir: str | None = None,
        max_updates: int = 50,
    ):
        self.spark = spark
        self.path = path
        self.seed_dir = seed_dir or path
        self.max_updates = max_updates

    @classmethod
    def trial_copy(cls, spark: SparkSession, data_dir: str) -> "BillStore":
        """Create a temporary store seeded from `data_dir`. Its updates last only for this run."""
        return cls(spark, create_scratch_dir(spark, "store"), data_dir)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit; empty if neither a version nor the seed has it."""
        base_dir, versions = self._current()
        snapshot = read_optional_table(self.spark, base_dir, name).withColumn(
            "_version", F.lit(0)
        )
        rows = union_all([snapshot, *self._changed(versions, name, INSERT, REPLACE)])
        if superseding := self._changed(versions, name, REPLACE, REMOVE):
            key = F.struct(*_PRIMARY_KEYS[name])
            tombstones = (
                union_all(superseding).select(key, "_version").toDF("_key", "_since")
            )
            rows = rows.join(
                tombstones, (key == F.col("_key")) & F.expr("_version < _since"), "anti"
            )
        return rows.drop("_version")

    def read_children(self) -> list[DataFrame]:
        """Read the signers, referrals and steps tables."""
        return [self.read(name) for name in CHILD_TABLE_NAMES]

    def set_aside(self, name: str) -> DataFrame:
        """Return the rows deleted from a table in the versions that are still retained."""
        versions = [
            version
            for version in self._numbers()
            if self._is_marked(version, _COMMITTED)
        ]
        removed = self._changed(versions, name, REMOVE)
        return union_all(
            [create_empty_df(self.spark, TABLE_SCHEMAS[name]), *removed]
        ).drop("_version")

    def as_data_folder(self) -> DataFolder:
        """Return a queryable `DataFolder` that overlays this store's tables on `seed_dir`."""
        return DataFolder(
            self.seed_dir, {name: self.read(name) for name in _PRIMARY_KEYS}
        )

    def commit(self, *changes: TableChange) -> None:
        """Apply the changes atomically. A key may be removed and inserted in the same commit."""
        version = self._next_number()

        def write_changes(name: str) -> None:
            columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
            table_changes = (change for change in changes if change.table == name)
            rows = union_all(
                c.rows.select(*columns, F.lit(c.action).alias("action"))
                for c in table_changes
            )
            rows.write.parquet(f"{self._folder(version)}/{name}", partitionBy="action")

        run_concurrently(
            self.spark,
            *(partial(write_changes, name) for name in {c.table for c in changes}),
        )
        create_marker(self.spark, f"{self._folder(version)}/{_COMMITTED}")
        if len(self._current()[1]) >= self.max_updates:
            self.compact()

    def compact(self) -> None:
        """Write a full snapshot of the tables as a new version, also usable as a data directory."""
        snapshot_dir = self._folder(self._next_number())

        def write_snapshot(name: str) -> None:
            self.read(name).write.parquet(f"{snapshot_dir}/{name}.parquet")

        run_concurrently(
            self.spark, *(partial(write_snapshot, name) for name in _PRIMARY_KEYS)
        )
        create_marker(self.spark, f"{snapshot_dir}/{_COMPLETE}")

    def _current(self) -> tuple[str, list[int]]:
        """Return the latest snapshot directory and the versions committed after it."""
        versions = []
        for version in reversed(self._numbers()):
            if self._is_marked(version, _COMPLETE):
                return self._folder(version), versions
            if self._is_marked(version, _COMMITTED):
                versions.append(version)
        return self.seed_dir, versions

    def _changed(
        self, versions: list[int], name: str, *actions: str
    ) -> list[DataFrame]:
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        deltas = []
        for version in versions:
            table_dir = f"{self._folder(version)}/{name}"
            for partition in list_dir(self.spark, table_dir):
                if partition.removeprefix("action=") in actions:
                    rows = reader.parquet(f"{table_dir}/{partition}")
                    deltas.append(rows.withColumn("_version", F.lit(version)))
        return deltas

    def _is_marked(self, version: int, marker: str) -> bool:
        return marker in list_dir(self.spark, self._folder(version))

    def _numbers(self) -> list[int]:
        names = list_dir(self.spark, self.path)
        return [int(name[1:]) for name in names if _VERSION_RE.fullmatch(name)]

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"
