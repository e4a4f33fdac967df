"""Scratch space on the cluster's shared file system, plus file system and write helpers.

Intermediate results are written under `spark.checkpoint.dir`, so they survive executor loss.
"""

import secrets
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems Arrow supports.
_ARROW_SCHEMES = {name: name for name in "file hdfs gs abfs abfss s3".split()} | {
    "s3a": "s3"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagemill-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    return _create_dir(spark, f"{get_shared_dir(spark)}/{purpose}")


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new directory whose path starts with `prefix`, and delete it when the block exits."""
    folder = _create_dir(spark, prefix)
    try:
        yield folder
    finally:
        _remove_scratch_dir(spark, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    folder = create_scratch_dir(spark, "steps")
    token = _SCRATCH_SCOPE.set(folder)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        _remove_scratch_dir(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, lets each reader prune columns, and gives
    the optimizer accurate size statistics for choosing a join strategy.
    """
    return _write_table(rows, _allocate_table_dir(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, calculate: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data.

    Each step's shuffle files are deleted as soon as its table is written. The intermediate tables
    are deleted at the end.
    """
    folder = _allocate_table_dir(spark)
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with scratch_scope(spark), settings_scope(spark, cleanup_conf):
        return _write_table(calculate(), folder)


@contextmanager
def settings_scope(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def measure(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    return _write_with_metrics(rows, _allocate_table_dir(rows.sparkSession), aggregates)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest checkpoint."""

    def __init__(self):
        self._folder: str | None = None

    def measure(self, rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Checkpoint `rows` with metrics, then delete the previous checkpoint it may depend on."""
        previous_dir, self._folder = self._folder, _allocate_table_dir(
            rows.sparkSession
        )
        result = _write_with_metrics(rows, self._folder, aggregates)
        if previous_dir:
            _remove_scratch_dir(rows.sparkSession, previous_dir)
        return result


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that is safe to use after a killed write to the same path."""
    # A unique attempt ID stops the job commit from picking up task output left behind by a
    # killed write; those rows were never visible and are being written again.
    attempt_id = 1 + secrets.randbelow(2**30)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string; reading them one by one takes three JVM round trips per name.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def get_file_status(spark: SparkSession, address: str) -> tuple[str, int]:
    """Return the path and modification time (epoch milliseconds) of the file at a URI."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, _get_jvm_class(spark, "java.net.URI")(address)
    )
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().toString(), status.getModificationTime()


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a URI that Arrow can open in a task; raise `NotImplementedError` if unsupported."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() not in _ARROW_SCHEMES:
        raise NotImplementedError(
            f"tasks cannot open {path}; use {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[uri.getScheme()]}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a path, including subdirectories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def _create_dir(spark: SparkSession, prefix: str) -> str:
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _allocate_table_dir(spark: SparkSession) -> str:
    scope_dir = _SCRATCH_SCOPE.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else create_scratch_dir(spark, "step")
    )


def _write_table(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _write_with_metrics(
    rows: DataFrame, folder: str, aggregates: dict
) -> tuple[DataFrame, dict]:
    if not aggregates:
        return _write_table(rows, folder), {}
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in aggregates.items())
    return _write_table(rows.observe(observation, *metrics), folder), observation.get


def _remove_scratch_dir(spark: SparkSession, scratch: str) -> None:
    """Delete a directory that this module created during the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
