"""Results at a fixed path, replaced atomically by each run of a job.

    results/run-000001/export, failure_log, ...
    results/run-000002/export, failure_log, ...
    results/published/run-000001
    results/published/run-000002

A run writes its tables to a new numbered directory, then commits with a marker file of the same
name in `published`. Readers follow the highest-numbered marker, so they see all of a run's tables
or none, and a failed run leaves the previous results in place. This needs no rename, which object
stores do not support, and nothing is overwritten or deleted.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pagemill.workspace import create_marker, list_dir

PUBLISHED = "published"
RUN_NAME_PATTERN = "run-([0-9]+)"


@contextmanager
def publishing(spark: SparkSession, results_dir: str) -> Iterator[str]:
    """Yield a new run directory and publish it if the block exits without an error."""
    run_number = max(_list_runs(spark, results_dir), default=0) + 1
    run_name = f"run-{run_number:06d}"
    # If two applications pick the same run number, the second fails here.
    create_marker(spark, f"{results_dir}/{run_name}/_STARTED")
    yield f"{results_dir}/{run_name}"
    create_marker(spark, f"{results_dir}/{PUBLISHED}/{run_name}")


def iter_current_tables(
    spark: SparkSession, results_dir: str
) -> Iterator[tuple[str, str]]:
    """Yield the name and path of each table's latest published version, newest first."""
    seen = set()
    for _, run in sorted(
        _list_runs(spark, f"{results_dir}/{PUBLISHED}").items(), reverse=True
    ):
        for name in list_dir(spark, f"{results_dir}/{run}"):
            if not name.startswith("_") and name not in seen:
                seen.add(name)
                yield name, f"{results_dir}/{run}/{name}"


def current(spark: SparkSession, results_dir: str, name: str) -> str:
    """Return a table's latest published path, or raise `FileNotFoundError` if there is none."""
    for table, path in iter_current_tables(spark, results_dir):
        if table == name:
            return path
    raise FileNotFoundError(f"no run has published {name} in {results_dir}")


def _list_runs(spark: SparkSession, path: str) -> dict[int, str]:
    matches = (re.fullmatch(RUN_NAME_PATTERN, name) for name in list_dir(spark, path))
    return {int(match[1]): match[0] for match in matches if match}
