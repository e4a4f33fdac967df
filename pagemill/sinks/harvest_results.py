"""Outputs common to every harvest: the failure log and `rejects`, the cards without a key."""

from collections.abc import Callable
from typing import Any

from pagemill.operators.cards import PageScanResult
from pagemill.sinks.failure_log import write_failure_log
from pagemill.sinks.reports import write_rejects
from pagemill.sinks.results import publishing
from pagemill.workspace import run_concurrently


def publish_harvest(
    scan: PageScanResult, results_dir: str, job_fn: Callable[[str], Any]
) -> Any:
    """Call `job_fn` with the run directory and return its result.

    The failure log and rejects are written concurrently. The run is published only if all succeed.
    """
    spark = scan.bills.sparkSession
    with publishing(spark, results_dir) as run_dir:
        result, *_ = run_concurrently(
            spark,
            lambda: job_fn(run_dir),
            lambda: write_failure_log(scan.failed, run_dir),
            lambda: write_rejects(scan.keyless, run_dir),
        )
    return result
