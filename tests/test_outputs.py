"""Test non-destructive publishing of results and recovery of interrupted micro-batches."""

from datetime import datetime

import pytest

from pagemill.cli import main
from pagemill.jobs.archives import pack_files
from pagemill.jobs.fetch_followup import log_failures
from pagemill.jobs.page_loading import quarantine_cards
from pagemill.jobs.store_exports import export_store, write_documents
from pagemill.schemas import PAGE_KEY, CHILD_TABLE_NAMES
from pagemill.sinks.fetch_ledger import FetchLedger
from pagemill.sinks.reports import write_batch
from pagemill.sinks.results import publishing
from tests.support.markup import fetch, page
from tests.support.rows import assert_same_rows


@pytest.mark.parametrize(
    "name", ["archives", "failure_log", "rejects", "export", "documents"]
)
def test_run_preserves_existing_output_directory(make_table, tmp_path, published, name):
    pages = make_table("result_pages", [])
    bills = make_table("bills", [])
    child_tables = [make_table(table, []) for table in CHILD_TABLE_NAMES]
    job, *inputs = {
        "archives": (pack_files, make_table("record_files", [])),
        "failure_log": (log_failures, pages),
        "rejects": (quarantine_cards, pages),
        "export": (export_store, bills, child_tables),
        "documents": (write_documents, bills, child_tables),
    }[name]
    (tmp_path / name).mkdir()
    (tmp_path / name / "earlier").write_text("kept")
    job(*inputs, str(tmp_path))
    assert published(name) == tmp_path / "run-000001" / name
    assert [file.read_text() for file in (tmp_path / name).iterdir()] == ["kept"]


def test_each_cli_run_creates_new_directory(make_table, tmp_path, capsys):
    make_table("result_pages", [fetch(1, page())]).write.parquet(
        f"{tmp_path}/result_pages.parquet"
    )
    results_dir = tmp_path / "results"
    (results_dir / "run-000007" / "failure_log").mkdir(parents=True)
    (results_dir / "run-notes").mkdir()
    main(["log-failures", "--data", str(tmp_path), "--results", str(results_dir)])
    run_names = sorted(log.parent.name for log in results_dir.glob("*/failure_log"))
    assert run_names == ["run-000007", "run-000008"]
    main(["show-results", "--results", str(results_dir)])
    assert (
        capsys.readouterr().out
        == f"failure_log\t{results_dir}/run-000008/failure_log\n"
    )


def test_run_is_visible_only_after_completion(spark, tmp_path, published):
    with publishing(spark, str(tmp_path)) as run_dir:
        (tmp_path / run_dir / "export").mkdir()
        with pytest.raises(FileNotFoundError, match="export"):
            published("export")
    assert published("export") == tmp_path / run_dir / "export"


@pytest.mark.parametrize("file_format", ["parquet", "text"])
def test_replayed_batch_appends_only_missing_rows(spark, tmp_path, file_format):
    lines = [("a",), ("a",), ("b",)]
    # Simulate a write interrupted after its first file, before the _SUCCESS marker was written.
    batch_dir = tmp_path / "batch=3"
    spark.createDataFrame(lines[:1], "value string").write.save(
        str(batch_dir), file_format
    )
    (batch_dir / "_SUCCESS").unlink()
    initial_files = set(batch_dir.glob("part-*"))
    for _ in range(2):
        df = spark.createDataFrame(lines, "value string")
        assert_same_rows(write_batch(df, str(tmp_path), 3, file_format), lines)
    assert initial_files < set(batch_dir.glob("part-*"))


def test_ledger_completes_partial_batch_on_replay(spark, tmp_path):
    def record_fetches(batch_id, *fetch_ids):
        schema = f"{PAGE_KEY}, fetched_at timestamp_ntz, fetch_id bigint, state string"
        rows = [(1, "agua", n, datetime(2024, 5, n), n, "good") for n in fetch_ids]
        new = FetchLedger(spark, str(tmp_path)).enter(
            spark.createDataFrame(rows, schema), batch_id
        )
        return sorted(row.fetch_id for row in new.collect())

    assert record_fetches(0, 1) == [1]
    assert record_fetches(0, 1, 2) == [1, 2]
    assert record_fetches(1, 2, 3) == [3]
    entries = spark.read.parquet(str(tmp_path)).select("fetch_id", "batch")
    assert_same_rows(entries, [(1, 0), (2, 0), (3, 1)])
