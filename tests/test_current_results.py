"""Tests for per-sheet results with new, interrupted and late-arriving runs. Bills are synthetic."""

import csv
import random
from datetime import timedelta
from io import StringIO

import pytest
from pyspark.sql import functions as F

from pagemill.functions import csv_text
from pagemill.jobs.current_results import harvest_runs
from pagemill.sinks import sheet_results
from pagemill.sinks.document_table import RecordStore, record_store
from pagemill.sinks.sheet_results import VERSION_SCHEMA, SheetResults
from tests.support.markup import ERROR_PAGE, START_TIME, card, fetch, page, span
from tests.support.rows import assert_same_rows

SHEETS = [
    (1, 1, "strPalabras", "luz, agua", None, None),
    (2, 1, "strPalabras", "gas", None, None),
]
# Ordered by start time: runs 9 and 5 (sheet 1), then run 7 (sheet 2).
RUNS = [
    (9, 1, START_TIME),
    (5, 1, START_TIME + timedelta(1)),
    (7, 2, START_TIME + timedelta(2)),
]
PAGES = [
    fetch(
        1,
        page(card("1/2024", "UNO"), card("2/2024", labels=span("Ley", "1"))),
        run_id=9,
    ),
    fetch(2, ERROR_PAGE, page_no=2, run_id=9),
    fetch(
        3,
        page(card("3/2024", "TRES"), card("1/2024", "OTRO"), card("?")),
        "luz",
        run_id=5,
    ),
    fetch(4, ERROR_PAGE, "agua", page_no=3, run_id=5),
    fetch(5, ERROR_PAGE, "luz", page_no=10, run_id=5),
    fetch(6, page(card("1/2024")), "gas", run_id=7),
]


def stop(*_):
    raise InterruptedError


def test_result_updates_are_atomic_and_idempotent(
    spark, make_table, tmp_path, published, monkeypatch
):
    def run_harvest(runs, pages):
        tables = {"search_params": SHEETS, "harvest_runs": runs, "result_pages": pages}
        input_dfs = (make_table(*item).coalesce(1) for item in tables.items())
        harvest_runs(*input_dfs, str(tmp_path / "store"), str(tmp_path))

    def read_results(sheet_id):
        """Return the export's columns, its (key, keyword, title) rows and the failure log."""
        (export,), (log,) = (
            published(name, f"sheet-{sheet_id}").iterdir()
            for name in ("export", "failure_log")
        )
        reader = csv.DictReader(StringIO(export.read_text()))
        rows = [(row["Exp"], row["Palabra Clave"], row["Título"]) for row in reader]
        return reader.fieldnames, rows, log.read_text()

    # Run 7 is logged before any of its pages have been ingested.
    run_harvest([RUNS[0], RUNS[2]], PAGES[:2])
    columns, _, log = initial_results = read_results(1)
    assert columns[:3] == ["Exp", "Ord", "Palabra Clave"]
    assert "Ley" in columns and log == "agua: 2\n"
    assert read_results(2) == (columns[:3], [], "")

    writers = iter([sheet_results.write_files, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sheet_results, "write_files", lambda *args: next(writers)(*args))
        run_harvest(RUNS, PAGES)
    assert read_results(1) == initial_results
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RecordStore, "write", stop)
        run_harvest(RUNS, PAGES)

    run_harvest(RUNS, PAGES)
    columns, rows, log = read_results(1)
    assert rows == [
        ("3/2024", "luz", "TRES"),
        ("1/2024", "agua", "UNO"),
        ("1/2024", "luz", ""),
    ]
    assert "Ley" not in columns and log == "luz: 10\nagua: 3\n"
    assert [row[1] for row in read_results(2)[1]] == ["agua", "luz", "gas"]
    assert_same_rows(
        record_store(spark, str(tmp_path / "store"))
        .read()
        .select("expediente", "keywords"),
        [("1/2024", ["agua", "luz", "gas"]), ("2/2024", ["agua"]), ("3/2024", ["luz"])],
    )
    assert spark.read.parquet(str(published("rejects"))).count() == 1

    paths_before_rerun = set(tmp_path.rglob("*"))
    run_harvest(RUNS, PAGES * 2)
    run_harvest(RUNS[:1], PAGES)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_splits_large_export_into_ordered_part_files(spark, tmp_path):
    versions_df = spark.createDataFrame(
        [(-1, (START_TIME, 1, 0))], f"sheet_id bigint, edition {VERSION_SCHEMA}"
    )
    input_rows = [(-1, [-number], str(number)) for number in range(60)]
    input_df = spark.createDataFrame(
        input_rows, "sheet_id bigint, place array<bigint>, id string"
    )
    bills_df = input_df.selectExpr(
        "*", "id AS expediente", "array(map('a', id), map('A', '')) rows"
    )
    results = SheetResults(spark, str(tmp_path), file_bytes=100)
    results.publish(
        versions_df, bills_df, input_df.withColumnRenamed("id", "line"), "run-000001"
    )
    parts = [
        part.read_text().splitlines() for part in tmp_path.glob("sheet--1/*/export/*")
    ]
    assert len(parts) > 5 and {lines[0] for lines in parts} == {
        "Exp,Ord,Palabra Clave,A,a"
    }
    expected_ids = [str(number) for number in reversed(range(60))]
    rows = results.read_exports(results.editions()).orderBy("place").collect()
    assert [row.cells["a"] for row in rows[::2]] == expected_ids and rows[1].cells[
        "A"
    ] == ""
    log = results.read_logs(results.editions()).orderBy("place").collect()
    assert [row.line for row in log] == expected_ids


def test_csv_round_trip_is_lossless(spark):
    rng = random.Random(1)

    def make_field():
        return rng.choice(
            [None, "".join(rng.choices('",\\\n\r\t #añ😀', k=rng.randrange(5)))]
        )

    rows = [[make_field() for _ in range(rng.randint(2, 5))] for _ in range(300)]
    text = F.concat_ws("", F.transform("rows", csv_text.line))
    df = spark.createDataFrame([(rows,)], "rows array<array<string>>").select(
        text.alias("text")
    )
    parsed = F.transform(csv_text.split_csv_rows("text"), csv_text.fields)
    encoded, decoded = df.select("text", parsed).first()
    assert decoded == rows
    assert list(csv.reader(StringIO(encoded, newline=""))) == [
        [x or "" for x in r] for r in rows
    ]
