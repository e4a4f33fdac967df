"""Test scratch storage and CSV sheet export."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from pagemill.sinks import sheet_export
from pagemill.workspace import (
    IterationCheckpointer,
    materialize_and_clean_up,
    list_dir,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support.rows import assert_same_rows


def get_local_input_files(df):
    return [Path(urlsplit(file).path) for file in df.inputFiles()]


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = urlsplit(get_shared_dir(spark)).path
    assert all(
        file.is_relative_to(shared_dir)
        for file in get_local_input_files(materialize(spark.range(3)))
    )


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = get_local_input_files(materialize(outer_df))
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_intermediate_checkpoints_are_cleaned_up(spark):
    checkpointer = IterationCheckpointer()
    checkpoint_files = []

    def run_iterations():
        first, _ = checkpointer.measure(spark.range(3))
        checkpoint_files.extend(get_local_input_files(first))
        second, _ = checkpointer.measure(first)
        assert not any(file.exists() for file in checkpoint_files)
        checkpoint_files.extend(get_local_input_files(second))
        return second

    assert materialize_and_clean_up(spark, run_iterations).count() == 3
    assert not any(file.exists() for file in checkpoint_files)


def test_sheet_export_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(7)

    # Generate strings from characters that are easily corrupted in a CSV round trip.
    def make_text():
        return "".join(rng.choices('",\\\n\r\t #\0\ufeffaAñ😀', k=rng.randrange(5)))

    names = {make_text() for _ in range(12)} | {"exp", "Ord", "a", "A", "a (2)"}
    rows = [
        (f"#{n}", n, {name: rng.choice([None, make_text()]) for name in names})
        for n in range(200)
    ]
    df = spark.createDataFrame(
        rows, "expediente string, ord int, cells map<string,string>"
    )
    expected = [(key, n, *cell) for key, n, cells in rows for cell in cells.items()]
    assert_same_rows(
        sheet_export.export_sheet(df, str(tmp_path)).read_cells(), expected
    )


def test_every_part_file_header_has_original_column_names(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(40).selectExpr(
        "string(id) AS expediente",
        "0 AS ord",
        "map('ESTADO', 'a', 'Estado', 'b') AS cells",
    )
    sheet_export.export_sheet(df, str(tmp_path))
    files = [part.read_text().splitlines() for part in tmp_path.glob("export/part*")]
    assert len(files) > 1 and sum(len(lines) - 1 for lines in files) == 40
    assert {lines[0] for lines in files} == {"Exp,Ord,ESTADO,Estado"}


def test_sheet_export_uses_long_format_above_column_limit(spark, tmp_path):
    df = spark.range(sheet_export.MAX_COLUMNS).selectExpr(
        "'1/2020' AS expediente", "id AS ord", "map(string(id), 'x') AS cells"
    )
    sheet = sheet_export.export_sheet(df, str(tmp_path))
    expected = [("1/2020", n, str(n), "x") for n in range(sheet_export.MAX_COLUMNS)]
    assert not sheet.is_wide
    assert_same_rows(sheet.read_cells(), expected)


def test_list_dir_uses_constant_number_of_py4j_calls(spark, tmp_path, monkeypatch):
    assert (
        list_dir(spark, str(tmp_path)) == list_dir(spark, f"{tmp_path}/missing") == []
    )
    names = ["ñ 100%", "a, b", "two\nlines", "_note", "x=%2F", *map(str, range(500))]
    for name in names:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda cmd: calls.append(cmd) or send(cmd)
    )
    assert list_dir(spark, str(tmp_path)) == sorted(names)
    assert sum(call.startswith("c\n") for call in calls) < 20
