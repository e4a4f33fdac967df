"""Tests for JSON tables after interrupted and repeated writes. All documents are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemill import schemas
from pagemill.functions.keys import key_year
from pagemill.sinks import document_table, write_index
from pagemill.sinks.append_table import AppendTable
from pagemill.sinks.document_table import record_store, yearly_archives
from tests.support.rows import assert_same_rows


def members(spark, *numbers):
    name = F.format_string("%d-2020.json", "n").alias("file_name")
    numbers_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(numbers))).alias("n")
    )
    return numbers_df.select(
        name, F.lit("{}").alias("body"), F.lit("2020").alias("anio")
    )


def make_blank_records(keys_df):
    null_cols = {
        f.name: F.lit(None).cast(f.dataType) for f in StructType.fromDDL(schemas.RECORD)
    }
    return keys_df.withColumns(
        null_cols | {"expediente": F.col("expediente"), "anio": key_year()}
    )


def make_records_from_keys(spark, *keys):
    key_col = F.explode(F.lit(list(keys)).cast("array<string>")).alias("expediente")
    return make_blank_records(spark.range(1, numPartitions=1).select(key_col))


def records(spark, *numbers):
    return make_records_from_keys(spark, *(f"{number}/2020" for number in numbers))


def add_with_interrupted_commit(table, df, failing_format):
    """Add rows, simulating an interruption just before `failing_format` files are committed."""
    original_write = AppendTable.write

    def write_or_fail(self, *args):
        if self.file_format == failing_format:
            raise InterruptedError
        original_write(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", write_or_fail)
        table.add(df)


@pytest.mark.parametrize("unwritten", ["json", "parquet"])
@pytest.mark.parametrize(
    ("kind", "make"), [(yearly_archives, members), (record_store, records)]
)
def test_interrupted_write_does_not_lose_or_duplicate_keys(
    spark, tmp_path, kind, make, unwritten
):
    table = kind(spark, str(tmp_path))
    table.add(make(spark, 1))
    add_with_interrupted_commit(table, make(spark, 2), unwritten)
    table.add(make(spark, 3))
    table.add(make(spark, 1, 2, 3))
    expected = make(spark, 1, 2, 3).select(table.key, "anio").collect()
    assert_same_rows(table.read().select(table.key, "anio"), expected)
    assert_same_rows(table.keys(), expected)


def test_recovery_rereads_only_interrupted_write(spark, tmp_path):
    store = record_store(spark, str(tmp_path))
    store.add(records(spark, 1))
    (indexed_file,) = tmp_path.glob("anio=2020/*.json")
    add_with_interrupted_commit(store, records(spark, 2), "parquet")
    indexed_file.write_text("spoilt on purpose, so that reading it fails")
    store.add(records(spark, 2, 3))
    assert_same_rows(store.keys(), [(f"{n}/2020", 2020) for n in (1, 2, 3)])


def test_backfills_index_for_unindexed_documents(spark, tmp_path):
    (tmp_path / "anio=2020").mkdir()
    (tmp_path / "anio=2020" / "copied.json").write_text('{"expediente": "1/2020"}\n')
    store = record_store(spark, str(tmp_path))
    store.add(records(spark, 1, 2))
    assert_same_rows(store.read().select("expediente"), [("1/2020",), ("2/2020",)])
    assert not any(file.endswith(".json") for file in store.keys().inputFiles())
    assert store.keys().count() == 2


def test_compaction_limits_index_files_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(write_index, "_FAN_IN", 3)
    archives = yearly_archives(spark, str(tmp_path))
    file_counts = []
    for number in range(10):
        archives.write(members(spark, number))
        file_counts.append(len(archives.keys().inputFiles()))
    assert file_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(archives.keys(), [(f"{n}-2020.json", "2020") for n in range(10)])


def test_compaction_interrupted_before_marker_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def create_marker_or_fail(session, path):
        if path.endswith("3-0000000001.done"):
            raise InterruptedError
        original_create_marker(session, path)

    original_create_marker = write_index.create_marker
    monkeypatch.setattr(write_index, "create_marker", create_marker_or_fail)
    monkeypatch.setattr(write_index, "_FAN_IN", 2)
    archives = yearly_archives(spark, str(tmp_path))
    archives.add(members(spark, 1))
    with pytest.raises(InterruptedError):
        archives.add(members(spark, 2))
    archives.add(members(spark, 2, 3))
    assert_same_rows(archives.keys(), [(f"{n}-2020.json", "2020") for n in (1, 2, 3)])
    assert archives.read().count() == 3


@pytest.mark.parametrize("exceeded", [None, "_MAX_SPANS", "_MAX_SERIES"])
def test_lookup_supports_all_key_formats(spark, tmp_path, monkeypatch, exceeded):
    if exceeded:
        monkeypatch.setattr(document_table, exceeded, 1)
    stored_keys = [
        "9/2019",
        "10/2019",
        "0010-D-2019",
        "0500-Ñ-2020",
        "1/99999999999",
        "٣/٢٠٢٠",
    ]
    unknown_keys = ["11/2019", "9/2020", "2/99999999999"]
    store = record_store(spark, str(tmp_path))
    store.write(make_records_from_keys(spark, *stored_keys, "0499-D-2020"))
    matches_df = store.look_up(
        make_records_from_keys(spark, *stored_keys, *unknown_keys, None)
    )
    assert_same_rows(matches_df.select("expediente"), [(key,) for key in stored_keys])
    assert store.look_up(make_records_from_keys(spark)).collect() == []


def test_write_lists_only_affected_year_partitions(spark, tmp_path, monkeypatch):
    def spy_read_files(self, paths):
        listed_paths.extend(paths if self.file_format == "json" else [])
        return original_read_files(self, paths)

    store = record_store(spark, str(tmp_path))
    store.add(make_records_from_keys(spark, "1/2019", "1/2020"))
    listed_paths = []
    original_read_files = AppendTable.read_files
    monkeypatch.setattr(AppendTable, "read_files", spy_read_files)
    store.add(make_records_from_keys(spark, "1/2019", "2/2020"))
    store.add(make_records_from_keys(spark, "1/2019"))
    assert listed_paths == [f"{tmp_path}/anio=2020"]
    assert_same_rows(
        store.keys(), [("1/2019", 2019), ("1/2020", 2020), ("2/2020", 2020)]
    )
