"""End-to-end CLI tests using input and output files on disk."""

import pytest

from pagemill.cli import COMMANDS, build_parser, main
from tests.support.markup import card, fetch, page
from tests.support.rows import assert_same_rows


def test_help_lists_every_command():
    assert all(name in build_parser().format_help() for name in COMMANDS)


def test_rejects_unknown_query(spark, data_dir):
    with pytest.raises(SystemExit, match="choose from"):
        main(["query", "--name", "nothing", "--data", data_dir])


def test_sheets_loaded_from_csv_can_be_queried(spark, tmp_path):
    (tmp_path / "sheets.csv").write_text(
        "sheet_id,row_no,param,text_value,number_value,date_value\n"
        '1,1,strPalabras,"agua, ""luz""",,\n1,2,strLey,,20002,\n1,3,strFechaFin,,,2020-12-31\n'
    )
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    main(["load-sheets", "--source", str(tmp_path / "sheets.csv"), "--data", data_dir])
    main(
        [
            "query",
            "--name",
            "sheet_form_values",
            "--data",
            data_dir,
            "--output",
            output_dir,
        ]
    )
    expected = [('agua, "luz"',), ("20002",), ("31/12/20",)]
    assert_same_rows(spark.read.parquet(output_dir).select("form_text"), expected)


def test_imports_record_folder_into_record_store(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "12-2019.json").write_text('{"Sumario": {"0": "texto"}}')
    data_dir = str(tmp_path / "data")
    records_dir = str(tmp_path / "records")
    main(["load-record-folder", "--source", str(tmp_path / "old"), "--data", data_dir])
    main(["adopt-files", "--data", data_dir, "--records", records_dir])
    stored_df = spark.read.json(records_dir).select("expediente", "sumario", "anio")
    assert_same_rows(stored_df, [("12/2019", "texto", 2019)])


def test_harvested_and_streamed_bills_can_be_searched(spark, make_table, tmp_path):
    # Two synthetic bills: one from the blank-keyword search, one from a keyword search.
    listing_page = page(card("1-D-2024", "AGUA"))
    keyword_page = page(card("2-D-2024", "AGUAS"))
    fetches = [fetch(1, listing_page, " "), fetch(2, keyword_page)]
    sheets = [(7, 1, "strPalabras", "agua", None, None)]
    for name, rows in (("result_pages", fetches), ("search_params", sheets)):
        make_table(name, rows).write.parquet(f"{tmp_path}/data/{name}.parquet")

    def run_cli(command, *folders):
        main(
            [
                *command.split(),
                *(f"--{name}={tmp_path / name}" for name in ("data", *folders)),
            ]
        )

    run_cli("harvest-all", "records", "results")
    run_cli("import-records", "records", "store")
    run_cli("stream-keywords", "store", "results")
    run_cli("query --name bill_search", "store", "output")
    matches_df = spark.read.parquet(str(tmp_path / "output")).select(
        "sheet_id", "expediente"
    )
    assert_same_rows(matches_df, [(7, "1-D-2024"), (7, "2-D-2024")])
