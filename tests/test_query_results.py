"""Test every query with an exact result against its plain SQL or brute-force reference."""

import duckdb
import pytest

from pagemill.catalog import QUERIES
from pagemill.jobs.shared_harvest import harvest_and_search
from pagemill.operators.substrings import MAX_INLINE_PHRASES
from pagemill.plain_sql import plain_sql, list_sql_queries
from pagemill.schemas import CHILD_TABLE_NAMES, TABLE_SCHEMAS
from pagemill.sinks.bill_store import BillStore
from pagemill.sources.tables import DataFolder, read_table, read_tables
from tests.support.brute_force import EXPECTED, get_shared_store_bills
from tests.support.rows import assert_same_rows


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_plain_sql(result_of, database, name):
    (columns, rows), expected = result_of(name), database.sql(plain_sql(name))
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_brute_force(result_of, model, name):
    (_, rows), expected = result_of(name), list(EXPECTED[name](model))
    assert expected
    assert_same_rows(rows, expected)


def test_both_harvests_share_one_searchable_store(
    spark, data_dir, model, database, tmp_path
):
    inputs = read_tables(
        spark, data_dir, "search_params", "harvest_runs", "result_pages"
    )
    store = BillStore(spark, str(tmp_path / "store"), data_dir)
    rows = harvest_and_search(*inputs, store, str(tmp_path)).collect()
    assert_same_rows([row[:-1] for row in rows], get_shared_store_bills(model))

    cursor = database.cursor()
    for name in ("bills", *CHILD_TABLE_NAMES):
        cursor.register(name, store.read(name).toArrow())
    hits = (
        cursor.sql(plain_sql("bill_search")).select("sheet_id", "expediente").fetchall()
    )
    assert_same_rows(
        [(sheet, row.expediente) for row in rows for sheet in row.sheets], hits
    )


def test_search_handles_keyword_count_above_inline_limit(
    spark, data_dir, model, database, make_table
):
    words = sorted(
        {word for bill in model.bills.values() for word in (bill.titulo or "").split()}
    )
    keywords = ",".join(words[: 2 * MAX_INLINE_PHRASES])
    sheet = make_table("search_params", [(-1, 1, "strPalabras", keywords, None, None)])
    params = read_table(spark, data_dir, "search_params").union(sheet)
    assert len(set(keywords.split(","))) > MAX_INLINE_PHRASES

    cursor = database.cursor()
    cursor.register("search_params", params.toArrow())
    actual = QUERIES["bill_search"](
        spark, DataFolder(data_dir, {"search_params": params})
    )
    assert_same_rows(actual, cursor.sql(plain_sql("bill_search")).fetchall())
