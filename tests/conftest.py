"""Shared fixtures: a local SparkSession and sample tables extended with edge-case rows."""

import os
import threading
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagemill import workspace
from pagemill.catalog import QUERIES
from pagemill.schemas import TABLE_SCHEMAS
from pagemill.session import build_session
from pagemill.sinks.results import current
from tests.support.model import ReferenceModel
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.parallel import precompute_concurrently

SPARK_CONF = {
    "spark.driver.memory": "4g",
    # Tests are too short to benefit from the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    # Fail on implicit cross joins.
    "spark.sql.crossJoin.enabled": "false",
    # This zone has a DST transition during the synthetic fetches; results must not depend on it.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the `sf0.001`, `sf0.01` and `sf0.1` sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory):
    folder = tmp_path_factory.mktemp("data")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        records = [dict(zip(sample.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def model(data_dir):
    return ReferenceModel(data_dir)


@pytest.fixture(scope="session")
def result_of(request, spark, data_dir):
    """Precompute the columns and rows of each query used by the selected tests."""

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result.columns, result.collect()

    query_tests = (
        item for item in request.session.items if "result_of" in item.fixturenames
    )
    return precompute_concurrently(
        run_query, [item.callspec.params["name"] for item in query_tests]
    )


@pytest.fixture
def make_table(spark):
    """Return a factory that builds a DataFrame from rows using the named table's schema."""
    return lambda name, rows: spark.createDataFrame(rows, TABLE_SCHEMAS[name])


@pytest.fixture
def published(spark, tmp_path):
    """Return a function that resolves a table's current path in `tmp_path` or a subdirectory."""
    return lambda name, subdir="": Path(current(spark, str(tmp_path / subdir), name))


@pytest.fixture
def written_plans(monkeypatch):
    """Return a list that captures the physical plan of each table the test materializes."""
    plans = []
    write_table = workspace._write_table
    test_thread = threading.current_thread()

    def capture_plan_and_write(df, folder):
        if threading.current_thread() is test_thread:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, folder)

    monkeypatch.setattr(workspace, "_write_table", capture_plan_and_write)
    return plans
