"""Tests for the corpus queries on sample tables, against reference SQL or held-out labels."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagemill.llm import plain_sql, queries
from tests.support.parallel import precompute_concurrently
from tests.support.rows import assert_same_rows

REFERENCE_SQL = {
    queries.similar_documents: plain_sql.SIMILAR_DOCUMENTS,
    queries.substring_dedup: plain_sql.SUBSTRING_DEDUP,
    queries.nearest_vectors: plain_sql.NEAREST_VECTORS,
    queries.infilling_examples: plain_sql.INFILLING_EXAMPLES,
    queries.ranked_documents: plain_sql.RANKED_DOCUMENTS,
}
# Per query: a SQL metric over its result joined to documents and labels, and the minimum value.
METRIC_THRESHOLDS = {
    queries.toxicity_scores: ("avg((predicted = toxic)::INT) FILTER (held_out)", 0.95),
    queries.document_languages: (
        "avg((lang_pred = lang)::INT) FILTER (held_out)",
        0.99,
    ),
    queries.quality_verdicts: (
        "avg((kept = quality)::INT) FILTER (n_words >= 10)",
        0.98,
    ),
    queries.token_counts: (
        "min((n_bytes = strlen(text) AND over_limit = (n_tokens > 1024)))",
        1,
    ),
    queries.packed_pieces: ("sum(length) / 4096 / count(DISTINCT sequence_id)", 0.99),
    queries.dropout_pieces: ("min(lossless)", 1),
    queries.secret_spans: ("min((n_credential > 0) = contains(text, 'token = \"'))", 1),
}


@pytest.fixture(scope="module")
def database(samples):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "benchmark"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{samples}/sf0.01/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def table_of(spark, samples):
    return precompute_concurrently(
        lambda query: query(spark, f"{samples}/sf0.01").toArrow(),
        REFERENCE_SQL | METRIC_THRESHOLDS,
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(table_of, database, query):
    actual = table_of(query)
    expected = database.sql(REFERENCE_SQL[query])
    assert actual.column_names == expected.columns
    assert_same_rows(actual.to_pylist(), expected.fetchall())


@pytest.mark.parametrize("query", METRIC_THRESHOLDS)
def test_covers_every_document_and_meets_metric_threshold(table_of, database, query):
    metric_sql, threshold = METRIC_THRESHOLDS[query]
    database.register("result", table_of(query))
    from_clause = "result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    metrics = database.sql(
        f"SELECT {metric_sql}, count(DISTINCT doc_id) FROM {from_clause}"
    )
    ((metric_value, n_documents),) = metrics.fetchall()
    assert metric_value >= threshold and n_documents == len(
        database.table("documents").fetchall()
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, table_of, samples, tmp_path, query
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0

    for name, overrides in (
        ("documents", {"lang": "xx", "source": "xx"}),
        ("labels", {"toxic": 1}),
    ):
        table = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        rows = [
            row | overrides if is_held_out(row) else row for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), tmp_path / f"{name}.parquet"
        )
    expected = table_of(query).to_pylist()
    assert all(row["held_out"] == is_held_out(row) for row in expected)
    assert_same_rows(query(spark, str(tmp_path)), expected)


def test_reads_documents_from_hadoop_filesystem_uri(spark, make_documents, tmp_path):
    make_documents([(1, "one"), (2, None)]).write.parquet(
        f"{tmp_path}/real/documents.parquet"
    )
    (tmp_path / "linked").symlink_to(tmp_path / "real")
    mount_key = "fs.viewfs.mounttable.corpus.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    documents = queries.read_documents(spark, "viewfs://corpus/data/linked")
    assert_same_rows(documents.select("doc_id", "text"), [(1, "one"), (2, None)])
