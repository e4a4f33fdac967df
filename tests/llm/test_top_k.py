"""Tests for tiled top-k search against brute-force pairwise scoring."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pagemill.llm.top_k import TopKSearch, quantize
from tests.support.rows import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "search", [TopKSearch(4), TopKSearch(4, tile_values=30, fan_in=3)]
)
def test_tie_breaking_matches_reference_across_tile_sizes(spark, search):
    rng = random.Random(1)
    rows = [
        (n, rng.choices([-1, 0, 1], k=rng.choice([0, 2, 3, 3, 3])))
        for n in range(-20, 130)
    ]
    edge_cases = [(None, [9, 9, 9]), (500, None), (501, [9, None, 9]), *rows[:30]]
    vectors = spark.createDataFrame(rows + edge_cases, VECTOR_SCHEMA).withColumn(
        "shard", F.lit("x")
    )
    matches_df = search.search(vectors.filter("vec_id % 5 = 0"), vectors)
    assert_same_rows(matches_df, reference_top_k(rows[::5], rows, 4))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 0]), (3, [2**30 + 1, 1])]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert_same_rows(
        TopKSearch().search(vectors, vectors), reference_top_k(rows, rows, 10)
    )


def test_scores_are_clamped_on_int64_overflow(spark):
    vectors = spark.createDataFrame(
        [(1, [2**62]), (2, [2**62]), (3, [-1])], VECTOR_SCHEMA
    )
    matches_df = TopKSearch().search(vectors.filter("vec_id = 1"), vectors)
    assert_same_rows(matches_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**62))])


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings = spark.createDataFrame(
        [(values,) for values in vectors], "embedding array<float>"
    )
    quantized = embeddings.select(quantize(F.col("embedding"))).collect()
    assert [vector for (vector,) in quantized] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_empty_queries_or_candidates_return_no_matches(spark):
    non_empty_df, empty_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([(1, [1])], [])
    )
    for queries, candidates in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        assert TopKSearch().search(queries, candidates).collect() == []
