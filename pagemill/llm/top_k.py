"""Exact inner-product search over integer vectors, using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each tile
multiplies one block by one shard and keeps the top `k` hits per query. These partial results are
merged by tree aggregation, so no step holds more than `fan_in` lists per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.arrays import to_list_array
from pagemill.workspace import measure

_LONG = np.iinfo(np.int64)
# Limit on the number of scores a task holds in memory at once.
_SCORES_AT_ONCE = 1 << 21
# `loss` is the negated score, so that the best hit sorts first.
_TOP_K_SCHEMA = "query_id long, shard int, hits array<struct<loss: long, vec_id: long>>"


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null or non-finite."""
    is_invalid = F.exists(vector, lambda x: x.isNull() | ~(F.abs(x) < math.inf))
    return F.when(
        ~is_invalid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class TopKSearch:
    """Finds the top `k` candidates per query. Each block or shard holds about `tile_values` values."""

    k: int = 10
    tile_values: int = 1 << 19
    fan_in: int = 32

    def __post_init__(self):
        if self.k < 1 or self.fan_in < 2:
            raise ValueError("k must be at least 1, and fan_in at least 2")

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score`, breaking ties by lowest `vec_id`.

        Both inputs need `vec_id` and `vector`, an array of integers. A query never matches the
        candidate with the same id. Rows with a null id, vector or component are dropped, and rows
        are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
        zero-padded. Scores are clipped to the 64-bit range.
        """
        blocks, n_blocks = self._deal(queries, "block")
        shards, n_shards = self._deal(candidates, "shard")
        blocks = blocks.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        )
        shards = shards.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        tiles = blocks.groupBy("block", "shard").cogroup(
            shards.groupBy("block", "shard")
        )
        k = self.k

        def search_tile(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
            query_ids, hits = _search_shard(block, shard.sort_by("vec_id"), k)
            shard_ids = pa.repeat(tile_key[1], len(query_ids))
            return pa.table({"query_id": query_ids, "shard": shard_ids, "hits": hits})

        hit_lists = tiles.applyInArrow(search_tile, _TOP_K_SCHEMA)
        ranked = self._merge(hit_lists, n_shards).select(
            "query_id", F.posexplode("hits")
        )
        return ranked.selectExpr(
            "query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score"
        )

    def _deal(self, vectors: DataFrame, partition_col: str) -> tuple[DataFrame, int]:
        valid_vectors = vectors.filter(
            F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
        )
        deduplicated = valid_vectors.groupBy(
            F.col("vec_id").cast("long").alias("vec_id")
        ).agg(F.min("vector").cast("array<long>").alias("vector"))
        materialized, metrics = measure(
            deduplicated, n=F.count("*"), width=F.max(F.size("vector"))
        )
        n_partitions = max(
            1, math.ceil(metrics["n"] * (metrics["width"] or 1) / self.tile_values)
        )
        return (
            materialized.withColumn(
                partition_col, F.pmod(F.hash("vec_id"), F.lit(n_partitions))
            ),
            n_partitions,
        )

    def _merge(self, hit_lists: DataFrame, n_lists: int) -> DataFrame:
        top_hits = F.slice(
            F.sort_array(F.flatten(F.collect_list("hits"))), 1, self.k
        ).alias("hits")
        while n_lists > 1:
            parent = F.floor(F.col("shard") / self.fan_in).alias("shard")
            hit_lists = hit_lists.groupBy("query_id", parent).agg(top_hits)
            n_lists = math.ceil(n_lists / self.fan_in)
        return hit_lists


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Return the block's query ids and their top `k` hits in a shard, which must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"])
    candidates = _to_matrix(shard["vector"])
    n_dims = min(queries.shape[1], candidates.shape[1])
    dtype = _choose_exact_dtype(queries, candidates, n_dims)
    queries = queries[:, :n_dims].astype(dtype)
    candidates = candidates[:, :n_dims].astype(dtype)
    batch_size = max(1, _SCORES_AT_ONCE // max(1, len(vec_ids)))
    hit_lists = []
    for start in range(0, max(1, len(query_ids)), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        losses = -np.clip(scores, -_LONG.max, _LONG.max).astype(np.int64)
        hit_lists.append(
            _select_top_k(losses, query_ids[start : start + batch_size], vec_ids, k)
        )
    return query_ids, pa.chunked_array(hit_lists)


def _select_top_k(
    losses: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray, k: int
) -> pa.Array:
    """Select the `k` smallest losses per row, excluding self-matches, without a full sort."""
    is_candidate = np.ones(losses.shape, bool)
    if len(vec_ids) > k + 1:
        threshold = np.partition(losses, k, axis=1)[:, k, None]
        is_tied = losses == threshold
        is_candidate = (losses < threshold) | (
            is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k + 1)
        )
    row, column = np.nonzero(is_candidate & (query_ids[:, None] != vec_ids))
    column = column[np.lexsort((column, losses[row, column], row))]
    in_top_k = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = row[in_top_k], column[in_top_k]
    hits = pa.StructArray.from_arrays(
        [losses[row, column], vec_ids[column]], ["loss", "vec_id"]
    )
    return to_list_array(hits, np.searchsorted(row, np.arange(len(query_ids) + 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _choose_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray, n_dims: int
) -> type:
    """Return the fastest dtype that computes the inner products without rounding or overflow."""
    bound = n_dims
    for matrix in (queries, candidates):
        bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
    return np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
