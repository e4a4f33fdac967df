"""Pack tokenized documents into training sequences using multiway differencing.

    sequences = build_sequences(pack_pieces(split_into_pieces(documents, tokenizer, end_id=2)), pad_id=0)

Document pieces are hash-partitioned into shards of bounded size, and each shard is packed into bins
of near-equal load (Karmarkar and Karp, 1982).
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.arrays import (
    cut_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    ragged_indices,
)
from pagemill.llm.batches import map_texts, sanitise_text
from pagemill.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from pagemill.workspace import measure

SEQUENCE_CAPACITY = 4096


def split_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    max_filler: int = 127,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Differencing can only balance bins as finely as the smallest pieces allow, so a document longer
    than a quarter of the capacity also has up to `max_filler` trailing tokens split off as a filler
    piece. With `max_filler=0`, documents that fit stay whole, at the cost of about 5x the padding.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit
    integers). Null or empty text yields a single piece containing only `end_id`. Every input row
    produces its own pieces, even if its `doc_id` is null or duplicated.
    """

    def split_batch(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        ids, offsets = tokenizer.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        doc_offsets = lengths_to_offsets(doc_tokens)
        long_doc_idx, piece_idx = ragged_indices(doc_tokens // capacity)
        filler_starts = (doc_offsets[1:] - doc_tokens % capacity % (max_filler + 1))[
            doc_tokens > capacity // 4
        ]
        piece_offsets = np.union1d(
            doc_offsets,
            np.append(
                doc_offsets[long_doc_idx] + (piece_idx + 1) * capacity, filler_starts
            ),
        )
        doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
        starts = piece_offsets[:-1] - doc_offsets[doc_idx]
        return (
            doc_ids.take(doc_idx),
            starts,
            np.diff(piece_offsets),
            doc_tokens[doc_idx],
            cut_bytes(ids, piece_offsets),
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        documents.select(sanitise_text(), F.col("doc_id").cast("long")),
        split_batch,
        schema,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pieces_per_shard: int = 2000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, laying pieces out contiguously from 0.

    The layout depends only on `doc_id`, `start` and `length`, so it is independent of input
    partitioning unless thousands of pieces share an id. Sequence ids are unique but not necessarily
    consecutive. Each task holds one shard of about `pieces_per_shard` pieces in memory at a time.
    """
    materialized, stats = measure(pieces, n=F.count("*"), longest=F.max("length"))
    if (stats["longest"] or 0) > capacity:
        raise ValueError(
            f"a piece of {stats['longest']} ids does not fit into {capacity}"
        )
    n_shards = max(1, math.ceil(stats["n"] / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = shard["length"].to_numpy()
        sequence_ids = shard["sequence_id"].to_numpy().copy()
        offsets = np.zeros_like(lengths)
        for bin_idx, row_indices in enumerate(fill_windows(lengths.tolist(), capacity)):
            sequence_ids[row_indices] += bin_idx * n_shards
            offsets[row_indices] = lengths_to_offsets(lengths[row_indices])[:-1]
        for name, values in (("sequence_id", sequence_ids), ("offset", offsets)):
            shard = shard.set_column(shard.schema.get_field_index(name), name, [values])
        return shard

    shard_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards))
    if (
        not materialized.groupBy(shard_id)
        .count()
        .filter(F.col("count") > 4 * pieces_per_shard)
        .isEmpty()
    ):
        # Heavily duplicated or null ids would skew one shard, so hash the materialized row position.
        shard_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_shards))
    # The shard id doubles as the id of the shard's first sequence.
    sharded = materialized.withColumns(
        {"sequence_id": shard_id, "offset": F.lit(0).cast("long")}
    )
    return sharded.groupBy("sequence_id").applyInArrow(pack_shard, sharded.schema)


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Build one row per sequence: `sequence_id`, `input_ids`, and per-piece `doc_ids` and `lengths`.

    `input_ids` is padded to `capacity` unless its length is already a power of two.
    """

    @F.arrow_udf("array<int>")
    def unpack(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        return to_list_array(data.view("<i4"), offsets // TOKEN_ID_DTYPE.itemsize)

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("n_tokens")
    )
    ids = unpack(
        F.aggregate("pieces.ids", F.lit(b""), lambda left, right: F.concat(left, right))
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.concat(ids, F.array_repeat(F.lit(pad_id), n_padding)).alias("input_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Group item indices into bins of near-equal load, adding bins until none exceeds `capacity`."""
    full_bins = [[item] for item, length in enumerate(lengths) if length == capacity]
    remaining = {
        item: length for item, length in enumerate(lengths) if length < capacity
    }
    n_bins = max(1, math.ceil(sum(remaining.values()) / capacity))
    while remaining:
        bins = _partition_by_differencing(remaining, n_bins)
        overflow = sum(max(load - capacity, 0) for load, _ in bins)
        if not overflow:
            return full_bins + [sorted(items) for _, items in bins]
        n_bins += math.ceil(overflow / capacity)
    return full_bins


@dataclass
class _Partial:
    """A partial partition of the items, stored as a min-heap of (load, items) per non-empty bin."""

    windows: list[tuple[int, list[int]]]
    heaviest: int

    def imbalance(self, n_bins: int) -> int:
        return self.heaviest - (
            self.windows[0][0] if len(self.windows) == n_bins else 0
        )

    def absorb(self, other: "_Partial", n_bins: int) -> None:
        """Merge `other` in, pairing bins in opposite load order; each side's fullest pair with empty bins."""
        n_pairs = len(self.windows) + len(other.windows) - n_bins
        own_bins = [heapq.heappop(self.windows) for _ in range(n_pairs)]
        other_bins = [heapq.heappop(other.windows) for _ in range(n_pairs)]
        merged_bins = [
            (a + b, x + y)
            for (a, x), (b, y) in zip(own_bins, reversed(other_bins), strict=True)
        ]
        for entry in merged_bins + other.windows:
            heapq.heappush(self.windows, entry)
            self.heaviest = max(self.heaviest, entry[0])


def _partition_by_differencing(
    lengths: dict[int, int], n_bins: int
) -> list[tuple[int, list[int]]]:
    """Repeatedly merge the two most unbalanced partial partitions until one remains."""
    heap = [
        (-size, item, _Partial([(size, [item])], size))
        for item, size in lengths.items()
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, item, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        if len(first.windows) < len(second.windows):
            first, second = second, first
        first.absorb(second, n_bins)
        heapq.heappush(heap, (-first.imbalance(n_bins), item, first))
    return heap[0][2].windows
