"""Executor-side steps of the Jaccard similarity join: shingle sets and exact similarity bounds.

A set is a sorted array of 64-bit shingle hashes. Two similar sets differ in at most `d` shingles,
where `d` depends on the smaller set's size. If the hash range is split into more than `d`
partitions, the sets are identical in at least one (Deng, Li, Wen and Feng, 2015). A *token* is the
hash of a set's shingles in one partition, so similar sets share one of their first `d + 1` tokens
in any fixed order (prefix filtering). `n_spare` counts the tokens beyond that prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pagemill.llm.arrays import cut_bytes, flatten_bytes, run_offsets, sliding_reduce
from pagemill.llm.words import WordSpans

# A token's low bits store its *level*: the hash range is split into 2 ** level partitions.
LEVEL_BITS = 0x1F
_MIN_LEVEL = 6

# A set's join side within a tile. LEFT sets are compared with RIGHT sets, and BOTH_SIDES sets
# are compared with each other.
LEFT, BOTH_SIDES, RIGHT = -1, 0, 1

_POSTING_DTYPE = np.dtype([("token", "<i8"), ("set_key", "<i8"), ("n_spare", "<i4")])


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Shingles are n-grams of `shingle_words` words, with A-Z lower-cased. A shorter text has a single
    shingle containing all its words. A text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text."""
        words = WordSpans(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        shingles, sets = sliding_reduce(hashes, width), []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < width:
                sets.append(sliding_reduce(hashes[start:end], end - start))
            else:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
        return sets

    def describe(self, texts: pa.Array, doc_ids: pa.Array) -> tuple:
        """Return each set's document id, size, 128-bit digest and the 64-bit key used in postings."""
        sets = self.sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            doc_ids,
            list(map(len, sets)),
            digests,
            list(map(_hash_shingle_set, sets)),
        )

    def signatures(self, texts: pa.Array, doc_ids: pa.Array) -> tuple:
        """Return each set's document id and key, with its bitmap and sorted shingles as bytes."""
        sets = self.sets(texts)
        serialized = [shingles.tobytes() for shingles in sets]
        return (
            doc_ids,
            list(map(_hash_shingle_set, sets)),
            list(map(_build_bitmap, sets)),
            serialized,
        )

    def parcels(self, texts: pa.Array, n_buckets: int) -> tuple:
        """Build the texts' postings and serialize them into one binary payload per token bucket."""
        sets_by_key = {
            _hash_shingle_set(shingles): shingles
            for shingles in self.sets(texts)
            if len(shingles)
        }
        token_lists = [
            (key, *entry)
            for key, shingles in sets_by_key.items()
            for entry in self._tokens(shingles)
        ]
        if not token_lists:
            return [], []
        keys, tokens, n_spare = zip(*token_lists, strict=True)
        list_ids = np.repeat(np.arange(len(token_lists)), list(map(len, tokens)))
        tokens = np.concatenate(tokens).view(np.int64)
        indices, buckets = _route_postings(tokens, n_buckets, salt=keys[0])
        # Keep each set's postings contiguous within a payload to improve compression.
        order = np.argsort(buckets * len(token_lists) + list_ids[indices])
        indices, buckets = indices[order], buckets[order]
        columns = [
            tokens[indices],
            np.take(keys, list_ids[indices]),
            np.take(n_spare, list_ids[indices]),
        ]
        offsets = run_offsets(buckets)
        return buckets[offsets[:-1]], cut_bytes(
            np.rec.fromarrays(columns, _POSTING_DTYPE), offsets
        )

    def screen(self, tile: pa.Table) -> tuple[np.ndarray, list[bytes]]:
        """Return the indices of tile rows that may match, each with a bitmask of later candidates.

        Each shingle flips one bit of its set's `bitmap`, so the Hamming distance between two bitmaps
        never exceeds the size of the sets' symmetric difference. This gives an upper bound on overlap.
        """
        sizes = tile["n_shingles"].to_numpy()
        bitmaps = _fold_bitmaps(tile["bitmap"].to_pylist())
        is_candidate = np.zeros((len(tile), len(tile)), bool)
        for row, candidates in iter_candidate_pairs(tile):
            total_sizes = sizes[candidates] + sizes[row]
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                1, dtype=np.int64
            )
            max_overlap = np.minimum(
                (total_sizes - distances) // 2,
                np.minimum(sizes[candidates], sizes[row]),
            )
            is_candidate[row, candidates] = self._suffices(max_overlap, total_sizes)
        tile_indices = np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        )
        return tile_indices, [
            mask.tobytes() for mask in np.packbits(is_candidate[tile_indices], axis=1)
        ]

    def links(self, screened: pa.Table, spanning: bool) -> Iterator[tuple[int, int]]:
        """Yield the candidate pairs from `screen` whose exact overlap meets the threshold.

        If `spanning` is true, skip pairs already connected through their groups or earlier edges.
        """
        screened = screened.sort_by("place")
        doc_ids = screened["doc_id"].to_numpy()
        tile_indices = screened["place"].to_numpy()
        sets = [
            np.frombuffer(buffer, np.int64)
            for buffer in screened["shingles"].to_pylist()
        ]
        components = screened["group"].to_numpy().copy()
        for row, mask in enumerate(screened["partners"].to_pylist()):
            candidates = np.flatnonzero(
                np.unpackbits(np.frombuffer(mask, np.uint8))[tile_indices]
            )
            candidates = candidates[components[candidates] != components[row]]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                total_size = len(sets[row]) + len(sets[candidate])
                if self._suffices(
                    _intersection_size(sets[row], sets[candidate]), total_size
                ):
                    yield doc_ids[row], doc_ids[candidate]
                    if spanning:
                        components[components == components[candidate]] = components[
                            row
                        ]
                        candidates = candidates[
                            components[candidates] != components[row]
                        ]

    def _suffices(self, overlap, total_size):
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _n_needed(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent + 1

    def _level(self, size: int) -> int:
        """Return the level for matching larger sets; the prefix uses at most 80% of its partitions."""
        return max(_MIN_LEVEL, ((5 * self._n_needed(size) - 1) // 4).bit_length())

    def _tokens(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield `(tokens, n_spare)` for each level at which the set can match another."""
        size = len(shingles)
        min_match_size = -(-size * self.percent // 100)
        for level in range(self._level(min_match_size), self._level(size) + 1):
            prefix_length = min(self._n_needed(size), (4 << level) // 5)
            sums = np.add.reduceat(shingles, run_offsets(shingles >> (64 - level))[:-1])
            if len(sums) < prefix_length:
                # Two such sets may match only on empty partitions; one sentinel token covers them all.
                sums = np.append(sums, np.uint64(0))
            yield (sums | LEVEL_BITS) - (LEVEL_BITS - level), max(
                0, len(sums) - prefix_length
            )


def iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows to compare against. The tile must be sorted by `side`.

    Skip pairs that share a `group`, or where one row's `met` equals the other's `set_key`.
    """
    sides, keys, compared_keys, components = (
        tile[name].to_numpy() for name in ("side", "set_key", "met", "group")
    )
    first_non_left = np.searchsorted(sides, BOTH_SIDES)
    for row in range(np.searchsorted(sides, RIGHT)):
        later_rows = slice(max(row + 1, first_non_left), None)
        already_compared = (compared_keys[later_rows] == keys[row]) | (
            keys[later_rows] == compared_keys[row]
        )
        yield row, later_rows.start + np.flatnonzero(
            (components[later_rows] != components[row]) & ~already_compared
        )


def shared_postings(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize a bucket's postings, dropping tokens unique to one set. May emit duplicates."""
    one_per_token = np.empty(0, _POSTING_DTYPE)
    for batch in parcels:
        postings = np.concatenate(
            [one_per_token, flatten_bytes(batch["parcel"])[0].view(_POSTING_DTYPE)]
        )
        order = np.argsort(postings["token"])
        runs = run_offsets(postings["token"][order])
        keys = postings["set_key"][order]
        is_shared = np.minimum.reduceat(keys, runs[:-1]) < np.maximum.reduceat(
            keys, runs[:-1]
        )
        shared = postings.take(order[np.repeat(is_shared, np.diff(runs))])
        one_per_token = postings.take(order[runs[:-1]])
        yield pa.record_batch(
            {name: shared[name].copy() for name in _POSTING_DTYPE.names}
        )


def _route_postings(
    tokens: np.ndarray, n_buckets: int, salt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the postings to shuffle and their destination buckets.

    One posting per token goes to the unsalted bucket. A token repeated in this batch is already
    known to be shared, so all its postings also go to a salted bucket to reduce skew from hot tokens.
    """
    order = np.argsort(tokens)
    runs = run_offsets(tokens[order])
    first_indices = order[runs[:-1]]
    repeated_indices = order[np.repeat(np.diff(runs) > 1, np.diff(runs))]
    partition_keys = np.concatenate(
        [tokens[first_indices], tokens[repeated_indices] ^ salt]
    )
    return (
        np.concatenate([first_indices, repeated_indices]),
        (partition_keys >> 8) % n_buckets,
    )


def _hash_shingle_set(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) - 2**63


def _build_bitmap(shingles: np.ndarray) -> bytes:
    n_bits = max(64, 4 << len(shingles).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the smallest width and stack them as the rows of a matrix."""
    width = min(map(len, bitmaps)) // 8
    reshaped = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, width) for bitmap in bitmaps
    )
    return np.stack(list(map(np.bitwise_xor.reduce, reshaped)))


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    indices = np.searchsorted(right.view(np.uint64), left.view(np.uint64))
    return np.count_nonzero(right.take(indices, mode="clip") == left)
