"""SentencePiece BPE with seeded merge-dropout (Provilkov, Emelianenko and Voita, 2020).

BPE keeps a priority queue of adjacent symbol pairs that form a piece, and merges the best pair
until the queue is empty. Here a popped candidate is skipped if a hash of the seed, document,
position and piece falls below the dropout rate. Different seeds therefore give different
segmentations of the same text, while reruns and task retries are deterministic.
"""

import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.arrays import (
    code_points,
    cut_bytes,
    flatten_bytes,
    hash_pairs,
    to_list_array,
    lengths_to_offsets,
)
from pagemill.llm.batches import make_text_udf, sanitise_text, expand_struct

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_MERGED = -1
# Queue entries pack rank (high bits) and position, so the minimum is the leftmost best candidate.
_POSITION_BITS, _NO_CANDIDATE = 32, 1 << 62
# Runs of up to this many characters use the vectorised NumPy merge.
_LOCKSTEP_LETTERS = 64
_PROBE_TEXT = (
    "  The ﬁrst naïve  tokenizers misunderstood\tｗide 文字, 1234567 and \U0001f9ff.\n"
)


def encode(
    documents: DataFrame, model: "PieceModel", dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add `piece_ids` and a `lossless` flag for whether they decode to the exact input text.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as
    bytes, whereas SentencePiece treats it as a space. A null or empty text has no ids. Rows
    with the same `doc_id` (including null) and the same text get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> tuple:
        ids = model.encode(texts, keys.to_numpy(), dropout)
        return ids, pc.equal(model.decode(ids), texts)

    encode_udf = make_text_udf(encode_batch, "piece_ids array<int>, lossless boolean")
    return expand_struct(
        documents, encode_udf(sanitise_text(), F.xxhash64(F.lit(seed), "doc_id"))
    )


def decode(rows: DataFrame, model: "PieceModel") -> DataFrame:
    """Decode `piece_ids` into a `text` column; a null list decodes to null.

    Null, control and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        texts = [
            model.decode(ids[start : start + 256]) for start in range(0, len(ids), 256)
        ]
        return pc.if_else(ids.is_valid(), pa.concat_arrays(texts), None)

    return rows.withColumn("text", decode_batch("piece_ids"))


class PieceModel:
    """A BPE model with byte fallback and no text normalisation other than one leading space."""

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self._unknown = processor.unk_id()
        self._size = processor.vocab_size()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        self._id_of = {
            processor.id_to_piece(piece).replace(_SPACE_MARKER, " "): piece
            for piece in range(self._size)
            if not any(check(piece) for check in special_checks)
        }
        scores = np.array(processor.get_score(list(range(self._size))))
        self._ranks = np.unique(-scores, return_inverse=True)[1]
        probe_ids = self.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), dropout=0
        )
        if (
            probe_ids[0].as_py() != processor.encode(_PROBE_TEXT)
            or self._unknown in self._byte_ids
        ):
            raise ValueError(f"{path} is not a lossless BPE model with byte fallback")

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode non-null texts as ids. Each text's 64-bit key determines the skipped merges."""
        codepoints, offsets = code_points(
            [text and f" {text}" for text in texts.to_pylist()]
        )
        symbols = self._symbol_of.take(codepoints, mode="clip")
        keys = np.repeat(keys - offsets[:-1], np.diff(offsets)) + np.arange(
            len(codepoints)
        )
        # Split between characters that are never adjacent in a piece, as no merge can span them.
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for length in np.unique(lengths[lengths > 1]):
            indices = starts[lengths == length] + np.arange(length)[:, None]
            if length <= _LOCKSTEP_LETTERS:
                symbols[indices] = self._merge_side_by_side(
                    symbols[indices], keys[indices], dropout
                )
            else:
                for run in indices.T:
                    symbols[run] = self._merge_one(
                        symbols[run].tolist(), keys[run], dropout
                    )
        return self._with_byte_fallback(symbols, codepoints, offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= self._size), self._unknown, flat_ids
        )
        data, byte_offsets = flatten_bytes(self._spellings.take(flat_ids))
        texts = cut_bytes(
            data,
            byte_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        decoded = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _merge_one(
        self, symbols: list[int], keys: np.ndarray, dropout: float
    ) -> list[int]:
        """Apply BPE merges to one run, storing each merged piece at its first character's index."""
        symbols, heap = [*symbols, self._unknown], []
        previous = list(range(-1, len(symbols) - 1))

        def push_candidate(left: int, right: int) -> None:
            pair = self._pair(symbols[left], symbols[right])
            if pair in self._merges:
                heapq.heappush(
                    heap, (int(self._ranks[self._merges[pair]]), left, right, pair)
                )

        for right in range(1, len(symbols)):
            push_candidate(right - 1, right)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            piece = self._merges[pair]
            current_pair = (symbols[left], symbols[right])
            if current_pair == divmod(pair, self._size) and _dropout_keep_mask(
                np.array([piece]), keys[left : left + 1], dropout
            ):
                symbols[left], symbols[right] = piece, _MERGED
                next_idx = left + int(self._widths[piece])
                previous[next_idx] = left
                push_candidate(left, next_idx)
                push_candidate(previous[left], left)
        return symbols[:-1]

    def _merge_side_by_side(
        self, runs: np.ndarray, keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Vectorised `_merge_one` over columns. Each iteration pops one candidate per column."""
        n_runs, keys = runs.shape[1], keys.ravel()
        symbols = np.append(runs, np.full(n_runs, self._unknown))
        indices = np.arange(len(symbols))
        previous = np.roll(indices, n_runs)
        queue = np.full(len(symbols), _NO_CANDIDATE)
        candidates = np.zeros_like(symbols)
        pairs, pieces, priorities = self._merge_table

        def update_candidates(left: np.ndarray, right: np.ndarray) -> None:
            pair_idx = pairs.get_indexer(self._pair(symbols[left], symbols[right]))
            queue[left], candidates[left] = (
                priorities[pair_idx] | left,
                pieces[pair_idx],
            )

        update_candidates(indices[: -2 * n_runs], indices[n_runs:-n_runs])
        while (best := queue.reshape(-1, n_runs).min(axis=0)).min() < _NO_CANDIDATE:
            left = best[best < _NO_CANDIDATE] & (2**_POSITION_BITS - 1)
            queue[left] = _NO_CANDIDATE
            left = left[_dropout_keep_mask(candidates[left], keys[left], dropout)]
            piece, right = candidates[left], left + self._widths[symbols[left]] * n_runs
            symbols[left], symbols[right], queue[right] = piece, _MERGED, _NO_CANDIDATE
            next_idx = left + self._widths[piece] * n_runs
            previous[next_idx] = left
            update_candidates(left, next_idx)
            update_candidates(previous[left], left)
        return symbols[:-n_runs].reshape(runs.shape)

    def _with_byte_fallback(self, symbols, codepoints, offsets) -> pa.Array:
        piece_starts = np.flatnonzero(symbols != _MERGED)
        ids = symbols[piece_starts].astype(np.int32)
        offsets = np.searchsorted(piece_starts, offsets)
        if (is_unknown := ids == self._unknown).any():
            data, byte_offsets = flatten_bytes(
                pa.array(map(chr, codepoints[piece_starts[is_unknown]].tolist()))
            )
            n_ids = np.ones(len(ids), np.int64)
            n_ids[is_unknown] = np.diff(byte_offsets)
            ids = np.repeat(ids, n_ids)
            offsets = lengths_to_offsets(n_ids)[offsets]
            ids[ids == self._unknown] = self._byte_ids[data]
        return to_list_array(ids, offsets)

    def _pair(self, left, right):
        return left * self._size + right

    @cached_property
    def _merges(self) -> dict[int, int]:
        """Mapping from each mergeable pair to its merged piece id."""
        piece_to_id = self._id_of
        return {
            self._pair(piece_to_id[text[:split]], piece_to_id[text[split:]]): piece
            for text, piece in piece_to_id.items()
            for split in range(1, len(text))
            if text[:split] in piece_to_id and text[split:] in piece_to_id
        }

    @cached_property
    def _merge_table(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """Pairs, merged piece ids and priorities, with a trailing sentinel for unknown pairs."""
        pieces = np.array(list(self._merges.values()))
        priorities = np.append(self._ranks[pieces] << _POSITION_BITS, _NO_CANDIDATE)
        return (
            pd.Index(list(self._merges)),
            np.append(pieces, self._unknown),
            priorities,
        )

    @cached_property
    def _neighbours(self) -> pd.Index:
        bigrams = {
            text[i : i + 2] for text in self._id_of for i in range(len(text) - 1)
        }
        symbols = self._symbol_of.take(code_points(list(bigrams))[0], mode="clip")
        return pd.Index(np.unique(self._pair(symbols[0::2], symbols[1::2])))

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        """Piece ids indexed by code point; the last entry maps higher code points to unknown."""
        char_ids = {
            ord(text): piece for text, piece in self._id_of.items() if len(text) == 1
        }
        table = np.full(max(char_ids) + 2, self._unknown)
        table[list(char_ids)] = list(char_ids.values())
        return table

    @cached_property
    def _widths(self) -> np.ndarray:
        widths = np.ones(self._size, np.int64)
        widths[list(self._id_of.values())] = list(map(len, self._id_of))
        return widths

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_bytes = {piece: text.encode() for text, piece in self._id_of.items()}
        id_to_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids)
        }
        return pa.array(
            [id_to_bytes.get(piece, b"") for piece in range(self._size)],
            pa.large_binary(),
        )


def _dropout_keep_mask(
    pieces: np.ndarray, keys: np.ndarray, dropout: float
) -> np.ndarray:
    return (hash_pairs(pieces, keys) >> 32) >= round(dropout * 2**32)
