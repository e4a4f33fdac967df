"""Character 4-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

A *symbol* is a lowercased letter or combining mark encoded in 16 bits; any other character maps to
a word boundary. A *gram* packs up to four symbols into 64 bits, with the first in the lowest bits.
No symbol is zero, so n-grams of different lengths never collide and can share one table.

This code runs on the executors; `character_models` estimates and distributes the models.
"""

import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagemill.llm.arrays import (
    code_points,
    to_list_array,
    lengths_to_offsets,
    hash_uint64,
)

ORDER, SYMBOL_BITS = 4, 16
N_SYMBOLS = 2**SYMBOL_BITS - 1

_BOUNDARY = ord(" ")
# The surrogate range contains no characters, so code points wider than 16 bits are mapped into it.
_SURROGATES = range(0xD800, 0xE000)


def extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams ending at each letter and word end, and the 4-gram count per text."""
    char_codes, offsets = code_points(
        [f"{' ' * (ORDER - 1)}{text} " for text in texts.to_pylist()]
    )
    symbol_lookup = np.zeros(char_codes.max() + 1, "<u2")
    symbol_lookup[char_codes] = 1
    distinct_codes = np.flatnonzero(symbol_lookup)
    symbol_lookup[distinct_codes] = [
        _encode_symbol(chr(code)) for code in distinct_codes
    ]
    symbols = symbol_lookup[char_codes]
    in_word = symbols != _BOUNDARY
    is_predicted = in_word[ORDER - 1 :] | in_word[ORDER - 2 : -1]
    grams = np.ndarray(len(is_predicted), "<u8", symbols, strides=symbols.itemsize)
    return grams[is_predicted], np.add.reduceat(
        is_predicted, offsets[:-1], dtype=np.int64
    )


class TextGrams:
    """Texts as dictionary-encoded 4-grams, so that each `distinct` 4-gram is scored only once."""

    def __init__(self, texts: pa.Array):
        grams, self.lengths = extract_grams(texts)
        encoded = pa.array(grams).dictionary_encode()
        self.distinct = encoded.dictionary.to_numpy()
        self._gram_of = encoded.indices.to_numpy().astype(np.intp)
        self._offsets = lengths_to_offsets(self.lengths)

    def totals(self, scores_by_model: Iterable[np.ndarray]) -> pa.Array:
        """Return each text's total score per model, given scores for the `distinct` n-grams."""
        non_empty = np.flatnonzero(self.lengths)
        columns = []
        for scores in scores_by_model:
            columns.append(np.zeros(len(self.lengths)))
            columns[-1][non_empty] = np.add.reduceat(
                scores[self._gram_of], self._offsets[non_empty]
            )
        return columns_to_row_lists(columns, len(self.lengths))

    def occurrences(self, mask: np.ndarray) -> pa.Array:
        """Return each text's n-grams selected by `mask` as signed integers, keeping duplicates."""
        indices = np.flatnonzero(mask[self._gram_of])
        grams = self.distinct.view(np.int64)[self._gram_of[indices]]
        return to_list_array(grams, np.searchsorted(indices, self._offsets))


def columns_to_row_lists(columns: list[np.ndarray], n_rows: int) -> pa.Array:
    """Transpose the columns into an Arrow array with one list per row."""
    return to_list_array(
        np.array(columns).T.ravel(), np.arange(n_rows + 1) * len(columns)
    )


class HashArray:
    """A lookup table from n-grams to numeric rows, sorted by n-gram hash for binary search."""

    def __init__(self, grams: np.ndarray, rows: np.ndarray):
        sort_indices = np.argsort(hashes := hash_uint64(grams.view(np.uint64)))
        self._hashes = np.append(hashes[sort_indices], np.uint64(2**64 - 1))
        self._rows = np.pad(rows[sort_indices], ((0, 1), (0, 0)))

    def get(self, grams: np.ndarray) -> np.ndarray:
        """Return the row for each n-gram, or zeros if it is missing."""
        hashes = hash_uint64(grams)
        indices = np.searchsorted(self._hashes, hashes)
        return self._rows[np.where(self._hashes[indices] == hashes, indices, -1)]


@dataclass(frozen=True)
class CharacterModel:
    """A Kneser-Ney model for one language, with one discount per order starting from unigrams.

    `entries` may hold the full model or only the subset needed for scoring. Each entry has the
    n-gram's count, the total count of its extensions and the number of distinct extensions.
    """

    entries: HashArray
    discounts: Sequence[float]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each 4-gram's last symbol given its context."""
        probability = np.full(len(grams), 1 / N_SYMBOLS)
        for order, discount in enumerate(self.discounts, 1):
            suffixes, inverse = np.unique(
                grams >> SYMBOL_BITS * (ORDER - order), return_inverse=True
            )
            contexts = suffixes & (2 ** (SYMBOL_BITS * (order - 1)) - 1)
            count = self.entries.get(suffixes)[:, 0].astype(float)
            _, total, n_types = self.entries.get(contexts).T.astype(float)
            is_unseen = total == 0
            probability *= ((discount * n_types + is_unseen) / (total + is_unseen))[
                inverse
            ]
            probability += (np.maximum(count - discount, 0) / (total + is_unseen))[
                inverse
            ]
        return -np.log2(probability)


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _BOUNDARY
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point <= N_SYMBOLS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )
