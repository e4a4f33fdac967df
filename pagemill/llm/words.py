"""Tokenization for the corpus operators: words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pagemill.llm.arrays import flatten_bytes, hash_pairs

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Maximum word length for vectorized hashing. Longer words are rare and are hashed individually.
_CHAINED_BYTES = 128


class WordSpans:
    """The byte spans of the words in a batch of non-null texts, stored in one flat buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `text_offsets[t]`, has one space
    appended, and contains `counts[t]` words starting at word index `offsets[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, "", " ")
        )
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, seeded with its length and chained over 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def update_hashes(
            hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            excess_bits = (np.maximum(8 - (ends - starts), 0) << 3).view(np.uint64)
            return hash_pairs(hashes, chunks[starts] << excess_bits)

        lengths = self.ends - self.starts
        hashes = update_hashes(lengths, self.starts, self.ends)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _CHAINED_BYTES, 8):
            hashes[pending] = update_hashes(
                hashes[pending], self.starts[pending] + offset, self.ends[pending]
            )
            pending = pending[lengths[pending] > offset + 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes
