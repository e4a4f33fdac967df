"""Tests for word splitting and hashing."""

from itertools import permutations

import pyarrow as pa

from pagemill.llm.words import WordSpans
from tests.llm.texts import EDGE_CASE_TEXTS, split_words


def test_word_hashes_are_consistent_and_collision_free():
    chunks = ["abcdefgh", "ABCDEFGH", "12345678", "abc"]
    permuted = [
        "".join(order) for n in (1, 2, 3, 4) for order in permutations(chunks, n)
    ]
    padded = ["x" * n + suffix for n in range(140) for suffix in ("x", "y", "\0")]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " ".join(permuted),
        "\n".join(padded),
        "\t".join(reversed(padded)),
    ]
    words = [word for text in texts for word in split_words(text)]
    hashes = WordSpans(pa.array(texts)).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
