"""Tests for tokenizer parity with the reference libraries and for the token count cache."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagemill.llm.token_counts import TokenCountCache
from pagemill.llm.tokenizer import Tokenizer, tokenizer_path
from tests.llm.libraries import load_reference_encoder
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.rows import assert_same_rows

FRAGMENTS = [
    *"asZ1'.,!<|é\u0301Σ \n\t\x00\x1c\xa0\u2028文",
    "  ",
    "ll",
    "re",
    "<|endoftext|>",
]


def make_cache(cache_dir, name="byte_bpe_50k.json", **options):
    return TokenCountCache(
        str(cache_dir), Tokenizer.from_file(tokenizer_path(name)), **options
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_ids_match_reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            *map(reference_encode, texts)
        ]

    assert_matches_reference()


def test_counts_tokens_for_every_row(make_documents, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]),
        (3, "one"),
        (None, "nameless"),
        (None, "one"),
    ]
    documents = make_documents(rows).withColumns(
        {"content": F.lit(1), "n_tokens": F.lit("x")}
    )
    encode = load_reference_encoder("byte_bpe_50k.json")
    expected = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]
    assert_same_rows(make_cache(tmp_path).count(documents), expected)
    assert len(pq.read_table(tmp_path)) == len({text or "" for _, text in rows})


def test_only_cache_misses_are_encoded_and_appended(make_documents, tmp_path):
    cache = make_cache(tmp_path)
    cache.count(make_documents([(1, "old text")]))
    # Overwrite the cached count with a sentinel to verify that it is reused, not recomputed.
    (part_file,) = tmp_path.rglob("part*")
    cached_table = pq.ParquetFile(part_file).read()
    pq.write_table(cached_table.set_column(1, "n_tokens", [[99]]), part_file)
    part_file.with_name(f".{part_file.name}.crc").unlink()
    next_batch_df = make_documents([(2, "old text"), (3, "new"), (4, "new")])
    for _ in range(2):
        assert_same_rows(cache.count(next_batch_df), [(2, 8, 99), (3, 3, 1), (4, 3, 1)])
        assert len(pq.read_table(tmp_path)) == 2


def test_cache_entries_are_keyed_by_tokenizer(make_documents, tmp_path):
    documents = make_documents([(1, "UNBELIEVABLY"), (2, "unbelievably")])
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        n_tokens = len(load_reference_encoder(name)("unbelievably"))
        counts = make_cache(tmp_path, name, normalize=F.lower).count(documents)
        assert_same_rows(counts, [(1, 12, n_tokens), (2, 12, n_tokens)])
    assert len(pq.read_table(tmp_path)) == 2


def test_empty_input_returns_no_rows(make_documents, tmp_path):
    assert make_cache(tmp_path).count(make_documents([])).collect() == []
