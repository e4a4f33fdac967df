"""Tests for BPE-dropout: parity with SentencePiece and encode/decode round trips."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pagemill.llm import merge_dropout
from pagemill.llm.arrays import hash_pairs
from pagemill.llm.merge_dropout import PieceModel, decode, encode
from pagemill.llm.tokenizer import tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, prose
from tests.support.rows import assert_same_rows

TEXTS = [
    *(text.replace("▁", "") for text in EDGE_CASE_TEXTS[1:]),
    *(prose(n, lang=lang) for n in range(5) for lang in SYLLABLES),
    *(
        "".join(random.Random(n).choices("ab  e=-\n\U0001f9ff", k=n))
        for n in range(120)
    ),
    " " * 200,
    "international" * 30,
]


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )


def encode_texts(model, texts, dropout):
    return model.encode(
        pa.array(texts), np.arange(len(texts)) << 40, dropout
    ).to_pylist()


def test_ids_match_sentencepiece_without_dropout(model, library):
    assert encode_texts(model, TEXTS, 0) == library.encode(TEXTS)


def test_higher_dropout_yields_more_pieces_and_stays_decodable(model, library):
    segmentations = [
        encode_texts(model, TEXTS, dropout) for dropout in (0, 0.1, 0.5, 1)
    ]
    piece_counts = [sum(map(len, ids)) for ids in segmentations]
    assert piece_counts == sorted(set(piece_counts))
    assert all([*map(library.decode, ids)] == TEXTS for ids in segmentations)
    assert len(encode_texts(model, ["merges"], 1)[0]) == len(" merges")


def test_merges_are_skipped_at_dropout_rate(model):
    unmerged = [len(ids) == 2 for ids in encode_texts(model, ["a"] * 4000, 0.25)]
    assert np.mean(unmerged) == pytest.approx(0.25, abs=0.03)


def test_vectorized_merging_matches_sequential_merging(model, monkeypatch):
    vectorized_ids = encode_texts(model, TEXTS, 0.3)
    monkeypatch.setattr(merge_dropout, "_LOCKSTEP_LETTERS", 0)
    assert encode_texts(model, TEXTS, 0.3) == vectorized_ids


def reference_merge_dropout(library, text, key, dropout):
    """Encode with naive BPE-dropout, trying the best untried adjacent pair until none remain."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    skipped = set()
    while candidates := [
        (-library.get_score(library[a + b]), start, index, a + b)
        for index, ((start, a), (_, b)) in enumerate(pairwise(symbols))
        if library[a + b] != library.unk_id() and (start, a, b) not in skipped
    ]:
        _, start, index, piece = min(candidates)
        draw = (
            hash_pairs(np.array([library[piece]]), np.array([key + start]))[0] / 2**64
        )
        if draw < dropout:
            skipped.add((start, symbols[index][1], symbols[index + 1][1]))
        else:
            symbols[index : index + 2] = [(start, piece)]
    return [library[piece] for _, piece in symbols]


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_dropout_matches_reference(model, library, dropout):
    texts = [
        " ".join(prose(n, 15, lang).split()) for n in range(5) for lang in SYLLABLES
    ]
    texts += ["a" * 70, " " * 20, "international" * 8]
    expected = [
        reference_merge_dropout(library, text, n << 40, dropout)
        for n, text in enumerate(texts)
    ]
    assert encode_texts(model, texts, dropout) == expected


def test_encode_decode_round_trip(make_documents, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]),
        (3, "one"),
        (None, "nameless"),
    ]
    encoded_df = encode(
        make_documents(rows).withColumn("lossless", F.lit("x")), model, dropout=0.2
    )
    decoded_df = decode(encoded_df.drop("text"), model).select(
        "doc_id", "text", "lossless"
    )
    assert_same_rows(decoded_df, [(doc_id, text or "", True) for doc_id, text in rows])


def test_segmentation_depends_only_on_seed_and_document(make_documents, model):
    documents = make_documents([(n, prose(0)) for n in range(6)])

    def collect_segmentations(df, seed):
        return {
            (row.doc_id, *row.piece_ids)
            for row in encode(df, model, seed=seed).collect()
        }

    baseline = collect_segmentations(documents, seed=1)
    assert len({ids[1:] for ids in baseline}) == 6
    assert (
        collect_segmentations(documents.union(documents).repartition(3), seed=1)
        == baseline
    )
    assert not collect_segmentations(documents, seed=2) & baseline


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    id_lists = [
        None,
        [],
        [1, None, -5, 10**6, *library.encode("ok"), 2],
        [library["<0xFF>"]],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "piece_ids array<int>"
    ).coalesce(1)
    assert [row.text for row in decode(df, model).collect()] == [
        None,
        "",
        "ok",
        "\ufffd",
    ]


def test_empty_input_returns_no_rows(make_documents, model):
    assert decode(encode(make_documents([]), model), model).collect() == []
