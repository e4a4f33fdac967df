"""Tests for each pipeline stage on a synthetic corpus with injected defects."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_repeated_passages, run, write_training_data
from pagemill.workspace import materialize, run_concurrently
from tests.llm.libraries import load_reference_encoder
from tests.llm.texts import prose, split_words
from tests.support.parallel import precompute_concurrently
from tests.support.rows import assert_same_rows

CLEAN_DOCUMENTS = [
    (n, prose(n, 200, lang), lang) for n, lang in enumerate(["aa", "bb"] * 30)
]
CLEAN_DOCUMENTS += [(60, prose(60, 20_000), None, None)]
SHOUTING, FOREIGN, NULL, EMPTY, COPY, NEAR_COPY, EXCERPT, BORROWER = range(100, 108)
PASSAGE = " ".join(split_words(CLEAN_DOCUMENTS[2][1])[20:90])
DEFECTIVE_DOCUMENTS = [
    (SHOUTING, prose(100).upper()),
    (FOREIGN, prose(101, lang="cc"), None),
    (NULL, None),
    (EMPTY, ""),
    (COPY, CLEAN_DOCUMENTS[0][1]),
    (NEAR_COPY, CLEAN_DOCUMENTS[0][1] + " kata"),
    (EXCERPT, PASSAGE),
    (BORROWER, prose(107) + PASSAGE),
    (None, prose(108)),
    CLEAN_DOCUMENTS[5],
]
ALL_IDS = [row[0] for row in CLEAN_DOCUMENTS + DEFECTIVE_DOCUMENTS]
DROPPED_IDS_BY_STAGE = {
    "quality_rules": [SHOUTING, NULL, EMPTY],
    "language_id": [FOREIGN, NULL, EMPTY],
    "near_duplicates": [COPY, NEAR_COPY, None, CLEAN_DOCUMENTS[5][0]],
    "substring_dedup": [COPY, EXCERPT],
}
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "kept",
    "rejected",
    "n_words",
    "n_removed",
    "component_id",
    "start",
]


@pytest.fixture(scope="module")
def documents(make_documents):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    return materialize(
        make_documents(CLEAN_DOCUMENTS + DEFECTIVE_DOCUMENTS).withColumns(extra_columns)
    )


@pytest.fixture(scope="module")
def output_of(spark, documents):
    """Precompute each stage's output rows for the full corpus and for empty input."""

    def run_stage(name):
        stage = dict(STAGES)[name]
        return [
            stage(spark, df, "").collect() for df in (documents, documents.limit(0))
        ]

    return precompute_concurrently(run_stage, dict(STAGES))


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_drops_only_expected_documents(documents, output_of, name):
    output_rows, _ = output_of(name)
    assert_same_rows(
        [(row.doc_id,) for row in output_rows] + [*zip(DROPPED_IDS_BY_STAGE[name])],
        zip(ALL_IDS),
    )
    assert list(output_rows[0].asDict()) == documents.columns
    assert {row[column] for row in output_rows for column in CONFLICTING_COLUMNS} == {
        "x"
    }


def test_removes_duplicate_passage(output_of):
    output_by_id = {
        row.doc_id: (row.text, row.n_chars) for row in output_of("substring_dedup")[0]
    }
    assert output_by_id[BORROWER] == (prose(107), len(prose(107))) and output_by_id[
        NULL
    ] == (None, None)
    assert all(
        output_by_id[doc_id] == (text, len(text))
        for doc_id, text, *_ in CLEAN_DOCUMENTS
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_empty_input_returns_no_rows(output_of, name):
    assert output_of(name)[1] == []


def test_substring_dedup_requires_only_id_and_text_columns(spark, make_documents):
    documents = make_documents([(1, PASSAGE), (2, f"own {PASSAGE}")]).select(
        "doc_id", "text"
    )
    deduplicated_df = cut_repeated_passages(spark, documents, "")
    assert_same_rows(
        deduplicated_df.withColumn("text", F.trim("text")), [(1, PASSAGE), (2, "own")]
    )


def test_packed_sequences_reconstruct_retained_documents(
    spark, documents, tmp_path, published
):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    pieces, _ = run_concurrently(
        spark,
        lambda: run(spark, str(tmp_path)).orderBy("start").collect(),
        lambda: write_training_data(spark, str(tmp_path), str(tmp_path)),
    )
    retained_df, sequences_df = (
        spark.read.parquet(str(published(name))) for name in ("documents", "sequences")
    )
    assert_same_rows(
        retained_df.select("doc_id"),
        [(BORROWER,), *(row[:1] for row in CLEAN_DOCUMENTS)],
    )

    input_ids = dict(sequences_df.select("sequence_id", "input_ids").collect())
    tokens_by_doc = defaultdict(list)
    encode = load_reference_encoder("word_bpe_49k.json")
    for piece in pieces:
        ids = input_ids[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        tokens_by_doc[piece.doc_id] += ids
    assert tokens_by_doc == {
        row.doc_id: [*encode(row.text), 2] for row in retained_df.collect()
    }
