"""Tests for seed-and-extend substring deduplication against a brute-force n-gram reference."""

import random

import pytest
from pyspark.sql import functions as F

from pagemill.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    prose,
    split_words,
)
from tests.support.rows import assert_same_rows


def reference_retained_words(rows, min_words):
    """Yield each row's ID, word count and words not covered by an earlier document's n-grams."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized):
        for i in range(len(words) - min_words + 1):
            first_doc_by_ngram.setdefault(tuple(words[i : i + min_words]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - min_words + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_doc_by_ngram[tuple(words[i : i + min_words])] < doc_id
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(min_words)
        }
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]


def assert_dedup_matches_reference(make_documents, rows, min_words, seed_words):
    documents = make_documents(rows)
    result = remove_duplicate_spans(
        documents, find_duplicate_spans(documents, min_words, seed_words)
    ).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in result]
    assert_same_rows(actual, reference_retained_words(rows, min_words))
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in result
    )
    assert any(0 < row.n_removed < row.n_words for row in result)


def test_matches_reference_on_repeatedly_edited_copies(make_documents):
    rng = random.Random(1)
    variants = [generate_words(rng, 400)]
    for _ in range(60):
        parent = rng.choice(variants)
        variants.append(
            generate_words(rng, 9)
            + apply_random_edits(rng, parent[rng.randrange(40) :], 3)
        )
    texts = [
        *map(" ".join, variants),
        *EDGE_CASE_TEXTS * 2,
        prose(2, 60_000),
        prose(2, 60_000)[900:5000],
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    assert_dedup_matches_reference(
        make_documents, rows + rows[:9], min_words=50, seed_words=12
    )


@pytest.mark.parametrize(("min_words", "seed_words"), [(9, 1), (10, 4), (8, 8)])
def test_handles_ambiguous_anchors_in_two_word_vocabulary(
    make_documents, min_words, seed_words
):
    rng = random.Random(min_words)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.randrange(80))) for _ in range(60)
    ]
    assert_dedup_matches_reference(
        make_documents, list(enumerate(texts)), min_words, seed_words
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(make_documents):
    passage = [f"w{n}" for n in range(120)]
    rows = [
        (1, " ".join(passage)),
        (2, "Intro:\n\n" + "\t".join(passage) + "\nthe  end"),
        (3, " ".join(passage[:49])),
        (4, " ".join(passage[70:])),
        (5, None),
        (None, " ".join(passage)),
    ]
    documents = make_documents(rows).withColumns(
        {"spans": F.lit(7), "n_words": F.lit("x")}
    )
    duplicate_spans = find_duplicate_spans(documents)
    assert_same_rows(duplicate_spans, [(2, 1, 121, 1), (4, 0, 50, 1)])
    expected = dict(rows) | {2: "Intro:\n\nthe  end", 4: ""}
    deduplicated_df = remove_duplicate_spans(documents, duplicate_spans).select(
        "doc_id", "text", "spans"
    )
    assert_same_rows(deduplicated_df, [(*row, 7) for row in expected.items()])


def test_empty_input_returns_no_rows(make_documents):
    documents = make_documents([])
    assert (
        remove_duplicate_spans(documents, find_duplicate_spans(documents)).collect()
        == []
    )
