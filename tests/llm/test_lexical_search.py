"""Test ranked lexical search against a brute-force BM25 reference implementation."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagemill.llm import lexical_search
from pagemill.llm.lexical_search import LexicalSearch
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.rows import assert_same_rows


def extract_terms(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_bm25_search(items, documents, k, k1=200, b=50):
    bags = {
        n: Counter(extract_terms(text))
        for n, text in documents
        if n is not None and extract_terms(text)
    }
    total_terms = sum(bag.total() for bag in bags.values())
    doc_freq = Counter(term for bag in bags.values() for term in bag)

    def score(terms, bag):
        length_factor = 100 - b + b * bag.total() * len(bags) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + k1 // 10 * length_factor))
            for term in terms & bag.keys()
        )

    for item_id in {n for n, _ in items} - {None}:
        terms = {
            term for n, text in items if n == item_id for term in extract_terms(text)
        }
        top_k = sorted((-score(terms, bag), doc_id) for doc_id, bag in bags.items())[:k]
        yield from (
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
            if neg_score
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(prose(n, rng.randrange(1, 60)) for n in range(200))]
    # Exact duplicates, texts differing only in non-query terms, and equivalence classes that tie.
    texts += ["Kata MORI"] * 100 + [f"mori, kata other{n}" for n in range(30)]
    texts += ["left", "right"] * 9 + [prose(0, 400_000) + " needle"]
    rng.shuffle(texts)
    documents = [*enumerate(texts, -5), *enumerate(texts[:20], -5), (None, "kata")]
    queries = [
        *EDGE_CASE_TEXTS,
        "kata mori kata",
        "left right",
        "needle",
        "unheard",
        "é É İ i",
    ]
    items = [
        *enumerate([*queries, *(prose(n, 8) for n in range(12))]),
        (3, "shi"),
        (None, "ka"),
    ]
    return items, documents


def make_items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize(
    "search",
    [LexicalSearch(), LexicalSearch(k=7, k1_percent=120, b_percent=75, block_items=12)],
)
def test_matches_brute_force(spark, make_documents, corpus, search, monkeypatch):
    monkeypatch.setattr(lexical_search, "_SCORES_AT_ONCE", 400)
    items, documents = corpus
    result = search.search(make_items(spark, items), make_documents(documents))
    expected = reference_bm25_search(
        items, documents, search.k, search.k1_percent, search.b_percent
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(("vocabulary_bytes", "n_scans"), [(1 << 20, 1), (1, 3)])
def test_blocks_share_scan_within_vocabulary_limit(
    spark, make_documents, vocabulary_bytes, n_scans
):
    def count_read(text):
        n_read.add(1)
        return text

    n_read = spark.sparkContext.accumulator(0)
    items = [(n, prose(n, 8)) for n in range(30)]
    documents = [(n, prose(n % 40, 20)) for n in range(60)]
    instrumented_docs = make_documents(documents).withColumn(
        "text", F.udf(count_read)("text")
    )
    search = LexicalSearch(k=5, block_items=10, vocabulary_bytes=vocabulary_bytes)
    result = search.search(make_items(spark, items), instrumented_docs)
    assert_same_rows(result, reference_bm25_search(items, documents, 5))
    assert n_read.value == n_scans * len(documents)


def test_classes_keep_lowest_k_ids_and_handle_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0))
    rows = [(n, b"one", 100) for n in range(50, 0, -1)] + [
        (60, b"one", 99),
        (61, b"two", 100),
    ]
    rows.append((0, b"", 100))
    bags = spark.createDataFrame(rows, "doc_id long, bag binary, length_factor long")
    classes = LexicalSearch(k=3).classes(bags)
    assert_same_rows(classes.select("members"), [([1, 2, 3],), ([60],), ([61],)])
    plan = classes._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 1
        and "WindowGroupLimit" in plan.partition("Exchange")[2]
    )


@pytest.mark.parametrize(("items", "documents"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_results(spark, make_documents, items, documents):
    result = LexicalSearch().search(make_items(spark, items), make_documents(documents))
    assert (
        result.columns == ["item_id", "rank", "doc_id", "score"]
        and result.collect() == []
    )


def test_ignores_extra_input_columns(spark, make_documents):
    items = [(1, "a b")]
    documents = [(1, "a"), (2, "b b"), (3, "c")]
    colliding_columns = dict.fromkeys(
        ["rank", "score", "bag", "term", "n_terms"], F.lit("x")
    )
    result = LexicalSearch().search(
        make_items(spark, items).withColumns(colliding_columns | {"doc_id": F.lit(9)}),
        make_documents(documents).withColumns(
            colliding_columns | {"item_id": F.lit(9)}
        ),
    )
    assert_same_rows(result, reference_bm25_search(items, documents, 50))
