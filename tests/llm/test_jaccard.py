"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from pagemill.llm.jaccard import JaccardJoin
from pagemill.llm.shingles import JaccardSimilarity, iter_candidate_pairs
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_templated_texts,
    generate_words,
    prose,
    split_words,
)
from tests.support.parallel import precompute_concurrently
from tests.support.rows import assert_same_rows

PAIR_JOINS = [
    JaccardJoin(JaccardSimilarity(*params), tile_shingles=3000)
    for params in [(5, 80), (1, 50)]
]
GROUP_JOINS = [JaccardJoin(), JaccardJoin(JaccardSimilarity(3, 90), tile_shingles=2000)]


def shingle_set(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(sets, threshold_percent):
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def find_connected_components(sets, threshold_percent):
    labels = {doc_id: doc_id for doc_id in sets}
    for pair in find_similar_pairs(sets, threshold_percent):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        if low < high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


@pytest.fixture(scope="module")
def rows():
    """Generate clusters of near-duplicate texts of varied length, many with a shared header."""
    rng = random.Random(1)
    boilerplate = generate_words(rng, 40)
    texts = [*EDGE_CASE_TEXTS, "TWO words", "É x", "é x"]
    for length in [1, 3, 5, 8, 12, 20, 45, 100, 170, 205, 420, 460, 900]:
        cluster = [generate_words(rng, length)]
        for _ in range(14):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 2 + length // 25)
                )
            )
        texts += [" ".join(rng.choice([[], boilerplate]) + words) for words in cluster]
    texts += [prose(2, 20_000), prose(2, 20_000)[3000:]]
    return list(zip(rng.sample(range(-100, 900), len(texts)), texts, strict=True))


@pytest.fixture(scope="module")
def outcome(make_documents, rows):
    """Precompute each join's pairs or groups; grouping also gets duplicate and null-ID rows."""

    def run_join(join):
        if join in PAIR_JOINS:
            return [df.collect() for df in join.pairs(make_documents(rows))]
        documents = make_documents([*rows, *rows[20:30], (None, "one")])
        return join.groups(documents.withColumn("n_shingles", F.lit("x"))).collect()

    return precompute_concurrently(run_join, PAIR_JOINS + GROUP_JOINS)


@pytest.mark.parametrize("join", PAIR_JOINS)
def test_pairs_match_brute_force(outcome, rows, join):
    sets = {
        doc_id: shingle_set(text, join.similarity.shingle_words)
        for doc_id, text in rows
    }
    min_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    members, links = outcome(join)
    assert_same_rows(
        members,
        [(i, len(shingles), min_ids.get(shingles, i)) for i, shingles in sets.items()],
    )
    distinct_sets = {doc_id: shingles for shingles, doc_id in min_ids.items()}
    assert_same_rows(links, find_similar_pairs(distinct_sets, join.similarity.percent))


@pytest.mark.parametrize("join", GROUP_JOINS)
def test_groups_match_connected_components(outcome, rows, join):
    sets = {
        doc_id: shingle_set(text, join.similarity.shingle_words)
        for doc_id, text in rows
    }
    labels = find_connected_components(sets, join.similarity.percent)
    expected = [
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id, _ in rows + rows[20:30]
    ]
    assert_same_rows(outcome(join), [*expected, (None, 1, None)])


def test_threshold_is_inclusive(make_documents):
    words = [f"w{n}" for n in range(10)]
    rows = [(n, " ".join(words[:n])) for n in (10, 9, 8)]
    assert_same_rows(
        JaccardJoin(JaccardSimilarity(1, 90)).pairs(make_documents(rows)).links,
        [(9, 10)],
    )


def test_empty_input_returns_no_groups(make_documents):
    assert JaccardJoin().groups(make_documents([])).collect() == []


@pytest.fixture
def work_of(spark, make_documents):
    """Return a function that groups texts, verifies the groups and reports cost metrics.

    The metrics are comparisons per pair, shingle arrays fetched, and pairs that passed screening.
    """

    def run_instrumented_join(texts):
        compared = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
        n_arrays, n_surviving = (spark.sparkContext.accumulator(0) for _ in range(2))

        class InstrumentedSimilarity(JaccardSimilarity):
            def screen(self, tile):
                assert "shingles" not in tile.column_names
                ids = tile["doc_id"].to_pylist()
                pairs = (
                    (ids[a], ids[b])
                    for a, others in iter_candidate_pairs(tile)
                    for b in others
                )
                compared.add(tuple((min(pair), max(pair)) for pair in pairs))
                return super().screen(tile)

            def links(self, survivors, spanning):
                masks = np.frombuffer(
                    b"".join(survivors["partners"].to_pylist()), np.uint8
                )
                n_arrays.add(len(survivors))
                n_surviving.add(int(np.bitwise_count(masks).sum()))
                return super().links(survivors, spanning)

        join = JaccardJoin(InstrumentedSimilarity(3, 90), tile_shingles=50_000)
        groups = join.groups(make_documents(enumerate(texts))).select(
            "doc_id", "component_id"
        )
        sets = {doc_id: shingle_set(text, 3) for doc_id, text in enumerate(texts)}
        assert_same_rows(groups, find_connected_components(sets, 90).items())
        return Counter(compared.value), n_arrays.value, n_surviving.value

    return run_instrumented_join


def test_near_misses_are_compared_once_and_pruned_before_array_fetch(work_of):
    comparisons, n_arrays, n_surviving = work_of(
        generate_templated_texts(500, n_slots=12, n_values=6)
    )
    assert set(comparisons.values()) == {1}
    assert 0 < n_arrays <= 2 * n_surviving < len(comparisons) / 20


def test_near_duplicate_cost_is_linear(work_of):
    rng = random.Random(1)
    original = generate_words(rng, 400)
    comparisons, n_arrays, _ = work_of(
        [" ".join(apply_random_edits(rng, original, 2)) for _ in range(400)]
    )
    assert comparisons.total() < 2 * 400 and n_arrays < 2 * 400
