"""Test approximate queries against exact values and evaluate models on held-out bills."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from pagemill.catalog import QUERIES
from pagemill.learning.communities import find_communities
from pagemill.learning.positions import embed_signers
from tests.support.model import ReferenceModel, group_by, key_parts, to_date, year_of
from tests.support.parallel import precompute_concurrently
from tests.support.rows import assert_same_rows


@pytest.fixture(scope="module")
def large(samples):
    return ReferenceModel(str(samples / "sf0.1"))


@pytest.fixture(scope="module")
def rows_of(spark, model, large):
    inputs = {
        "signer_influence": model,
        "approval_prediction": large,
        "title_topics": large,
        "signer_communities": model,
        "signer_positions": model,
        "approx_keyword_reach": model,
        "approx_signer_reach": model,
        "approx_report_delay_quantiles": large,
        "approx_frequent_title_phrases": large,
        "audit_sample": large,
        "committee_prediction": model,
        "keyword_suggestion": model,
        "cosigner_recommendation": model,
    }
    return precompute_concurrently(
        lambda name: QUERIES[name](spark, inputs[name].data_dir).collect(), inputs
    )


def words(text):
    return [word.lower() for word in re.findall(r"[^\W\d_]+", text or "")]


def signers_by_bill(reference):
    signers = defaultdict(set)
    for name, bills in reference.bills_of.items():
        for key in bills:
            signers[key].add(name)
    return signers


def get_lead_values(reference, table, column):
    values = {
        row.expediente: getattr(row, column)
        for row in reference.rows(table)
        if row.ord == 0
    }
    return {key: value for key, value in values.items() if value is not None}


def get_keys_since_year(reference, year):
    return sorted(key for key in reference.bills if (year_of(key) or 0) >= year)


def test_keyword_reach(rows_of, model):
    keys_by_group = defaultdict(list)
    for card in (card for card in model.cards if card.key):
        keys_by_group[card.keyword, card.fetch.month].append(card.key)
        keys_by_group[card.keyword, None].append(card.key)
    rows = rows_of("approx_keyword_reach")
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(keys)) for group, keys in keys_by_group.items()],
    )
    for row in rows:
        assert row.approx_bills == pytest.approx(
            len(set(keys_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_signer_reach(rows_of, model):
    bill_signers = signers_by_bill(model)
    rows = rows_of("approx_signer_reach")
    assert_same_rows(
        [row[:2] for row in rows], [(n, len(b)) for n, b in model.bills_of.items()]
    )
    for row in rows:
        signers = set().union(
            *(bill_signers[key] for key in model.bills_of[row.firmante])
        )
        assert row.approx_partners == pytest.approx(len(signers) - 1, rel=0.05, abs=2)


def test_report_delay_quantiles(rows_of, large):
    delays = defaultdict(list)
    steps = large.child_rows("bill_steps")
    for key, referrals in large.child_rows("bill_referrals").items():
        filed_on = key in large.bills and large.bills[key].filed_on
        report_dates = [
            to_date(s.fecha) for s in steps[key].values() if s.movimiento == "Dictamen"
        ]
        if bill_delays := [
            (d - filed_on).days
            for d in report_dates
            if filed_on and d and d >= filed_on
        ]:
            for committee in {row.comision for row in referrals.values()} - {None}:
                delays[committee].append(min(bill_delays))
    rows = rows_of("approx_report_delay_quantiles")
    assert {row.comision: row.n_bills for row in rows} == {
        c: len(d) for c, d in delays.items()
    }
    for committee, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, d in enumerate(sorted(delays[committee]), 1)
                if d == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_frequent_title_phrases(rows_of, large):
    titles = [bill.titulo for bill in large.bills.values() if bill.titulo is not None]
    counts = Counter(
        " ".join(pair) for title in titles for pair in set(pairwise(words(title)))
    )
    estimates = dict(rows_of("approx_frequent_title_phrases"))
    max_error = 0.001 * len(titles)
    assert {
        phrase for phrase, n in counts.items() if n >= 2 * max_error
    } <= estimates.keys()
    for phrase, estimate in estimates.items():
        assert (
            counts[phrase] >= max_error and abs(estimate - counts[phrase]) <= max_error
        )


def test_signer_influence(rows_of, model):
    names = sorted(model.bills_of)
    weights = np.zeros((len(names), len(names)))
    bill_signers = signers_by_bill(model)
    for key, lead in get_lead_values(model, "bill_signers", "firmante").items():
        for name in bill_signers[key] - {lead}:
            weights[names.index(name), names.index(lead)] += 1
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    exact_pagerank = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transitions.T,
        np.full(len(names), 0.15 / len(names)),
    )
    rows = sorted(rows_of("signer_influence"))
    assert [row[:2] for row in rows] == list(
        zip(names, weights.sum(axis=0), strict=True)
    )
    assert [row.influence for row in rows] == pytest.approx(exact_pagerank, rel=0.01)


def test_audit_sample(rows_of, large):
    rows = rows_of("audit_sample")
    strata = group_by(large.bills, lambda key: key_parts(key)[1:])
    sampled = group_by(rows, lambda row: (row.exp_origin, row.anio))
    relative_ranks = []
    assert sampled.keys() == strata.keys()
    for stratum, stratum_rows in sampled.items():
        keys = sorted(strata[stratum])
        assert sorted(row.draw_no for row in stratum_rows) == list(
            range(1, min(25, len(keys)) + 1)
        )
        relative_ranks += [
            (keys.index(row.expediente) + 0.5) / len(keys) for row in stratum_rows
        ]
    assert len({row.expediente for row in rows}) == len(rows)
    assert sum(row.weight for row in rows) == pytest.approx(len(large.bills))
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=0.03)


def test_committee_prediction(rows_of, model):
    rows = rows_of("committee_prediction")
    actual = get_lead_values(model, "bill_referrals", "comision")
    train_counts = Counter(
        c for key, c in actual.items() if key in model.bills and year_of(key) < 2021
    )
    assert sorted(row[:2] for row in rows) == [
        (k, actual.get(k)) for k in get_keys_since_year(model, 2021)
    ]
    assert all(
        row.predicted in train_counts and 0 <= row.confidence <= 1 for row in rows
    )
    baseline_hits = sum(row.actual == train_counts.most_common(1)[0][0] for row in rows)
    assert sum(row.actual == row.predicted for row in rows) >= 3 * baseline_hits > 0


def test_keyword_suggestion(rows_of, model):
    rows = rows_of("keyword_suggestion")
    train_bills = (
        bill for key, bill in model.bills.items() if (year_of(key) or 9999) < 2021
    )
    train_counts = Counter(keyword for bill in train_bills for keyword in bill.tags)
    expected = [
        (key, sorted(model.bills[key].tags)) for key in get_keys_since_year(model, 2021)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert all(
        len(set(row.suggested) & train_counts.keys()) == len(row.suggested) == 3
        for row in rows
    )
    top_keywords = {keyword for keyword, _ in train_counts.most_common(3)}
    baseline_hits = sum(bool(top_keywords & set(row.actual)) for row in rows)
    assert (
        sum(bool(set(row.suggested) & set(row.actual)) for row in rows)
        >= 2 * baseline_hits
        > 0
    )


def test_approval_prediction(rows_of, large):
    rows = rows_of("approval_prediction")
    approved = {
        s.expediente for s in large.rows("bill_steps") if s.movimiento == "Aprobado"
    }
    assert sorted(row[:2] for row in rows) == [
        (k, k in approved) for k in get_keys_since_year(large, 2019)
    ]
    eval_rows = [row for row in rows if year_of(row.expediente) <= 2021]
    labels = np.array([r.approved for r in eval_rows])
    scores = np.array([r.probability for r in eval_rows])
    roc_auc = (
        np.mean(np.sign(np.subtract.outer(scores[labels], scores[~labels])) + 1) / 2
    )
    assert roc_auc >= 0.65
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_title_topics(rows_of, large):
    rows = rows_of("title_topics")
    assert sorted(r.expediente for r in rows) == sorted(
        k for k, b in large.bills.items() if words(b.titulo)
    )

    def get_top_committee_count(group):
        return max(
            Counter(row.comision for row in group if row.comision).values(), default=0
        )

    topics = group_by(rows, lambda row: row.topic)
    assert topics.keys() <= set(range(40))
    for topic_rows in topics.values():
        (topic_words,) = {tuple(row.topic_words) for row in topic_rows}
        vocabulary = {
            word
            for row in topic_rows
            for word in words(large.bills[row.expediente].titulo)
        }
        assert 1 <= len(set(topic_words) & vocabulary) == len(topic_words) <= 10
        assert len(topic_rows) <= len(rows) / 2
    assert sum(
        map(get_top_committee_count, topics.values())
    ) >= 1.5 * get_top_committee_count(rows)


def test_cosigner_recommendation(rows_of, model):
    train_counts = {
        n: sum((year_of(k) or 9999) < 2023 for k in keys)
        for n, keys in model.bills_of.items()
    }
    most_active = sorted(
        filter(train_counts.get, train_counts), key=train_counts.get, reverse=True
    )
    recommendations = group_by(
        sorted(rows_of("cosigner_recommendation")), lambda row: row.firmante
    )
    assert recommendations.keys() == set(most_active)
    for name, signer_rows in recommendations.items():
        assert [row.rank for row in signer_rows] == list(range(1, 11))
        assert (
            len(
                {row.candidate for row in signer_rows} & recommendations.keys() - {name}
            )
            == 10
        )
        assert all(a.score >= b.score for a, b in pairwise(signer_rows))

    hits = baseline_hits = 0
    bill_signers = signers_by_bill(model)
    for key, lead in get_lead_values(model, "bill_signers", "firmante").items():
        if (year_of(key) or 0) >= 2023 and lead in recommendations:
            hits += len(
                bill_signers[key] & {row.candidate for row in recommendations[lead]}
            )
            baseline_hits += len(
                bill_signers[key]
                & set([name for name in most_active if name != lead][:10])
            )
    assert hits >= 2 * baseline_hits > 0


def test_signer_communities_have_higher_modularity_than_blocs(rows_of, model):
    rows = rows_of("signer_communities")
    shared_counts = {
        (a, b): len(x & y) for (a, x), (b, y) in combinations(model.bills_of.items(), 2)
    }
    edge_weights = {pair: n for pair, n in shared_counts.items() if n >= 2}

    def compute_modularity(labels):
        total = sum(edge_weights.values())
        volumes = Counter()
        for pair, n in edge_weights.items():
            for name in pair:
                volumes[labels[name]] += n
        internal_weight = sum(
            n for (a, b), n in edge_weights.items() if labels[a] == labels[b]
        )
        return internal_weight / total - sum(
            (volume / 2 / total) ** 2 for volume in volumes.values()
        )

    assert sorted(row.firmante for row in rows) == sorted(model.bills_of)
    modularity = compute_modularity({row.firmante: row.community for row in rows})
    assert modularity == pytest.approx(rows[0].modularity)
    assert modularity > 1.3 * compute_modularity(
        {row.firmante: row.bloque for row in rows}
    )


def test_signer_positions_cluster_by_bloc(rows_of, model):
    rows = rows_of("signer_positions")
    assert sorted(row.firmante for row in rows) == sorted(model.bills_of)
    distances = defaultdict(list)
    for a, b in combinations((row for row in rows if row.n_bills >= 10), 2):
        distances[a.bloque == b.bloque].append(np.hypot(a.x - b.x, a.y - b.y))
    assert np.mean(distances[True]) < 0.75 * np.mean(distances[False])


def test_embedding_separates_synthetic_blocs(spark):
    rng = random.Random(1)
    rows = {
        (
            str(bill),
            f"{bill % 3 if rng.random() < 0.9 else rng.randrange(3)}-{rng.randrange(30)}",
        )
        for bill in range(900)
        for _ in range(4)
    }
    signatures_df = spark.createDataFrame(sorted(rows), ["expediente", "firmante"])
    embeddings = embed_signers(signatures_df).collect()
    distances = defaultdict(list)
    for a, b in combinations(embeddings, 2):
        distances[a.firmante[0] == b.firmante[0]].append(np.hypot(a.x - b.x, a.y - b.y))
    assert max(distances[True]) < min(distances[False])


def test_tightly_linked_pairs_merge_into_ground_truth_communities(spark):
    # Moving one node out of its pair never improves modularity, so whole pairs must be merged.
    pairs = [(a, b) for a, b in combinations(range(32), 2) if a // 4 == b // 4]
    edges = [(a, b, 8 if a // 2 == b // 2 else 2) for a, b in pairs]
    communities_df, modularity = find_communities(
        spark.createDataFrame(edges, ["src", "dst", "weight"])
    )
    assert (
        len({(row.node // 4, row.community) for row in communities_df.collect()}) == 8
    )
    assert modularity == pytest.approx(7 / 8)
