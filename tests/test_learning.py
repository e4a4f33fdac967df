"""Test the models for label leakage and convergence on small synthetic stores."""

import random

import numpy as np
import pytest

from pagemill.learning import positions
from pagemill.learning.approval import predict_approval
from pagemill.learning.communities import find_communities
from pagemill.learning.recommendation import recommend_cosigners
from pagemill.learning.topics import assign_topics
from pagemill.learning.word_votes import predict_committees, suggest_keywords
from pagemill.operators import joins
from pagemill.schemas import TABLE_SCHEMAS
from tests.support.parallel import precompute_concurrently
from tests.support.rows import assert_same_rows

SUBJECTS = ("agua", "salud", "trenes")


def make_synthetic_store(spark, shift):
    """Build bill tables where the subject determines the labels. `shift` rotates 2023's labels."""
    bills, signers, referrals, steps = [], [], [], []
    for number in range(60):
        is_holdout = number >= 45
        key = f"{number}-D-{2023 if is_holdout else 2015}"
        subject = SUBJECTS[number % 3]
        label = SUBJECTS[(number + shift * is_holdout) % 3]
        bills.append((key, None, subject, f"ley de {subject}", [], None, None, [label]))
        signers += [
            (key, 0, f"lead {subject}", None, "A"),
            (key, 1, f"ally {label}", None, "A"),
        ]
        referrals.append((key, 0, label))
        steps.append(
            (key, 0, None, "Aprobado" if label == "agua" else "Giro", None, None)
        )
    rows = dict(
        bills=bills, bill_signers=signers, bill_referrals=referrals, bill_steps=steps
    )
    return [
        spark.createDataFrame(rows[name], TABLE_SCHEMAS[name]).coalesce(1).cache()
        for name in rows
    ]


def approvals(bills, signers, referrals, steps, **options):
    # The lead committee is known at filing, so it is a valid feature and must be excluded here.
    predictions_df = predict_approval(
        bills, signers, referrals.limit(0), steps, **options
    )
    return predictions_df.select("expediente", "probability")


def committees(bills, signers, referrals, steps):
    return predict_committees(bills, referrals).drop("actual")


def keywords(bills, signers, referrals, steps):
    return suggest_keywords(bills).drop("actual")


def cosigners(bills, signers, referrals, steps):
    return recommend_cosigners(signers)


@pytest.fixture(scope="module")
def stores(spark):
    return [make_synthetic_store(spark, shift) for shift in (0, 1)]


@pytest.mark.parametrize("predict", [approvals, committees, keywords, cosigners])
def test_holdout_labels_do_not_leak_into_predictions(stores, predict):
    get_predictions = precompute_concurrently(
        lambda shift: predict(*stores[shift]).collect(), (0, 1)
    )
    assert get_predictions(0)
    assert_same_rows(get_predictions(1), get_predictions(0))


def test_approval_model_converges_within_tolerance(stores):
    def fit_predict(tolerance):
        rows = sorted(approvals(*stores[0], tolerance=tolerance).collect())
        return np.array([row.probability for row in rows])

    get_probabilities = precompute_concurrently(fit_predict, (0.5, 1e-4, 1e-10))
    assert np.abs(get_probabilities(1e-4) - get_probabilities(1e-10)).max() < 0.005
    assert np.abs(get_probabilities(0.5) - get_probabilities(1e-10)).max() > 0.005


def test_each_title_is_assigned_to_nearest_topic_centroid(make_table):
    rng = random.Random(2)
    vocabulary = "agua luz gas tren ruta salud escuela puerto".split()
    titles = [rng.sample(vocabulary, 3) for _ in range(150)]
    rows = [
        (str(n), None, None, " ".join(words), [], None, None, [])
        for n, words in enumerate(titles)
    ]
    assignments = assign_topics(
        make_table("bills", rows).coalesce(1), n_topics=4
    ).collect()
    term_matrix = np.array(
        [[word in row.words for word in vocabulary] for row in assignments], float
    )
    tfidf = term_matrix * np.log((len(term_matrix) + 2) / (term_matrix.sum(axis=0) + 1))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    _, topics = np.unique([row.topic for row in assignments], return_inverse=True)
    centroids = np.array(
        [tfidf[topics == topic].sum(axis=0) for topic in np.unique(topics)]
    )
    similarities = tfidf @ centroids.T / np.linalg.norm(centroids, axis=1)
    assert len(centroids) > 1
    assert similarities[np.arange(len(topics)), topics] == pytest.approx(
        similarities.max(axis=1)
    )


def test_finds_communities_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    edges_df = spark.createDataFrame(
        [(0, 1, 5), (1, 2, 1), (2, 3, 5)], ["src", "dst", "weight"]
    )
    community = dict(find_communities(edges_df.coalesce(1))[0].collect())
    assert community[0] == community[1] != community[2] == community[3]


def test_signer_embeddings_match_exact_svd_without_broadcast(spark, written_plans):
    incidence = np.random.default_rng(3).random((60, 12)) < 0.3
    rows = [(str(bill), f"{signer:02}") for bill, signer in np.argwhere(incidence)]
    embeddings_df = positions.embed_signers(
        spark.createDataFrame(rows, ["expediente", "firmante"])
    )
    assert not any("Broadcast" in plan for plan in written_plans)

    cosigned = incidence[incidence.sum(axis=1) > 1] * 1.0
    weights = cosigned.sum(axis=0) + positions._SHRINKAGE
    normalised = cosigned / np.sqrt(np.outer(cosigned.sum(axis=1), weights))
    expected = np.linalg.svd(normalised)[2][1:3] * np.sqrt(weights.sum() / weights)
    actual = np.array([(row.x, row.y) for row in sorted(embeddings_df.collect())]).T
    assert actual * np.sign(
        (actual * expected).sum(axis=1, keepdims=True)
    ) == pytest.approx(expected, 1e-3)
