"""Test the character n-gram models against a reference, and language ID on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagemill.llm.kneser_ney import N_SYMBOLS
from pagemill.llm.language_id import train_language_identifier
from pagemill.llm.queries import held_out
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, prose
from tests.support.parallel import precompute_concurrently

LABELLED_DOCUMENTS = [
    (n, prose(n, 60, lang), lang) for n in range(60) for lang in SYLLABLES
]
LABELLED_DOCUMENTS += LABELLED_DOCUMENTS[:5]
SAMPLE_LANGUAGES = ("de", "en", "es", "fr")
# Every leave-one-out subset of the sample languages, plus a single-language set.
TRAINING_LANGUAGE_SETS = [
    tuple(set(SAMPLE_LANGUAGES) - {left_out}) for left_out in SAMPLE_LANGUAGES
] + [("en",)]


def extract_ngrams(text):
    symbols = (
        "   " + "".join(c.lower() if c.isalpha() else " " for c in text or "") + " "
    )
    ngrams = (symbols[start : start + 4] for start in range(len(symbols) - 3))
    return [ngram for ngram in ngrams if not ngram.endswith("  ")]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        self.following = defaultdict(dict)
        self.discount = {}
        for context_length in (3, 2, 1, 0):
            n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
            self.discount[context_length] = n1 / (n1 + 2 * n2)
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, context, symbol):
        lower_order_prob = (
            self.probability(context[1:], symbol) if context else 1 / N_SYMBOLS
        )
        if not (counts := self.following.get(context)):
            return lower_order_prob
        discount = self.discount[len(context)]
        discounted_count = max(counts.get(symbol, 0) - discount, 0)
        return (discounted_count + discount * len(counts) * lower_order_prob) / sum(
            counts.values()
        )

    def bits(self, text):
        return -sum(
            math.log2(self.probability(ngram[:3], ngram[3]))
            for ngram in extract_ngrams(text)
        )


@pytest.fixture(scope="module")
def labelled(make_documents):
    return make_documents(
        [*LABELLED_DOCUMENTS, (1, "unlabelled", None), (2, None, "dd"), (3, "1", "dd")]
    )


@pytest.fixture(scope="module")
def learned_within(labelled):
    """Train an identifier per `max_entries` limit, so tasks hold all, some or no model entries."""
    return precompute_concurrently(
        lambda limit: train_language_identifier(labelled, max_entries=limit),
        [10**6, 600, 0],
    )


@pytest.fixture(scope="module")
def identifier(learned_within):
    return learned_within(10**6)


@pytest.mark.parametrize("context", ["kat", " sh", "zzk", "zzz"])
def test_reference_probabilities_sum_to_one(context):
    model = ReferenceKneserNeyModel([prose(1)])
    symbols = map(chr, range(1, N_SYMBOLS + 1))
    assert sum(
        model.probability(context, symbol) for symbol in symbols
    ) == pytest.approx(1)


@pytest.mark.parametrize("max_entries", [10**6, 600, 0])
def test_scores_match_reference_for_any_max_entries(
    make_documents, learned_within, max_entries
):
    ref_models = [
        ReferenceKneserNeyModel(row[1] for row in LABELLED_DOCUMENTS if row[2] == lang)
        for lang in SYLLABLES
    ]
    texts = [prose(999, 40, lang) for lang in SYLLABLES] + [
        "Kata NAMO",
        "xqj ka 文字",
        "",
        None,
    ] * 2
    documents = make_documents((None, text) for text in texts)
    scored_rows = learned_within(max_entries).models.price(documents, "price").collect()
    assert Counter(row.text for row in scored_rows) == Counter(texts)
    for row in scored_rows:
        assert row.price.length == len(extract_ngrams(row.text))
        assert row.price.bits == pytest.approx(
            [model.bits(row.text) for model in ref_models], rel=1e-9
        )
    assert learned_within(max_entries).limits == learned_within(10**6).limits


def test_identifies_language_of_unseen_texts(make_documents, identifier):
    sizes = [3, 10, 100, 30_000]
    rows = [
        (None, prose(99 + n, n, lang).upper(), "", lang)
        for n in sizes
        for lang in SYLLABLES
    ]
    predictions = identifier.identify(
        make_documents(rows).withColumn("score", F.lit("x"))
    ).collect()
    assert identifier.models.languages == sorted(SYLLABLES) and len(predictions) == len(
        rows
    )
    for row in predictions:
        assert row.lang_pred == row.source and 0.5 < row.score <= 1 and not row.rejected


def test_rejects_non_alphabetic_and_unknown_language_texts(make_documents, identifier):
    non_alphabetic = [*EDGE_CASE_TEXTS[:3], "12 + 34 ́"]
    # Simulate a related language that shares the alphabet and half of the syllables.
    rng = random.Random(1)
    related_syllables = "ka ta na mo ri ko tu ni me ra".split()
    unknown_texts = [
        " ".join("".join(rng.choices(related_syllables, k=3)) for _ in range(60))
    ]
    unknown_texts += ["xqj wvp jjxf qpd", "Γειά σου κόσμε", "𐌰𐌱"]
    predictions = identifier.identify(
        make_documents(enumerate(non_alphabetic + unknown_texts))
    ).collect()
    assert all(row.rejected and 0 <= row.score < 0.5 for row in predictions)
    assert all(
        (row.lang_pred == "und") == (row.text in non_alphabetic) for row in predictions
    )


@pytest.fixture(scope="module")
def share_rejected(spark, samples):
    """Precompute rejection rates on unseen texts, keyed by whether the language was trained on."""
    documents = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")

    def compute_rejection_rates(languages):
        is_known = F.col("lang").isin(*languages)
        identifier = train_language_identifier(documents.filter(is_known & ~held_out()))
        predictions = identifier.identify(documents.filter(~is_known | held_out()))
        return dict(
            predictions.groupBy(is_known)
            .agg(F.avg(F.col("rejected").cast("int")))
            .collect()
        )

    return precompute_concurrently(compute_rejection_rates, TRAINING_LANGUAGE_SETS)


@pytest.mark.parametrize("languages", TRAINING_LANGUAGE_SETS)
def test_rejects_languages_not_in_training_set(share_rejected, languages):
    assert (
        share_rejected(languages)[False] >= 0.9
        and share_rejected(languages)[True] <= 0.02
    )


def test_breaks_ties_alphabetically(make_documents):
    duplicates = make_documents(
        (n, prose(n), lang) for n in range(20) for lang in ("zz", "yy")
    )
    (row,) = (
        train_language_identifier(duplicates)
        .identify(make_documents([(1, prose(99))]))
        .collect()
    )
    assert row.lang_pred == "yy" and row.score <= 0.5 and not row.rejected


def test_empty_training_set_rejects_only_non_alphabetic_texts(make_documents):
    identifier = train_language_identifier(make_documents([]))
    assert identifier.identify(make_documents([])).collect() == []
    predictions = identifier.identify(
        make_documents([(1, "text"), (2, None)])
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
