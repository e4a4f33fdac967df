"""Test lexicon matching against a reference edit distance, and the toxicity model on held-out texts.

The insults and their misspellings are synthetic test data.
"""

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagemill.llm.lexicon import NO_MATCH, Lexicon, normalise_words
from pagemill.llm.queries import held_out
from pagemill.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.texts import EDGE_CASE_TEXTS, generate_words, prose

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["numbskull", "dolt", "blockhead"]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_nearest_term(word, terms):
    """Return (edit distance, index) of the closest term within its edit limit; ties use the lowest index."""

    def distance(term):
        spelling = term.removesuffix("*")
        prefix_lengths = [len(word)] if term == spelling else range(len(word) + 1)
        edits = min(edit_distance(word[:length], spelling) for length in prefix_lengths)
        return (
            edits if edits <= (len(spelling) >= 4) + (len(spelling) >= 8) else NO_MATCH
        )

    return min(
        [(NO_MATCH, 0), *((distance(term), index) for index, term in enumerate(terms))]
    )


def misspell(rng, word, alphabet):
    """Return the word with one letter substituted, deleted or inserted at a random position."""
    while True:
        pos = rng.randrange(len(word) + 1)
        inserted = rng.choice(["", rng.choice(alphabet)])
        if (
            misspelled := word[:pos] + inserted + word[pos + rng.randint(0, 1) :]
        ) != word:
            return misspelled


@pytest.mark.parametrize("n_terms", [0, 1, 25])
def test_automata_match_reference_edit_distance(n_terms, monkeypatch):
    monkeypatch.setattr("pagemill.llm.lexicon._WALKS_AT_ONCE", 100)
    rng = random.Random(n_terms)

    def generate_word(lengths):
        return "".join(rng.choices("abcñ", k=rng.choice(lengths)))

    spellings = [generate_word([3, 4, 5, 7, 8, 9, 40]) for _ in range(n_terms)]
    lexicon = Lexicon(spelling + rng.choice(["", "", "*"]) for spelling in spellings)
    words = [generate_word(range(12)) for _ in range(400)] + [
        t + "a" * n for t in spellings for n in (0, 9)
    ]
    for _ in range(3):
        spellings = [misspell(rng, spelling, "abcñ") for spelling in spellings]
        words += spellings + ["x" + spelling[1:] for spelling in spellings]
    matches = zip(*lexicon.match(pa.array(words)), strict=True)
    assert list(matches) == [find_nearest_term(word, lexicon.terms) for word in words]


def test_context_separates_quotation_from_abuse(make_documents):
    texts = [
        "You are a numbskull.",
        "What a NUMBSKULL!",
        "you numbskul",
        'The comment "what a numbskull" was removed.',
    ]
    scored_df = ToxicityModel(Lexicon(INSULTS)).score(
        make_documents(enumerate([*texts, "a d0lt"]))
    )
    targeted, plain, misspelled, quoted, obfuscated = rows = scored_df.orderBy(
        "doc_id"
    ).collect()
    assert [row.n_hits for row in rows] == [1] * 5
    assert targeted.score > plain.score == obfuscated.score > 0.5 > quoted.score
    assert targeted.score > misspelled.score > 0.5


def test_learned_lexicon_generalises_to_unseen_texts(spark, make_documents):
    rng = random.Random(1)

    def make_text(insults):
        # "bolt" and "doll" are harmless words at edit distance 1 from an insult.
        words = generate_words(rng, 60) + ["bolt", "doll"] + insults
        return " ".join(rng.sample(words, len(words)))

    rows = [
        (n, make_text(rng.choices(INSULTS, k=2) if n % 5 == 0 else []))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        make_documents(rows + rows[:5]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert set(model.lexicon.terms) == set(INSULTS) and model.harmless == {
        "bolt",
        "doll",
    }

    toxic = [
        make_text(["dolt", "dolt"]),
        make_text(["blokhead", "numbskulll"]),
        prose(1, 900) + " dolt" * 9,
    ]
    clean = [make_text([]), prose(2, 30_000), *EDGE_CASE_TEXTS]
    unseen_df = make_documents(enumerate(toxic + clean)).withColumn("score", F.lit("x"))
    scored_rows = model.score(unseen_df).orderBy("doc_id").collect()
    assert [row.predicted for row in scored_rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 < row.score < 1 for row in scored_rows)


def test_detects_known_terms_without_training_data(spark, make_documents):
    model = train_toxicity_model(
        make_documents([]), spark.createDataFrame([], LABEL_SCHEMA), INSULTS
    )
    assert model.score(make_documents([])).collect() == []
    scored_df = model.score(make_documents([(None, "you dolt"), (None, None)]))
    assert [row.predicted for row in scored_df.collect()] == [1, 0]


def test_raises_when_harmless_words_exceed_limit(spark, make_documents):
    documents = make_documents([(1, "a bolt, a doll"), (2, "the doll, the bolt")])
    labels = spark.createDataFrame([(1, 0), (2, 0)], LABEL_SCHEMA)
    with pytest.raises(ValueError, match="2 harmless words"):
        train_toxicity_model(documents, labels, INSULTS, max_harmless=1)


@pytest.fixture(scope="module")
def sample(spark, samples):
    """Return a model trained on the sample corpus, and the held-out texts grouped by label."""
    documents, labels = (
        spark.read.parquet(f"{samples}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out_rows = (
        documents.join(labels, "doc_id").filter(held_out()).orderBy("doc_id").collect()
    )
    texts = {
        toxic: [row.text for row in held_out_rows if row.toxic == toxic]
        for toxic in (0, 1)
    }
    return train_toxicity_model(documents, labels.filter(~held_out())), texts


def test_recall_is_robust_to_misspelled_terms(sample):
    (model, texts), rng = sample, random.Random(1)

    def misspell_terms(text):
        words = text.split()
        normalised = normalise_words(pa.array(words))
        edits, _ = model.lexicon.match(normalised)
        return " ".join(
            word if n_edits else misspell(rng, form, string.ascii_lowercase)
            for word, form, n_edits in zip(
                words, normalised.to_pylist(), edits, strict=True
            )
        )

    def positive_rate(texts):
        return model.predict(pa.array(texts))[1].mean()

    assert positive_rate(texts[1]) >= 0.9 and positive_rate(texts[0]) <= 0.01
    assert positive_rate(list(map(misspell_terms, texts[1]))) >= 0.9 * positive_rate(
        texts[1]
    )


def test_trained_model_separates_quotation_from_abuse(sample):
    abuse = ["you idiot", "you ydiot", "You stupid, worthless moron!"]
    mentions = [
        'He wrote "you stupid, worthless moron" on it.',
        'The word "idiot" is rude.',
    ]
    _, predicted, _ = sample[0].predict(pa.array(abuse + mentions))
    assert predicted.tolist() == [1] * len(abuse) + [0] * len(mentions)
