"""Toxicity scoring based on a learned lexicon, fuzzy matching and the context of each match.

    model = train_toxicity_model(documents, labels)
    model.score(documents).where("predicted = 0")

A fuzzy match weighs almost as much as an exact match, unless ordinary words often fall at the same
edit distance from the term. Matches in quotation marks or reported speech are mentions rather than
uses, and are down-weighted. Matches near a second-person word target someone, and are up-weighted.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.arrays import to_list_array, run_offsets
from pagemill.llm.batches import map_texts, make_text_udf, sanitise_text, expand_struct
from pagemill.llm.lexicon import NO_MATCH, STEM_MARK, Lexicon, normalise_words
from pagemill.llm.logistic import fit_logistic, sigmoid
from pagemill.operators.joins import lookup
from pagemill.workspace import materialize, measure, scratch_scope

# Reported-speech markers and second-person words in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quoted word term slur"
    " sagte schrieb nannte wort begriff"
    " dit écrit traité mot terme"
    " dijo escribió llamó palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your you're yourself du dich dein tu toi vous tú eres usted".split()
)

# Patterns for tokens that open or close a quotation.
_OPENS_QUOTE = r'(^|\()["“„«]'
_CLOSES_QUOTE = r'[^(]["“”]|»'

_FEATURES = ("used", "dense", "quoted", "aimed")
# Prior coefficients in log-odds: the intercept, then one weight per feature.
_PRIOR_WEIGHTS = (-3.0, 4.0, 0.5, 0.0, 2.0)
# Match weight by edit distance, before discounting for ordinary words at the same distance.
_MATCH_WEIGHTS = (1.0, 0.95, 0.8, 0.0)
# Spurious matches accumulate in long texts, so matches are down-weighted above this word count.
_TYPICAL_WORD_COUNT = 200
# Density is matches per `_DENSITY_WORDS` words. Text length is floored at that of a short sentence.
_DENSITY_WORDS, _LEAST_WORDS = 50, 10

_STEM_LENGTHS = range(4, 8)
# A term needs a minimum precision and log-likelihood ratio, and must rank among the top terms of
# several toxic texts. The last rule drops words that merely co-occur with toxic terms.
_MIN_PRECISION = 0.8
_MIN_EVIDENCE = 6.0
_VOTES_PER_TEXT = 3
_MIN_VOTES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a lexicon, fuzzy-match statistics and feature weights.

    `harmless` is an allowlist of words that resemble misspelled terms. `trust` maps (term index,
    edit distance) to the confidence that any other fuzzy match means the term, defaulting to 1.
    """

    lexicon: Lexicon
    harmless: frozenset[str] = frozenset()
    trust: Mapping[tuple[int, int], float] = field(default_factory=dict)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS
    window: int = 8

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if score >= 0.5) and `n_hits`, using only `text`.

        Null and empty texts get the same score as any other text with no matches.
        """
        score_udf = make_text_udf(
            self.predict, "score double, predicted int, n_hits long"
        )
        return expand_struct(documents, score_udf(sanitise_text()))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return scores, predicted labels and match counts for a batch of non-null texts."""
        features, n_hits = self.features(texts)
        scores = sigmoid(self.weights[0] + (features * self.weights[1:]).sum(axis=1))
        return scores, (scores >= 0.5).astype(np.int32), n_hits

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature matrix (one row of `_FEATURES` per text) and the match counts."""
        tokens = _TokenizedTexts(texts)
        match_weights = self._worth(tokens.forms)[tokens.form_of]
        hits = np.flatnonzero(match_weights)
        text_idx = np.searchsorted(tokens.offsets, hits, side="right") - 1
        start = np.maximum(hits - self.window, tokens.offsets[text_idx])
        end = np.minimum(hits + self.window + 1, tokens.offsets[text_idx + 1])
        quoted, targeted = tokens.context_scores(start, hits, end)

        def sum_per_text(factor: np.ndarray) -> np.ndarray:
            return np.bincount(
                text_idx, match_weights[hits] * factor, minlength=len(texts)
            )

        n_words = np.diff(tokens.offsets)
        unquoted_weight = sum_per_text(1 - quoted)
        length_norm = np.sqrt(np.maximum(n_words / _TYPICAL_WORD_COUNT, 1))
        columns = (
            unquoted_weight / length_norm,
            unquoted_weight * _DENSITY_WORDS / np.maximum(n_words, _LEAST_WORDS),
            sum_per_text(quoted) / length_norm,
            sum_per_text((1 - quoted) * targeted) / length_norm,
        )
        return np.log1p(np.column_stack(columns)), np.bincount(
            text_idx, minlength=len(texts)
        )

    def _worth(self, forms: pa.Array) -> np.ndarray:
        weight_table = np.tile(_MATCH_WEIGHTS, (len(self.lexicon.terms) + 1, 1))
        for term_and_edits, confidence in self.trust.items():
            weight_table[term_and_edits] *= confidence
        edits, term_idx = self.lexicon.match(forms)
        edits[(edits > 0) & _isin(forms, self.harmless)] = NO_MATCH
        return weight_table[term_idx, edits]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = 20_000,
    max_harmless: int = 1_000_000,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a non-null `toxic` value in `labels`.

    Up to `max_examples` labels are sampled by a hash of the id. Texts are deduplicated, and are
    labelled toxic if any duplicate is. The lexicon contains `known_terms` plus all learned words
    and stems, with each toxic example voting for up to three. Nothing learned is truncated: more
    than `max_harmless` harmless words raises `ValueError`. With no examples, the model keeps the
    prior weights.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", sanitise_text().alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with scratch_scope(documents.sparkSession):
        examples, metrics = measure(
            deduplicated, rate=F.avg(F.col("toxic").cast("int"))
        )
        tokenized = map_texts(
            examples, _extract_word_forms, "forms array<string>, toxic boolean"
        )
        forms = materialize(
            tokenized.withColumn("example", F.monotonically_increasing_id())
        )
        lexicon = Lexicon([*known_terms, *_learn_terms(forms, metrics["rate"])])
        model = _learn_near_misses(forms, lexicon, max_harmless)
        return replace(model, weights=_fit_weights(examples, model))


def _learn_terms(forms: DataFrame, toxic_rate: float | None) -> list[str]:
    if toxic_rate in (None, 0, 1):
        return []
    form = F.col("form")
    stems = (
        F.when(F.length(form) >= n, F.concat(F.left(form, F.lit(n)), F.lit(STEM_MARK)))
        for n in _STEM_LENGTHS
    )
    occurrences = forms.select("example", "toxic", F.explode("forms").alias("form"))
    occurrences = occurrences.withColumn(
        "term", F.explode(F.array(F.when(form != "", form), *stems))
    ).dropna()

    def log_likelihood_ratio(n: Column, rate: float) -> Column:
        return F.when(n > 0, n * F.log(n / (F.count("*") * rate))).otherwise(0)

    # A stem is counted once for each distinct word in the text that starts with it.
    n_toxic = F.count_if("toxic")
    n_clean = F.count_if(~F.col("toxic"))
    evidence = log_likelihood_ratio(n_toxic, toxic_rate) + log_likelihood_ratio(
        n_clean, 1 - toxic_rate
    )
    candidates = (
        occurrences.groupBy("term")
        .agg(evidence.alias("evidence"), (n_toxic / F.count("*")).alias("precision"))
        .filter(
            (F.col("evidence") >= _MIN_EVIDENCE)
            & (F.col("precision") >= _MIN_PRECISION)
        )
    )
    # Break ties by preferring whole words over stems, then longer stems over shorter ones.
    sort_key = F.struct("evidence", F.col("term") == form, F.length("term"), "term")
    candidates_by_form = lookup(
        occurrences.filter("toxic"), candidates, "term"
    ).groupBy("example", "form")
    term_rank = F.dense_rank().over(
        Window.partitionBy("example").orderBy(F.desc("best"))
    )
    selected_terms = (
        candidates_by_form.agg(F.max(sort_key).alias("best"))
        .withColumn("place", term_rank)
        .filter(F.col("place") <= _VOTES_PER_TEXT)
        .groupBy("best.term")
        .agg(F.count_distinct("example").alias("votes"))
        .filter(F.col("votes") >= _MIN_VOTES)
    )
    return [row.term for row in selected_terms.collect()]


def _learn_near_misses(
    forms: DataFrame, lexicon: Lexicon, max_harmless: int
) -> ToxicityModel:
    """Learn the harmless-word allowlist and the confidence of fuzzy matches.

    A fuzzy match found in multiple clean texts is harmless. Those found in exactly one clean text
    estimate the frequency of unseen ones (Good, 1953). Confidence in a term's fuzzy matches grows
    with its occurrences in toxic texts relative to these singletons.
    """

    def match_lexicon(words: pa.Array, *counts: pa.Array) -> list[pa.Array]:
        edits, term_idx = lexicon.match(words)
        return [
            pc.filter(column, edits != NO_MATCH)
            for column in (words, *counts, term_idx, edits)
        ]

    occurrences = forms.select(F.explode("forms").alias("word"), "toxic")
    word_counts = occurrences.groupBy("word").agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    )
    schema = "word string, n_toxic long, n_clean long, term long, edits long"
    is_harmless = F.expr("edits > 0 AND n_clean > 1")
    matched, metrics = measure(
        map_texts(word_counts, match_lexicon, schema),
        n_harmless=F.count_if(is_harmless),
    )
    if metrics["n_harmless"] > max_harmless:
        raise ValueError(
            f"{metrics['n_harmless']} harmless words are more than max_harmless"
        )
    match_stats = matched.groupBy("term", "edits").agg(
        F.sum("n_toxic").alias("n_toxic"),
        F.count_if(F.col("n_clean") == 1).alias("n_unseen"),
    )
    match_stats = match_stats.collect()
    exact_toxic_counts = {row.term: row.n_toxic for row in match_stats if not row.edits}
    confidence = {
        (row.term, row.edits): 1
        / (1 + row.n_unseen / (1 + exact_toxic_counts.get(row.term, 0)))
        for row in match_stats
        if row.edits
    }
    harmless = matched.filter(is_harmless).select("word").toArrow()["word"]
    return ToxicityModel(lexicon, frozenset(harmless.to_pylist()), confidence)


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    def extract_features(texts: pa.Array, toxic: pa.Array) -> tuple:
        return *model.features(texts)[0].T, toxic

    schema = "".join(f"{name} double, " for name in _FEATURES) + "toxic boolean"
    feature_counts = (
        map_texts(examples, extract_features, schema)
        .groupBy(*_FEATURES, "toxic")
        .count()
    )
    matrix = np.array(sorted(feature_counts.collect()), float).reshape(
        -1, len(feature_counts.columns)
    )
    return tuple(
        fit_logistic(
            matrix[:, :-2], matrix[:, -2], matrix[:, -1], _PRIOR_WEIGHTS
        ).tolist()
    )


def _extract_word_forms(texts: pa.Array, toxic: pa.Array) -> tuple:
    tokens = _TokenizedTexts(texts)
    token_text_idx = np.repeat(np.arange(len(texts)), np.diff(tokens.offsets))
    pair_keys = np.sort(token_text_idx * len(tokens.forms) + tokens.form_of)
    text_idx, form_idx = np.divmod(
        pair_keys[run_offsets(pair_keys)[:-1]], len(tokens.forms)
    )
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return to_list_array(tokens.forms.take(form_idx), offsets), toxic


class _TokenizedTexts:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    Text `t` starts at token `offsets[t]`. The normalised form of token `i` is `forms[form_of[i]]`.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        spellings = token_lists.values.dictionary_encode()
        self._spellings = spellings.dictionary
        self._spelling_of = spellings.indices.to_numpy()
        forms = normalise_words(self._spellings).dictionary_encode()
        self.forms, self.form_of = (
            forms.dictionary,
            forms.indices.to_numpy()[self._spelling_of],
        )
        self.offsets = token_lists.offsets.to_numpy()

    def context_scores(
        self, start: np.ndarray, hits: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the confidence that each match is only quoted, and whether it targets someone.

        Each token position in `hits` is evaluated within its context window `[start, end)`.
        """

        def find_pattern(pattern: str) -> np.ndarray:
            matches = np.asarray(pc.match_substring_regex(self._spellings, pattern))
            return np.flatnonzero(matches[self._spelling_of])

        def find_forms(forms: frozenset[str]) -> np.ndarray:
            return np.flatnonzero(_isin(self.forms, forms)[self.form_of])

        def any_between(
            positions: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            return np.searchsorted(positions, low) < np.searchsorted(positions, high)

        closing_quotes = find_pattern(_CLOSES_QUOTE)
        after_last_close = np.append(0, closing_quotes + 1)[
            np.searchsorted(closing_quotes, hits)
        ]
        has_open_quote = any_between(
            find_pattern(_OPENS_QUOTE), np.maximum(start, after_last_close), hits + 1
        )
        in_quotes = has_open_quote & any_between(closing_quotes, hits, end)
        quoted = np.minimum(
            1.0,
            0.8 * in_quotes
            + 0.5 * any_between(find_forms(REPORTING_WORDS), start, hits),
        )
        return quoted, any_between(find_forms(SECOND_PERSON_WORDS), start, end)


def _isin(words: pa.Array, vocabulary: frozenset[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(vocabulary, pa.string())))
