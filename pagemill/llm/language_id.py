"""Language identification by the lowest cross-entropy under per-language character models.

    identifier = train_language_identifier(labelled_documents)
    identifier.identify(documents).where("NOT rejected")

Even the best model may fit poorly, for example on a language missing from the training data.
To detect this, 10% of the labelled texts are held out and scored by models trained on the rest.
Their cross-entropies set a rejection threshold for each language and text length bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.batches import iter_text_slices, temp_column_name, sanitise_text
from pagemill.llm.character_models import CharacterModels
from pagemill.llm.kneser_ney import extract_grams
from pagemill.llm.quantile_sketch import estimate_quantiles, build_sketch
from pagemill.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_CALIBRATION_FOLDS = 10
# Length bucket b covers lengths in [4 ** b, 4 ** (b + 1)); the last bucket has no upper bound.
_N_BANDS = 8
# About three standard deviations of one symbol's cost in bits.
_SYMBOL_SPREAD = 6.0
# Controls how sharply the fit score drops as the cross-entropy crosses its threshold.
_STEEPNESS = 12
# Number of partial counts a task buffers before aggregating and emitting them.
_MAX_PENDING_COUNTS = 2_000_000


@dataclass(frozen=True)
class Calibration:
    """Sets rejection thresholds to the `quantile` of held-out cross-entropy times `1 + slack`.

    Length buckets with fewer than `min_texts` texts use the threshold over all lengths, plus a
    margin for sampling noise. A language with no held-out texts uses a uniform-model baseline.
    """

    quantile: float = 0.95
    slack: float = 0.2
    min_texts: int = 20

    def limits(
        self,
        holdout_df: DataFrame,
        models: CharacterModels,
        vocab_sizes: dict[str, int],
    ) -> list[list[float]]:
        """Return the maximum bits per symbol by language in `vocab_sizes` and length bucket."""
        cost = F.col("price")
        lang_pos = F.array_position(
            F.lit(models.languages).cast("array<string>"), F.col("lang")
        )
        scored_df = models.price(holdout_df, "price").select(
            "lang",
            F.explode(F.array(_length_band(cost["length"]), F.lit(None))).alias("band"),
            (
                F.get(cost["bits"], lang_pos.cast("int") - 1) / _clamped_length(cost)
            ).alias("bits"),
        )
        keys = ["lang", "band"]
        quantiles = estimate_quantiles(
            build_sketch(scored_df, keys, "bits"), keys, bits=self.quantile
        ).collect()
        thresholds = {
            (row.lang, row.band): row.bits * (1 + self.slack)
            for row in quantiles
            if row.band is None or row.n >= self.min_texts
        }

        def get_threshold(lang: str, band: int) -> float:
            overall = thresholds.get((lang, None), math.log2(vocab_sizes[lang]))
            return thresholds.get(
                (lang, band), overall + _SYMBOL_SPREAD / math.sqrt(4**band)
            )

        return [
            [get_threshold(lang, band) for band in range(_N_BANDS)]
            for lang in vocab_sizes
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with cross-entropy thresholds for each length bucket."""

    models: CharacterModels
    limits: list[list[float]]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score`, `cross_entropy` and `rejected`, based only on `text`.

        A text above its predicted language's threshold is rejected. The score is that language's
        posterior probability times a fit score that is 1/2 at the threshold. Ties are broken by
        language name. A text with no letters is `und`, scores 0 and is rejected. If no languages
        were trained, all other texts are also `und`, but are not rejected.
        """
        temp_col = temp_column_name(documents)
        cost = F.col(temp_col)
        has_letter = sanitise_text().rlike(_LETTER)
        min_bits = F.when(has_letter, F.array_min(cost["bits"]))
        best_idx = F.array_position(cost["bits"], min_bits).cast("int") - 1
        entropy = min_bits / _clamped_length(cost)
        thresholds = F.get(F.lit(self.limits).cast("array<array<double>>"), best_idx)
        threshold = F.get(thresholds, _length_band(cost["length"]))
        fit_score = 1 / (1 + F.pow(F.try_divide(entropy, threshold), _STEEPNESS))
        odds = F.transform(
            cost["bits"], lambda bits: F.pow(2, F.array_min(cost["bits"]) - bits)
        )
        posterior = F.try_divide(
            F.lit(1), F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
        )
        language = F.get(F.lit(self.models.languages).cast("array<string>"), best_idx)
        output_columns = {
            "lang_pred": F.coalesce(language, F.lit(UNDETERMINED)),
            "score": F.zeroifnull(fit_score * posterior),
            "cross_entropy": entropy,
            "rejected": F.coalesce(entropy > threshold, ~has_letter),
        }
        return (
            self.models.price(documents, temp_col)
            .withColumns(output_columns)
            .drop(temp_col)
        )


def train_language_identifier(
    documents: DataFrame,
    calibration: Calibration = Calibration(),
    max_entries: int = 2_000_000,
) -> LanguageIdentifier:
    """Train on all 4-grams of each full `text` that contains a letter and has a non-null `lang`.

    `max_entries` limits the data sent to each task. It affects the query plan, not the results.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled_df = documents.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER)
    ).select(
        sanitise_text().alias("text"),
        F.col("lang").cast("string"),
        is_holdout.alias("calibrates"),
    )
    partial_counts = labelled_df.mapInArrow(
        _count_grams, "lang string, gram long, n long, n_outside long"
    )
    total_counts = partial_counts.groupBy("lang", "gram").sum("n", "n_outside")
    counts = materialize(total_counts.toDF(*partial_counts.columns))
    models = CharacterModels(counts, max_entries)
    with scratch_scope(documents.sparkSession):
        train_counts = counts.withColumn("n", F.col("n_outside")).filter("n > 0")
        calibration_models = CharacterModels(train_counts, max_entries)
        thresholds = calibration.limits(
            labelled_df.filter("calibrates"), calibration_models, models.n_symbols
        )
    return LanguageIdentifier(models, thresholds)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count 4-grams per language: `n` over all texts, `n_outside` excluding held-out texts."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_gram = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        sums = by_gram.aggregate([("n", "sum"), ("n_outside", "sum")])
        return sums.rename_columns(tables[0].column_names).to_batches()

    pending = []
    for batch in batches:
        for arrays in iter_text_slices(batch.columns):
            pending += _count_slice_grams(pa.table(arrays, batch.column_names))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
    if pending:
        yield from merge_counts(pending)


def _count_slice_grams(labelled: pa.Table) -> Iterator[pa.Table]:
    groups = labelled.group_by(["lang", "calibrates"], use_threads=False)
    for lang, is_holdout, texts in zip(
        *groups.aggregate([("text", "list")]), strict=True
    ):
        grams, n = np.unique(
            extract_grams(texts.values)[0].view(np.int64), return_counts=True
        )
        langs = pa.repeat(lang, len(n))
        n_train = 0 * n if is_holdout.as_py() else n
        yield pa.table({"lang": langs, "gram": grams, "n": n, "n_outside": n_train})


def _clamped_length(cost: Column) -> Column:
    return F.greatest(cost["length"], F.lit(1))


def _length_band(length: Column) -> Column:
    n_digits = F.length(F.conv(length, 10, 4))
    return F.least(n_digits, F.lit(_N_BANDS)) - 1
