"""Per-language Kneser-Ney character models, estimated with Spark from the full n-gram counts.

Models within the size limit are sent to every task, and texts are scored without a shuffle. Larger
models stay in a DataFrame. Tasks then receive precomputed scores for the most frequent n-grams, and
only the remaining n-grams are joined to the model entries. Both paths give the same scores; nothing
is pruned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.batches import map_texts, make_text_udf, sanitise_text
from pagemill.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    HashArray,
    TextGrams,
    columns_to_row_lists,
)
from pagemill.operators.joins import lookup
from pagemill.workspace import materialize_and_clean_up, materialize

_COUNT_COLUMNS = ("n", "total", "n_types")
_SCORE_SCHEMA = "bits array<double>, length long"

# Discounts by language. The key order determines the order of the models and their scores.
Discounts = dict[str, list[float]]


class CharacterModels:
    """Character models fitted to `counts`, which has a positive count `n` per `lang` and 4-`gram`.

    Each task receives at most `max_entries` model entries or precomputed scores. `n_symbols` maps
    each of the sorted `languages` to its alphabet size.
    """

    def __init__(self, counts: DataFrame, max_entries: int):
        self._entries = materialize(_entries(counts))
        self._max_entries = max_entries
        rare_counts = (F.count_if(F.col("n") == n).alias(f"n{n}") for n in (1, 2))
        by_order = self._entries.groupBy("lang", "order").agg(
            F.count("*").alias("size"), *rare_counts
        )
        summary = sorted(by_order.collect())
        self._fits = sum(row.size for row in summary) <= max_entries
        self._discounts: Discounts = {row.lang: [] for row in summary}
        for row in summary:
            if row.order:
                self._discounts[row.lang].append(
                    (row.n1 + 1) / (row.n1 + 1 + 2 * (row.n2 + 1))
                )
        self.languages = list(self._discounts)
        self.n_symbols = {row.lang: row.size for row in summary if row.order == 1}

    def price(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Score `text` into the struct `output_col`: `bits` per language, `length` in symbols."""
        if self._fits:
            models = _load_models(self._entries.toArrow(), self._discounts)
            score_udf = make_text_udf(partial(_score_texts, models), _SCORE_SCHEMA)
            return documents.withColumn(output_col, score_udf(sanitise_text()))
        digest = F.unhex(F.sha2(sanitise_text(), 256))
        texts = documents.select(sanitise_text(), digest)
        scores = materialize_and_clean_up(
            documents.sparkSession, partial(self._price_by_join, texts)
        )
        score_structs = scores.select(F.struct("*").alias(output_col))
        return documents.join(score_structs, digest == F.col(output_col)["digest"])

    def _price_by_join(self, texts: DataFrame) -> DataFrame:
        score_fn = partial(_score_with_common_grams, self._common_prices())
        partial_scores = map_texts(
            texts, score_fn, f"digest binary, {_SCORE_SCHEMA}, others array<long>"
        )
        partial_scores = materialize(partial_scores.dropDuplicates(["digest"]))
        unscored = partial_scores.select("digest", F.explode("others").alias("gram"))
        rare_scores = lookup(
            unscored, self._price_grams(unscored.select("gram").distinct()), "gram"
        )
        sums = (F.sum(F.col("bits")[i]) for i in range(len(self.languages)))
        by_text = partial_scores.unionByName(
            rare_scores, allowMissingColumns=True
        ).groupBy("digest")
        return by_text.agg(
            F.array(*sums).alias("bits"), F.sum("length").alias("length")
        )

    def _common_prices(self) -> HashArray:
        """Precompute per-language scores for the most frequent 4-grams, within `max_entries`."""
        rank = F.floor(16 * F.log2(F.sum("n"))).alias("rank")
        ranked = self._entries.filter(F.col("order") == ORDER).groupBy("gram").agg(rank)
        ranks, sizes = np.array(
            sorted(ranked.groupBy("rank").count().collect(), reverse=True)
        ).T
        top_ranks = ranks[np.cumsum(sizes) * len(self.languages) <= self._max_entries]
        scores = self._price_grams(
            ranked.filter(F.col("rank").isin(top_ranks.tolist()))
        ).toArrow()
        bits = (
            pc.list_flatten(scores["bits"]).to_numpy().reshape(-1, len(self.languages))
        )
        return HashArray(scores["gram"].to_numpy(), bits)

    def _price_grams(self, grams: DataFrame) -> DataFrame:
        """Compute `bits` for each distinct 4-`gram` by joining its suffix and context entries."""
        suffixes = [(order, _gram_suffix(order)) for order in range(1, ORDER + 1)]
        join_keys = F.array(
            *(
                key
                for order, suffix in suffixes
                for key in (suffix, _gram_context(suffix, order))
            )
        )
        required = grams.select(
            F.col("gram").alias("whole"), F.explode(join_keys).alias("gram")
        )
        entries = F.collect_list(F.struct("lang", "gram", *_COUNT_COLUMNS)).alias(
            "entries"
        )
        with_entries = (
            lookup(required, self._entries, "gram").groupBy("whole").agg(entries)
        )
        score_fn = partial(_score_with_supplied_entries, self._discounts)
        return with_entries.mapInArrow(score_fn, "gram long, bits array<double>")


def _entries(counts: DataFrame) -> DataFrame:
    """Build each language's n-grams of 0 to 4 symbols, with their `order` and `_COUNT_COLUMNS`."""
    suffixes = F.posexplode(F.array(*map(_gram_suffix, range(2, ORDER + 1)))).alias(
        "place", "end"
    )
    # Lower orders use continuation counts (distinct preceding symbols) instead of frequencies.
    continuation_counts = (
        counts.select("lang", suffixes)
        .distinct()
        .groupBy("lang", F.col("place") + 1, F.shiftrightunsigned("end", SYMBOL_BITS))
        .count()
    )
    grams = counts.select("lang", F.lit(ORDER).alias("order"), "gram", "n").union(
        continuation_counts
    )
    gram_counts = grams.withColumns({"total": F.lit(0), "n_types": F.lit(0)})
    order = F.col("order")
    context = _gram_context(F.col("gram"), F.col("order"))
    context_counts = grams.select("lang", order - 1, context, F.lit(0), "n", F.lit(1))
    by_gram = gram_counts.union(context_counts).groupBy("lang", "order", "gram")
    return by_gram.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _gram_suffix(order: int) -> Column:
    """Return the last `order` symbols of the 4-gram in the `gram` column."""
    return F.shiftrightunsigned("gram", SYMBOL_BITS * (ORDER - order))


def _gram_context(gram: Column, order: Column | int) -> Column:
    """Return the context of an n-gram of the given order: all but its last symbol."""
    upper_bound = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.lit(SYMBOL_BITS * (order - 1))
    )
    return gram.bitwiseAND(upper_bound - 1)


def _load_models(entries: pa.Table, discounts: Discounts) -> list[CharacterModel]:
    def load_model(language: str) -> CharacterModel:
        lang_entries = entries.filter(pc.equal(entries["lang"], language))
        counts = np.column_stack(
            [
                lang_entries[name].to_numpy().astype(np.float32)
                for name in _COUNT_COLUMNS
            ]
        )
        return CharacterModel(
            HashArray(lang_entries["gram"].to_numpy(), counts), discounts[language]
        )

    return list(map(load_model, discounts))


def _score_texts(models: list[CharacterModel], texts: pa.Array) -> tuple:
    grams = TextGrams(texts)
    return grams.totals(model.bits(grams.distinct) for model in models), grams.lengths


def _score_with_common_grams(
    prices: HashArray, texts: pa.Array, digests: pa.Array
) -> tuple:
    """Return each text's digest, partial score, length and n-grams with no precomputed score.

    Every symbol has a positive cost, so an all-zero row indicates a lookup miss.
    """
    grams = TextGrams(texts)
    bits = prices.get(grams.distinct)
    return (
        digests,
        grams.totals(bits.T),
        grams.lengths,
        grams.occurrences(~bits.any(axis=1)),
    )


def _score_with_supplied_entries(
    discounts: Discounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, entries = batch.columns
        models = _load_models(pa.Table.from_struct_array(entries.flatten()), discounts)
        bits = [model.bits(grams.to_numpy().view(np.uint64)) for model in models]
        yield pa.record_batch(
            {"gram": grams, "bits": columns_to_row_lists(bits, len(grams))}
        )
