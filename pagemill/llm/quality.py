"""Quality rules whose thresholds follow each language and source, in built-in functions alone.

    judged = QualityRules().judge(measure_texts(documents).drop("text"))

What is too many symbols or capitals differs between German and English, or a forum and a newspaper.
So each signal is sketched per language and source, and a document is rejected if it lies far from
its own group's median. No fixed share is cut: a group without outliers loses nothing.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.binding import let
from pagemill.llm.batches import temp_column_name, sanitise_text
from pagemill.llm.quantile_sketch import merge, estimate_quantiles, build_sketch
from pagemill.llm.words import WORD
from pagemill.operators.joins import in_hash_tables, lookup
from pagemill.workspace import materialize, measure

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Signal:
    """The ratio of two counts. A group's spread is taken to be at least `resolution`."""

    name: str
    count: str
    per: str
    resolution: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return F.zeroifnull(F.try_divide(self.count, self.per))


SIGNALS = (
    Signal("symbols", "n_symbols", "n_words", resolution=0.01),
    Signal("capitals", "n_capitals", "word_chars", resolution=0.02),
    Signal("repeated_lines", "n_dup_lines", "n_lines", resolution=0.05),
    Signal("word_length", "word_chars", "n_words", resolution=0.25, low_is_bad=True),
)


def add_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules go by, and `base_failed`. All are 0 for a null text.

    `n_words` and their `word_chars`, `n_symbols`, `n_capitals`, `n_lines` that have a word,
    `n_dup_lines` among them that equal an earlier one, and `n_repeat_words`: those within a run of
    five that the text has twice. A text fails the base rules if it has under 10 words, or if over a
    fifth of them are so repeated.
    """

    def n_matching(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))

    def split(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        return F.struct(text.alias("text"), lines.alias("lines"), words.alias("words"))

    def count(parts: Column) -> Column:
        text = parts["text"]
        lines = parts["lines"]
        words = parts["words"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": n_matching(text, "[#*$%&|<>]"),
            "n_capitals": n_matching(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    counts = F.inline(F.array(let(sanitise_text(), split, count)))
    others = documents.drop(*documents.select(counts).columns)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return others.select("*", counts).withColumn("base_failed", failed)


@dataclass(frozen=True)
class QualityRules:
    """Rejects a document whose signal lies more than `tolerance` spreads from its group's median.

    The spread is measured on the harmless side of the median, so that junk does not widen its own
    fence. A text shorter than its group's median has noisier ratios and gets more room. A group of
    under `min_group` documents goes by its language, and such a language by the whole corpus. A
    null language or source is a value like any other. A value exactly on a fence is kept.
    """

    signals: tuple[Signal, ...] = SIGNALS
    tolerance: float = 10.0
    min_group: int = 30

    def judge(self, measured: DataFrame) -> DataFrame:
        """Add `failed_rules`, the signals out of range, and `kept` to rows of `measure_texts`."""
        stored = materialize(measured)
        fences = temp_column_name(stored)
        thresholds = materialize(self.thresholds(stored)).withColumnRenamed(
            "fences", fences
        )
        failed = F.array_compact(
            F.array(*map(partial(self._breach, F.col(fences)), self.signals))
        )
        return (
            stored.select(F.struct("*").alias("row"), "lang", "source")
            .transform(lookup, thresholds, "lang", "source")
            .select("row.*", fences)
            .withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop(fences)
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """The rows of the documents that are kept. Only narrow rows are stored on the way."""
        identity = F.struct(F.xxhash64("doc_id"), F.xxhash64("text", "lang", "source"))
        narrow = documents.select("text", "lang", "source", identity.alias("identity"))
        judged = self.judge(add_text_metrics(narrow).drop("text"))
        failed = judged.filter("NOT kept").select("identity").distinct()
        stored, seen = measure(failed, n_rows=F.count("*"))
        rejected = in_hash_tables(stored, seen["n_rows"], "identity")
        return documents.join(rejected, identity == rejected["identity"], "left_anti")

    def thresholds(self, measured: DataFrame) -> DataFrame:
        """For each `lang` and `source`, `fences`: a map from each signal to its quartiles there."""
        values = [signal.value.alias(signal.name) for signal in self.signals]
        observed = measured.filter("NOT base_failed").unpivot(
            ["lang", "source"], [*values, "n_words"], "signal", "value"
        )
        sketches = materialize(
            build_sketch(observed, ["lang", "source", "signal"], "value")
        )

        def fences(name: str, min_group: int, *keys: str) -> DataFrame:
            by = [*keys, "signal"]
            quartiles = estimate_quantiles(
                merge(sketches, by), by, low=0.25, median=0.5, high=0.75
            )
            entries = F.collect_list(
                F.struct("signal", F.struct("low", "median", "high"))
            )
            large_enough = quartiles.filter(F.col("n") >= min_group)
            return large_enough.groupBy(*keys).agg(
                F.map_from_entries(entries).alias(name)
            )

        groups = measured.select("lang", "source").distinct()
        for name, keys in (
            ("of_source", ("lang", "source")),
            ("of_language", ("lang",)),
        ):
            groups = lookup(
                groups, fences(name, self.min_group, *keys), *keys, how="left"
            )
        chosen = F.coalesce("of_source", "of_language", fences("of_corpus", 1).scalar())
        return groups.select("lang", "source", chosen.alias("fences"))

    def _breach(self, fences: Column, signal: Signal) -> Column:
        """The signal's name if it is out of range."""
        low, median, high = (
            fences[signal.name][name] for name in ("low", "median", "high")
        )
        shortness = fences["n_words"]["median"] / F.greatest("n_words", F.lit(1))
        room = self.tolerance * F.sqrt(F.greatest(shortness, F.lit(1.0)))

        def beyond(distance: Column, spread: Column) -> Column:
            return distance > room * F.greatest(spread, F.lit(signal.resolution))

        too_high = beyond(signal.value - median, median - low)
        too_low = beyond(median - signal.value, high - median) & F.lit(
            signal.low_is_bad
        )
        return F.when(too_high | too_low, signal.name)


def _count_repeated_words(words: Column) -> Column:
    """Most texts repeat no window, which hashes prove cheaply. The others compare the words."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def window(start: Column) -> list[Column]:
        return [words[start + (step - 1)] for step in range(REPEAT_WINDOW)]

    def repeated_starts(in_order: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["words"].isin(
                *(F.get(in_order, at + side)["words"] for side in (-1, 1))
            )

        return F.sort_array(F.filter(in_order, has_twin)["start"])

    def n_covered(found: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        gains = F.transform(
            found, lambda start, at: F.least(start - F.get(found, at - 1), width)
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def spelled(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    n_distinct = F.size(
        F.array_distinct(F.transform(starts, lambda at: F.xxhash64(*window(at))))
    )
    has_repeat = (F.size(words) > REPEAT_WINDOW) & (
        n_distinct <= F.size(words) - REPEAT_WINDOW
    )
    covered = let(
        F.sort_array(F.transform(starts, spelled)), repeated_starts, n_covered
    )
    return F.when(has_repeat, covered).otherwise(0)
