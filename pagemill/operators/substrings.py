"""Multi-pattern substring matching without a cross join between texts and phrases."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.binding import let
from pagemill.functions.text import or_empty
from pagemill.operators.joins import lookup

MAX_INLINE_PHRASES = 1000
_PREFIX_LENGTH = 4


class PhraseFinder:
    """Match the non-empty phrases of a single-column DataFrame as literal substrings.

    Up to `max_inline` phrases are inlined in the query plan, which avoids a shuffle. Larger sets
    remain a DataFrame and are joined to the texts on each phrase's prefix.
    """

    def __init__(
        self,
        phrases: DataFrame,
        ignore_case: bool = False,
        max_inline: int = MAX_INLINE_PHRASES,
    ):
        self._fold = F.lower if ignore_case else F.col
        distinct_phrases = (
            phrases.toDF("phrase").filter(F.length("phrase") > 0).distinct()
        )
        self._phrases = distinct_phrases.withColumn("needle", self._fold("phrase"))
        head = self._phrases.take(max_inline + 1)
        self._inline = (
            [row.asDict() for row in sorted(head)] if len(head) <= max_inline else None
        )

    def add_found(self, df: DataFrame, text_col: str, name: str) -> DataFrame:
        """Add a sorted array of the phrases found in `text_col`; empty if the text is null."""
        if self._inline is not None:
            return df.withColumn(name, let(self._fold(text_col), self._scan))
        digest = F.unhex(F.sha2(text_col, 256))
        texts = df.select(
            digest.alias("_digest"), self._fold(text_col).alias("_folded")
        )
        with_digest = df.withColumn("_digest", digest)
        with_candidates = lookup(
            with_digest, self._candidates(texts), "_digest", how="left"
        )
        matches = let(
            self._fold(text_col),
            lambda text: _matching_phrases(text, or_empty("_candidates")),
        )
        return with_candidates.withColumn(name, matches).drop("_digest", "_candidates")

    def _scan(self, text: Column) -> Column:
        schema = "array<struct<phrase:string,needle:string>>"
        return _matching_phrases(
            text, F.from_json(F.lit(json.dumps(self._inline)), schema)
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return the phrases whose prefix occurs in each text, keyed by text digest.

        Using the digest avoids copying the full text onto every exploded row.
        """
        ngrams = [
            F.regexp_extract_all("_folded", F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
            for length in range(1, _PREFIX_LENGTH + 1)
        ]
        prefix = F.explode(F.array_distinct(F.concat(*ngrams)))
        prefixes = texts.select("_digest", prefix.alias("_prefix"))
        phrases = self._phrases.withColumn(
            "_prefix", F.substring("needle", 1, _PREFIX_LENGTH)
        )
        candidates = F.sort_array(F.collect_set(F.struct("phrase", "needle"))).alias(
            "_candidates"
        )
        return prefixes.join(phrases, "_prefix").groupBy("_digest").agg(candidates)


def _matching_phrases(text: Column, phrases: Column) -> Column:
    return F.filter(phrases, lambda item: F.contains(text, item["needle"]))["phrase"]
