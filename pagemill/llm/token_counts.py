"""Cached token counting, so that each tokenizer encodes the same content only once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.batches import map_texts, sanitise_text
from pagemill.llm.tokenizer import Tokenizer
from pagemill.operators.joins import lookup
from pagemill.sources.tables import create_empty_df
from pagemill.workspace import exists, materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenCountCache:
    """Caches token counts under `folder`, keyed by content SHA-256 and partitioned by tokenizer version.

    The cache is append-only and supports one writer at a time. `normalize` is applied before hashing
    and encoding, so texts that normalise to the same value share one entry.
    """

    folder: str
    tokenizer: Tokenizer
    normalize: Callable[[Column], Column] | None = None

    def count(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and the normalised text's `n_bytes` and `n_tokens` for each input row.

        Each cache miss is encoded once and appended to the cache before this method returns.
        Null and empty texts have zero tokens. Null and duplicate `doc_id` values are preserved.
        """
        content = self.normalize(sanitise_text()) if self.normalize else sanitise_text()
        contents = documents.select("doc_id", content.alias("content")).withColumns(
            {
                "content_digest": F.unhex(F.sha2("content", 256)),
                "holder": F.xxhash64("doc_id"),
            }
        )
        with_sizes = contents.withColumn(
            "n_bytes", F.octet_length("content").cast("long")
        )
        digests = materialize(with_sizes.drop("content"))
        self._append_misses(contents, digests)
        with_counts = lookup(
            digests, self.entries(documents.sparkSession), "content_digest"
        )
        return with_counts.select("doc_id", "n_bytes", "n_tokens")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the distinct `content_digest` and `n_tokens` rows cached for this tokenizer."""
        if not exists(spark, self._partition):
            return create_empty_df(spark, _CACHE_SCHEMA)
        return spark.read.schema(_CACHE_SCHEMA).parquet(self._partition).distinct()

    def _append_misses(self, contents: DataFrame, digests: DataFrame) -> None:
        # Read each cache miss from one document to avoid shuffling all its duplicates to one task.
        representatives = digests.groupBy("content_digest").agg(
            F.min("holder").alias("holder")
        )
        cached = self.entries(contents.sparkSession)
        misses = materialize(
            representatives.join(cached, "content_digest", "left_anti")
        )
        if misses.isEmpty():
            return
        texts = contents.join(misses, misses.columns, "left_semi").dropDuplicates(
            misses.columns
        )
        tokenizer = self.tokenizer

        def count_tokens(content: pa.Array, content_digest: pa.Array) -> tuple:
            _, offsets = tokenizer.encode(content)
            return content_digest, np.diff(offsets)

        counts = map_texts(
            texts.select("content", "content_digest"), count_tokens, _CACHE_SCHEMA
        )
        counts.hint("rebalance").write.mode("append").parquet(self._partition)

    @property
    def _partition(self) -> str:
        return f"{self.folder}/tokenizer_digest={self.tokenizer.version_digest()}"
