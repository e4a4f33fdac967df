"""Exact substring deduplication across documents, using seed-and-extend matching.

A *window* is `min_words` consecutive words. Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns
each window an *anchor*: its n-gram of `seed_words` words with the minimum hash. Identical windows
have the same anchor at the same offset. Adjacent windows usually share one, so anchors are sparse.

1. Join documents on their anchors. Only anchors found in multiple documents become *seeds*, each
   with a *context*: the words of the windows that selected it.
2. Extend each seed in both directions against only the anchor's first occurrence, so comparisons
   grow linearly rather than quadratically with the number of documents sharing a passage.
3. Match the few remaining windows by fingerprint. A window that differs from the first occurrence
   can only equal another such window, so this makes the result exact.
4. Merge overlapping matches into maximal duplicate spans.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.arrays import (
    to_list_array,
    run_offsets,
    sliding_reduce,
    ragged_indices,
)
from pagemill.llm.batches import (
    map_texts,
    make_text_udf,
    temp_column_name,
    sanitise_text,
    expand_struct,
)
from pagemill.llm.words import WordSpans
from pagemill.operators.joins import in_hash_tables, lookup
from pagemill.workspace import materialize_and_clean_up, materialize, measure

# `lead` is the anchor's word offset in the context; `starts` lists the context's document offsets.
_SEED_SCHEMA = "context string, lead int, anchor long, doc_id long, starts array<int>, is_first boolean"
# `begin`, `end` and `offset` are word offsets from the start of the context.
_EXTENDED_SEED_SCHEMA = (
    "anchor long, doc_id long, starts array<int>, source_id long, begin int, end int,"
    " unmatched array<struct<offset: int, fingerprint: long>>"
)


def find_duplicate_spans(
    documents: DataFrame, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Find the maximal spans covered by windows that also occur in a document with a lower `doc_id`.

    Each row has `doc_id`, the word offsets `start` and `end` (exclusive), and `source_id`, the first
    document containing any window of the span. Repetition within a single document and rows with a
    null `doc_id` are ignored. `seed_words` affects only performance.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    texts = documents.select(
        sanitise_text().alias("text"), F.col("doc_id").cast("long")
    ).dropna()
    matcher = _Matcher(min_words, seed_words)

    def find_spans() -> DataFrame:
        extended = materialize(
            _extend_seeds(materialize(_find_seeds(texts, matcher)), matcher)
        )
        long_matches = extended.filter(F.col("end") - F.col("begin") >= min_words)
        matches = long_matches.drop("anchor", "unmatched")
        return _merge_overlapping_matches(
            matches.unionByName(_match_remaining_windows(extended, min_words))
        )

    return materialize_and_clean_up(documents.sparkSession, find_spans)


def remove_duplicate_spans(
    documents: DataFrame, duplicate_spans: DataFrame
) -> DataFrame:
    """Remove the spans from `text`, and add `n_words` (before removal) and `n_removed`.

    Every row is kept, even if all its words are removed. Whitespace in the remaining text is
    preserved, and null texts stay null.
    """
    temp_col = temp_column_name(documents)
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans = (
        duplicate_spans.groupBy("doc_id")
        .agg(sorted_spans)
        .select(F.struct("*").alias(temp_col))
    )
    join_key = F.col(f"{temp_col}.doc_id")
    build_side = in_hash_tables(spans, duplicate_spans.count(), join_key)
    joined = documents.join(build_side, F.col("doc_id") == join_key, "left")
    remove_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    return expand_struct(
        joined, remove_udf(sanitise_text(), f"{temp_col}.spans", F.isnull("text"))
    ).drop(temp_col)


def _find_seeds(texts: DataFrame, matcher: "_Matcher") -> DataFrame:
    anchors = materialize(map_texts(texts, matcher.anchors, "doc_id long, anchor long"))
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    grouped = lookup(anchors, shared_anchors, "anchor").groupBy("doc_id")
    anchors_by_doc = grouped.agg(
        F.collect_set(F.struct("anchor", "first_id")).alias("shared")
    )
    materialized, metrics = measure(
        anchors_by_doc, n_anchors=F.zeroifnull(F.sum(F.size("shared")))
    )
    build_side = in_hash_tables(materialized, metrics["n_anchors"], "doc_id")
    candidate_docs = texts.join(build_side, "doc_id").dropDuplicates(["doc_id"])
    return map_texts(
        candidate_docs.select("text", "doc_id", "shared"), matcher.seeds, _SEED_SCHEMA
    )


def _extend_seeds(seeds: DataFrame, matcher: "_Matcher") -> DataFrame:
    first_occurrences = seeds.filter("is_first").selectExpr(
        "anchor", "struct(context, lead, doc_id) AS source"
    )
    pairs = lookup(
        seeds.filter("NOT is_first").drop("is_first"), first_occurrences, "anchor"
    )
    return map_texts(pairs, matcher.extend, _EXTENDED_SEED_SCHEMA)


def _match_remaining_windows(extended: DataFrame, min_words: int) -> DataFrame:
    windows = extended.select("anchor", "doc_id", "starts", F.inline("unmatched"))
    sources = (
        windows.groupBy("anchor", "fingerprint")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
    )
    return lookup(windows, sources, "anchor", "fingerprint").selectExpr(
        "doc_id",
        "starts",
        "source_id",
        "offset AS begin",
        f"offset + {min_words} AS end",
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    spans = (
        matches.filter("source_id < doc_id")
        .withColumn("at", F.explode("starts"))
        .selectExpr("doc_id", "source_id", "at + begin AS start", "at + end AS end")
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("repeat_no", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "repeat_no")
        .agg(F.min("start"), F.max("end"), F.min("source_id"))
        .drop("repeat_no")
        .toDF("doc_id", "start", "end", "source_id")
    )


class _AnchorOccurrences(NamedTuple):
    """Anchors in a batch of texts, with the word offsets of each anchor and its context."""

    text: np.ndarray
    anchor: np.ndarray
    at: np.ndarray
    begin: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class _Matcher:
    """Word-level matching steps, each applied to one batch of rows."""

    min_words: int
    seed_words: int

    def anchors(self, texts: pa.Array, doc_ids: pa.Array) -> tuple:
        """Return each document's anchors, dropping consecutive duplicates."""
        occurrences = self._winnow(WordSpans(texts))
        run_starts = np.union1d(
            run_offsets(occurrences.text)[:-1], run_offsets(occurrences.anchor)[:-1]
        )
        return (
            doc_ids.take(occurrences.text[run_starts]),
            occurrences.anchor[run_starts],
        )

    def seeds(
        self, texts: pa.Array, doc_ids: pa.Array, shared_anchors: pa.Array
    ) -> list:
        """Build seeds for the shared anchors, merging identical contexts within a repetitive text."""
        words, ids = WordSpans(texts), doc_ids.to_pylist()
        anchors, first_ids = (
            field.to_numpy() for field in shared_anchors.flatten().flatten()
        )
        occurrences = self._winnow(words)
        is_shared = np.isin(occurrences.anchor, anchors)
        starts_by_seed = defaultdict(list)
        for text_index, anchor, anchor_start, begin, end in zip(
            *(field[is_shared].tolist() for field in occurrences)
        ):
            context = words.data[words.starts[begin] : words.ends[end - 1]].tobytes()
            starts_by_seed[
                context, anchor_start - begin, anchor, ids[text_index]
            ].append(begin - words.offsets[text_index])
        pending_first_ids = dict(zip(anchors.tolist(), first_ids.tolist()))
        rows = []
        for (context, anchor_offset, anchor, doc_id), starts in starts_by_seed.items():
            if is_first := pending_first_ids.get(anchor) == doc_id:
                del pending_first_ids[anchor]
            rows.append((context, anchor_offset, anchor, doc_id, starts, is_first))
        return list(zip(*rows)) or [[]] * 6

    def extend(
        self, contexts, anchor_offsets, anchors, doc_ids, starts, sources: pa.Array
    ) -> tuple:
        """Find the range where each seed matches its source, and fingerprint windows not within it."""
        words = WordSpans(contexts)
        anchor_offset = anchor_offsets.to_numpy()
        source_contexts, source_anchor_offsets, source_ids = sources.flatten()
        source_words = WordSpans(source_contexts)
        hashes = words.hashes()
        seed_matrix = self._align(hashes, words.counts, anchor_offset, filler=0)
        source_matrix = self._align(
            source_words.hashes(),
            source_words.counts,
            source_anchor_offsets.to_numpy(),
            1,
        )
        is_equal = seed_matrix == source_matrix
        begin = anchor_offset - is_equal[:, self._centre - 1 :: -1].argmin(axis=1)
        end = anchor_offset + is_equal[:, self._centre :].argmin(axis=1)

        row, offset = ragged_indices(words.counts - self.min_words + 1)
        is_unmatched = (offset < begin[row]) | (offset + self.min_words > end[row])
        row = row[is_unmatched]
        offset = offset[is_unmatched]
        fingerprints = sliding_reduce(hashes, self.min_words)[
            words.offsets[row] + offset
        ].view(np.int64)
        windows = pa.StructArray.from_arrays(
            [offset, fingerprints], ["offset", "fingerprint"]
        )
        unmatched = to_list_array(
            windows, np.searchsorted(row, np.arange(len(anchor_offset) + 1))
        )
        return anchors, doc_ids, starts, source_ids, begin, end, unmatched

    @property
    def _centre(self) -> int:
        """The number of seed n-grams per window, which is the maximum anchor offset plus one."""
        return self.min_words - self.seed_words + 1

    def _align(self, hashes, counts, anchor_offsets, filler: int) -> np.ndarray:
        """Return a row of word hashes per context, anchor-aligned and padded with `filler` at both ends."""
        matrix = np.full(
            (len(counts), self._centre + self.min_words + 1), filler, np.uint64
        )
        word_indices = (
            np.arange(matrix.shape[1]) - (self._centre - anchor_offsets)[:, None]
        )
        matrix[(word_indices >= 0) & (word_indices < counts[:, None])] = hashes
        return matrix

    def _winnow(self, words: WordSpans) -> _AnchorOccurrences:
        seed_hashes = sliding_reduce(words.hashes(), self.seed_words)
        # Pack the position into the low bits so that hash ties resolve to the leftmost n-gram.
        sort_keys = (seed_hashes << 32) | np.arange(len(seed_hashes), dtype=np.uint64)
        text_indices, offsets = ragged_indices(
            np.maximum(words.counts - self.min_words + 1, 0)
        )
        window_starts = words.offsets[text_indices] + offsets
        min_positions = (
            sliding_reduce(sort_keys, self._centre, np.minimum)[window_starts]
            & 0xFFFFFFFF
        ).view(np.int64)
        runs = run_offsets(min_positions)
        first, last = runs[:-1], runs[1:] - 1
        anchor_starts = min_positions[first]
        ends = window_starts[last] + self.min_words
        return _AnchorOccurrences(
            text_indices[first],
            seed_hashes[anchor_starts].view(np.int64),
            anchor_starts,
            window_starts[first],
            ends,
        )


def _remove_spans(texts: pa.Array, spans: pa.Array, was_null: pa.Array) -> tuple:
    words = WordSpans(texts)
    text_bytes = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.is_valid()):
        word_starts = (
            words.starts[words.offsets[row] : words.offsets[row + 1]]
            - words.text_offsets[row]
        )
        word_starts = np.append(word_starts, len(text_bytes[row]))
        segments = []
        cursor = 0
        for span in spans[row].as_py():
            start, end = (
                min(position, words.counts[row]) for position in span.values()
            )
            segments.append(text_bytes[row][cursor : word_starts[start]])
            cursor = word_starts[end]
            n_removed[row] += end - start
        text_bytes[row] = b"".join(segments) + text_bytes[row][cursor:]
    return (
        pa.array(text_bytes, pa.string(), mask=np.asarray(was_null)),
        words.counts,
        n_removed,
    )
