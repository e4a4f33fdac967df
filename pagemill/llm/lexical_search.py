"""Ranked lexical search: exact integer BM25 scores for query items against all documents.

A score depends only on a document's bag of words (its query term frequencies) and its length
normalisation factor. Documents that match on both, such as duplicates and many near-duplicates,
form an equivalence class. Each class is scored once; only top classes are expanded to documents.

Items are split into size-limited blocks that are sent to the tasks. Blocks have most terms in
common, so many can share one vocabulary, one corpus scan and one set of classes. Document text is
never shuffled: only bags of words are, at most `k` per class per task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.arrays import cut_bytes, flatten_bytes, run_offsets, ragged_indices
from pagemill.llm.batches import map_texts, sanitise_text
from pagemill.llm.terms import split_terms
from pagemill.operators.ranking import first_per_group, top_n_per_group
from pagemill.workspace import materialize_and_clean_up, materialize, measure

# Fixed-point scales for IDF weights and saturated term frequencies.
_WEIGHT_SCALE, _IMPACT_SCALE = 1000, 1_000_000
# Number of scores a task holds in memory at once.
_SCORES_AT_ONCE = 1 << 21
# Parallelism of the first merge stage for each item's top classes.
_MERGE_GROUPS = 64


@dataclass(frozen=True)
class LexicalSearch:
    """Finds the top `k` documents for each item, with BM25's `k1` and `b` given as percentages.

    Each block is limited to roughly `block_items` items and `block_bytes` of terms. Blocks share
    a corpus scan as long as their combined distinct terms fit in `vocabulary_bytes`.
    """

    k: int = 50
    k1_percent: int = 200
    b_percent: int = 50
    block_items: int = 4096
    block_bytes: int = 16 << 20
    vocabulary_bytes: int = 4 << 20

    def __post_init__(self):
        if self.k < 1 or self.k1_percent < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k must be at least 1, k1 at least 0, and b from 0 to 100 percent"
            )

    def search(self, items: DataFrame, documents: DataFrame) -> DataFrame:
        """Return `item_id`, 1-based `rank`, `doc_id` and `score`, breaking ties by lowest `doc_id`.

        `items` has `item_id` and `text`; terms are deduplicated per item. Only positive scores are
        returned, so empty or null texts never match. Rows with a null id are ignored. Rows with
        the same `item_id` are merged into one item with the union of their terms. Documents are
        deduplicated by `doc_id`, keeping a row with the most terms.
        """
        spark = documents.sparkSession
        texts = _select_texts_with_ids(documents, "doc_id")
        scans = self._share_scans(
            self._blocks(_select_texts_with_ids(items, "item_id"))
        )
        hits = (
            materialize_and_clean_up(spark, partial(self._scan, texts, *scan))
            for scan in scans
        )
        return reduce(DataFrame.union, hits)

    def _blocks(self, items: DataFrame) -> Iterator[DataFrame]:
        """Split items into one or more blocks, each a DataFrame of `item_id` and `term`."""
        terms = map_texts(items, _explode_terms, "item_id long, term string").distinct()
        stored_terms, metrics = measure(
            terms, n_bytes=F.sum(F.octet_length("term") + 16)
        )
        n_items = stored_terms.select("item_id").distinct().count()
        blocks_needed = max(
            n_items / self.block_items, (metrics["n_bytes"] or 1) / self.block_bytes
        )
        item_block_id = F.pmod(F.hash("item_id"), F.lit(math.ceil(blocks_needed)))
        for block_id in range(math.ceil(blocks_needed)):
            yield stored_terms.filter(item_block_id == block_id)

    def _share_scans(
        self, blocks: Iterator[DataFrame]
    ) -> Iterator[tuple[pa.Array, list]]:
        """Group blocks into shared corpus scans, yielding each scan's vocabulary and blocks."""
        vocabulary = pa.array([], pa.large_string())
        scan_blocks = []
        for block in blocks:
            block_vocab = (
                block.select("term").toArrow()["term"].cast(pa.large_string()).unique()
            )
            merged_vocab = pa.concat_arrays([vocabulary, block_vocab]).unique()
            if scan_blocks and merged_vocab.nbytes > self.vocabulary_bytes:
                yield vocabulary, scan_blocks
                merged_vocab, scan_blocks = block_vocab, []
            vocabulary = merged_vocab
            scan_blocks.append(block)
        yield vocabulary, scan_blocks

    def _scan(
        self, texts: DataFrame, vocabulary: pa.Array, blocks: list[DataFrame]
    ) -> DataFrame:
        bags, n_documents, n_terms = _build_bags_of_words(texts, vocabulary)
        weights = _compute_idf(bags, n_documents, len(vocabulary))
        length_sql = f"{self.b_percent} * CAST(n_terms AS decimal(19)) * {n_documents} div {n_terms}"
        length_factor = F.expr(f"100 - {self.b_percent} + {length_sql}")
        classes = self.classes(bags.withColumn("length_factor", length_factor))
        indexes = (ItemBlock(block.toArrow(), vocabulary) for block in blocks)
        if len(blocks) == 1:
            return self._rank(classes, weights, next(indexes))
        rank_block = partial(self._rank, materialize(classes), weights)
        return reduce(
            DataFrame.union, (materialize(rank_block(block)) for block in indexes)
        )

    def _rank(
        self, classes: DataFrame, weights: np.ndarray, block: "ItemBlock"
    ) -> DataFrame:
        scored_df = classes.mapInArrow(
            partial(_score_top_k_classes, block, weights, self.k, self.k1_percent),
            "item_id long, score long, members array<long>",
        )
        # A class's first member outranks the rest, so the top `k` classes hold the top `k` hits.
        order_by = [F.desc("score"), F.col("members")[0]]
        salted_df = scored_df.withColumn(
            "group", F.pmod(F.hash("members"), F.lit(_MERGE_GROUPS))
        )
        top_classes = top_n_per_group(salted_df, ["item_id", "group"], order_by, self.k)
        members = top_classes.select(
            "item_id", F.explode("members").alias("doc_id"), "score"
        )
        ranked_df = top_n_per_group(
            members, ["item_id"], [F.desc("score"), "doc_id"], self.k
        )
        return ranked_df.select("item_id", "rank", "doc_id", "score")

    def classes(self, bags: DataFrame) -> DataFrame:
        """Group by non-empty `bag` and `length_factor`, keeping the `k` lowest ids as `members`.

        Rows are compared by hash first, then by the bags themselves to resolve collisions.
        """
        non_empty_df = bags.filter(F.length("bag") > 0)
        hashed_df = non_empty_df.withColumn("hash", F.xxhash64("bag", "length_factor"))
        keys = ["hash", "length_factor", "bag"]
        members = F.sort_array(F.collect_list("doc_id")).alias("members")
        classes = (
            top_n_per_group(hashed_df, keys, ["doc_id"], self.k)
            .groupBy(keys)
            .agg(members)
        )
        return classes.select("bag", "length_factor", "members")


def _score_top_k_classes(
    block: "ItemBlock",
    weights: np.ndarray,
    k: int,
    k1_percent: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score a partition's classes in chunks, keeping the top `k` for each item."""
    top_k = _TopKClasses(len(block.item_ids), k)
    step = max(1, _SCORES_AT_ONCE // max(1, len(block.item_ids)))
    chunks = (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    )
    for chunk in chunks:
        row, term, frequency = block.postings(chunk["bag"])
        length_norm = k1_percent * chunk["length_factor"].to_numpy()[row]
        impact = (
            _IMPACT_SCALE * 10_000 * frequency // (10_000 * frequency + length_norm)
        )
        scores = block.add_up(len(chunk), row, term, weights[term] * impact)
        top_k.admit(scores, chunk["members"])
    if best := top_k.best:
        yield from best.set_column(
            0, "item_id", block.item_ids.take(best["item"])
        ).to_batches()


class ItemBlock:
    """An inverted index from vocabulary terms to the items in a block that contain them."""

    def __init__(self, terms: pa.Table, vocabulary: pa.Array):
        items = terms["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = items.dictionary
        term = pc.index_in(terms["term"].cast(vocabulary.type), vocabulary).to_numpy()
        order = np.argsort(term)
        self._holders = items.indices.to_numpy()[order]
        self._offsets = np.searchsorted(term[order], np.arange(len(vocabulary) + 1))

    def postings(self, bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, term id and count of each bag entry whose term occurs in this block."""
        pairs, sizes = _flatten_bags(bags)
        row = np.repeat(np.arange(len(bags)), sizes)
        term = pairs[:, 0]
        in_block = self._offsets[term + 1] > self._offsets[term]
        return row[in_block], term[in_block], pairs[in_block, 1].astype(np.int64)

    def add_up(
        self, n_rows: int, row: np.ndarray, term: np.ndarray, term_scores: np.ndarray
    ) -> np.ndarray:
        """Return an item-by-row matrix that sums each row's scores over each item's terms."""
        scores = np.zeros((len(self.item_ids), n_rows), np.int64)
        order = np.argsort(term, kind="stable")
        row = row[order]
        term = term[order]
        term_scores = term_scores[order]
        offsets = run_offsets(term)
        for term_id, start, end in zip(term[offsets[:-1]], offsets, offsets[1:]):
            item_idx = self._holders[
                self._offsets[term_id] : self._offsets[term_id + 1], None
            ]
            scores[item_idx, row[start:end]] += term_scores[start:end]
        return scores


class _TopKClasses:
    """Tracks the running top `k` classes per item, keyed by the item's index in the block."""

    def __init__(self, n_items: int, k: int):
        self.best: pa.Table | None = None
        self._k = k
        self._least = np.ones(n_items, np.int64)

    def admit(self, scores: np.ndarray, members: pa.Array) -> None:
        """Update the top `k` from an item-by-class score matrix and each class's members."""
        if len(members) > self._k:
            self._least = np.maximum(
                self._least, np.partition(scores, -self._k)[:, -self._k]
            )
        item, row = np.nonzero(scores >= self._least[:, None])
        new = pa.table(
            {"item": item, "score": scores[item, row], "members": members.take(row)}
        )
        merged = pa.concat_tables([self.best, new]) if self.best else new
        item = merged["item"].to_numpy()
        score = merged["score"].to_numpy()
        order = np.lexsort(
            (pc.list_element(merged["members"], 0).to_numpy(), -score, item)
        )
        _, rank = ragged_indices(np.diff(run_offsets(item[order])))
        kth_idx = order[rank == self._k - 1]
        self._least[item[kth_idx]] = score[kth_idx]
        self.best = merged.take(order[rank < self._k])


def _select_texts_with_ids(rows: DataFrame, id_column: str) -> DataFrame:
    valid_df = rows.filter(F.isnotnull(id_column))
    return valid_df.select(sanitise_text().alias("text"), F.col(id_column).cast("long"))


def _explode_terms(texts: pa.Array, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
    terms = split_terms(texts)
    return ids.take(pc.list_parent_indices(terms)), terms.values


def _encode_term_counts(
    vocabulary: pa.Array, texts: pa.Array, doc_ids: pa.Array
) -> tuple[pa.Array, ...]:
    """Return each text's id, number of terms, and bag of sorted (term id, count) pairs."""
    terms = split_terms(texts)
    term_ids = pc.index_in(terms.values, vocabulary)
    rows = pc.list_parent_indices(terms).filter(term_ids.is_valid()).to_numpy()
    entries, counts = np.unique(
        rows << 32 | term_ids.drop_null().to_numpy(), return_counts=True
    )
    pairs = np.column_stack([entries & 0xFFFFFFFF, counts]).astype("<u4").ravel()
    offsets = np.searchsorted(entries >> 32, np.arange(len(texts) + 1))
    return doc_ids, terms.value_lengths(), cut_bytes(pairs, 2 * offsets)


def _build_bags_of_words(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[DataFrame, int, int]:
    """Return one bag per document with terms, the document count, and total terms (at least 1)."""
    bags = map_texts(
        texts,
        partial(_encode_term_counts, vocabulary),
        "doc_id long, n_terms long, bag binary",
    )
    bags = materialize(bags.filter("n_terms > 0"))
    sizes = bags.groupBy("doc_id").agg(
        F.max("n_terms").alias("n_terms"), F.count("*").alias("n")
    )
    n_documents, n_terms, n_rows = sizes.agg(
        F.count("*"), F.sum("n_terms"), F.sum("n")
    ).first()
    if n_documents < (n_rows or 0):
        bags = materialize(
            first_per_group(bags, ["doc_id"], [F.desc("n_terms"), "bag"])
        )
    return bags, n_documents, n_terms or 1


def _compute_idf(bags: DataFrame, n_documents: int, vocab_size: int) -> np.ndarray:
    """Return fixed-point inverse document frequencies, indexed by term id."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                _flatten_bags(batch["bag"])[0][:, 0], minlength=vocab_size
            )
        yield pa.record_batch({"term": counts.nonzero()[0], "n": counts[counts > 0]})

    partial_counts = bags.select("bag").mapInArrow(count_doc_freqs, "term long, n long")
    # Safe to collect: the row count is bounded by the vocabulary size.
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["n"].to_numpy()
    idf = np.log((2 * n_documents + 2) / (2 * doc_freqs + 1))
    return np.floor(_WEIGHT_SCALE * idf).astype(np.int64)


def _flatten_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated (term id, count) pairs and the number of pairs in each bag."""
    data, offsets = flatten_bytes(bags)
    return data.view("<u4").reshape(-1, 2), np.diff(offsets) // 8
