"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in size-banded tiles, where bitmap signatures prune most pairs before the
sorted arrays are intersected. Tiling the whole corpus would be quadratic, so candidates are limited
to *neighbourhoods*, which introduces no false negatives:

1. Documents with identical sets are deduplicated, with the lowest id as their representative.
2. Prefix filtering drops each set's most frequent tokens (see `shingles`), including boilerplate.
3. Each remaining token is assigned a *leader* from the sets that contain it. A leader's
   neighbourhood is every set with a token assigned to it, so each similar pair shares one.
4. Neighbourhoods overlap, but each set belongs to one *cell*, keyed by its highest-ranked leader
   and its size band. Each pair of cells is compared in one *grid* of tiles, which contains the sets
   that have a neighbour in the other cell.

As a result, no pair is compared twice. Tiles initially receive only bitmaps; shingle arrays are
fetched just for the sets that still have a candidate after bitmap filtering.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pagemill.llm.batches import map_texts, sanitise_text
from pagemill.llm.shingles import (
    BOTH_SIDES,
    LEFT,
    LEVEL_BITS,
    RIGHT,
    JaccardSimilarity,
    shared_postings,
)
from pagemill.operators.graphs import connected_components, find_roots
from pagemill.operators.joins import in_hash_tables, lookup
from pagemill.workspace import materialize_and_clean_up, materialize, measure

_SHINGLES_PER_BUCKET = 1_000_000
# Fixed overhead per set, in shingles. It limits the number of small sets in a tile.
_SET_WEIGHT = 500
# Sets in a `group` are known to be connected. `met` is a set this one was already compared with.
_ASSIGNMENT_COLUMNS = ("doc_id", "set_key", "n_shingles", "group", "met")


class SimilarPairs(NamedTuple):
    """The complete join result, with pairs of exact duplicates left implicit.

    `members` has each document's `doc_id`, `n_shingles` and `representative_id`, the lowest id
    with the same set. `links` has every similar pair of representatives, `left_id < right_id`.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Finds similar documents. Each side of a tile holds about `tile_shingles` shingles.

    Documents with no words or a null `doc_id` never match. Results are exact at any threshold, but
    neighbourhoods become large below about 70 percent.
    """

    similarity: JaccardSimilarity = JaccardSimilarity()
    tile_shingles: int = 500_000

    def pairs(self, documents: DataFrame) -> SimilarPairs:
        """Return all similar pairs of distinct sets, and each document's representative."""
        members, neighbours, signatures = self._prepare(documents)
        edges = self._compare(_assign_to_cells(neighbours), signatures, spanning=False)
        return SimilarPairs(
            members.select("doc_id", "n_shingles", "representative_id"),
            edges.selectExpr(
                "least(src, dst) AS left_id", "greatest(src, dst) AS right_id"
            ),
        )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the lowest id in the connected component. Each set is first compared with
        its nearest leader. Pairs connected by those edges are then skipped, so a large cluster of
        near-duplicates takes linear time.
        """
        return materialize_and_clean_up(
            documents.sparkSession, lambda: self._groups(documents)
        )

    def _groups(self, documents: DataFrame) -> DataFrame:
        members, neighbours, signatures = self._prepare(documents)
        leader_edges = materialize(
            self._compare(
                _assign_to_leader_grids(neighbours), signatures, spanning=True
            )
        )
        assignments = _assign_to_cells(self._regroup(neighbours, leader_edges))
        edges = leader_edges.union(
            self._compare(assignments, signatures, spanning=True)
        )
        components = connected_components(edges)
        min_ids = components.groupBy("component").agg(F.min("node").alias("least_id"))
        representatives = components.withColumnRenamed("node", "representative_id")
        labels = lookup(representatives, min_ids, "component")
        return lookup(members, labels, "representative_id", how="left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least_id, representative_id) AS component_id",
        )

    def _prepare(self, documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Compute each document's representative, each leader's neighbours and their signatures."""
        texts = documents.select(
            sanitise_text().alias("text"), F.col("doc_id").cast("long")
        )
        schema = "doc_id long, n_shingles long, digest binary, set_key long"
        set_metadata = map_texts(texts, self.similarity.describe, schema)
        sets, metrics = measure(
            set_metadata, n_shingles=F.zeroifnull(F.sum("n_shingles"))
        )
        members, representatives = _assign_representatives(sets)
        postings = self._postings(texts.dropna().select("text"), metrics["n_shingles"])
        initial_state = dict.fromkeys(("group", "met"), F.col("set_key"))
        banded_sets = representatives.withColumns(
            initial_state | _size_bands(self.similarity.percent)
        )
        neighbours = materialize(
            _build_neighbourhoods(postings).join(banded_sets, "set_key")
        )
        candidate_texts = _select_deduplicated_documents(texts, neighbours).select(
            texts.columns
        )
        schema = "doc_id long, set_key long, bitmap binary, shingles binary"
        signatures = map_texts(candidate_texts, self.similarity.signatures, schema)
        return members, neighbours, materialize(signatures)

    def _postings(self, texts: DataFrame, n_shingles: int) -> DataFrame:
        """Build an inverted index of the tokens shared by multiple sets.

        Most tokens occur in only one set, so they are filtered out before being expanded to rows.
        """
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(8 * parallelism, math.ceil(n_shingles / _SHINGLES_PER_BUCKET))
        pack_postings = partial(self.similarity.parcels, n_buckets=n_buckets)
        buckets = map_texts(texts, pack_postings, "bucket long, parcel binary").groupBy(
            "bucket"
        )
        schema = "token long, set_key long, n_spare int"
        return materialize(buckets.applyInArrow(shared_postings, schema))

    def _regroup(self, neighbours: DataFrame, leader_edges: DataFrame) -> DataFrame:
        """Group the sets connected by `leader_edges`, giving large groups dedicated cells."""
        trees = find_roots(leader_edges.selectExpr("dst AS node", "src AS parent"))
        roots = trees.selectExpr("node AS doc_id", "root")
        group_sizes = roots.groupBy(F.col("root").alias("group")).count()
        grouped = neighbours.join(roots, "doc_id", "left")
        grouped = grouped.withColumn("group", F.coalesce("root", "doc_id"))
        fills_tile = (
            F.col("count") * (F.col("n_shingles") + _SET_WEIGHT) >= self.tile_shingles
        )
        home = F.when(fills_tile, F.col("group")).otherwise(F.col("home"))
        with_sizes = lookup(grouped, group_sizes, "group", how="left")
        return materialize(
            with_sizes.withColumns({"home": home, "met": F.col("nearest")})
        )

    def _compare(
        self, assignments: DataFrame, signatures: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return edges between similar sets, from a tile's left (`src`) to its right (`dst`)."""
        similarity = self.similarity

        def filter_candidates(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("side", "ascending"), ("set_key", "ascending")])
            indices, masks = similarity.screen(tile)
            candidates = tile.select(["tile", "doc_id", "set_key", "group"]).take(
                indices
            )
            indexed = candidates.append_column("place", pa.array(indices))
            return indexed.append_column("partners", pa.array(masks, pa.binary()))

        def verify_candidates(candidates: pa.Table) -> pa.Table:
            edges = np.array(
                list(similarity.links(candidates, spanning)), np.int64
            ).reshape(-1, 2)
            return pa.table(list(edges.T), ["src", "dst"])

        def join_and_group_by_tile(df: DataFrame, signature_col: str) -> GroupedData:
            join_keys = ("doc_id", "set_key")
            return lookup(
                df, signatures.select(*join_keys, signature_col), *join_keys
            ).groupBy("tile")

        schema = "tile string, doc_id long, set_key long, group long, place long, partners binary"
        candidates = join_and_group_by_tile(
            self._tiles(assignments), "bitmap"
        ).applyInArrow(filter_candidates, schema)
        candidate_tiles = join_and_group_by_tile(materialize(candidates), "shingles")
        return candidate_tiles.applyInArrow(verify_candidates, "src long, dst long")

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Hash-partition each `side` of each `grid` into blocks, with one `tile` per block pair."""
        side = F.col("side")

        def count_blocks(is_on_side: Column) -> Column:
            weight = F.sum(F.when(is_on_side, F.col("n_shingles") + _SET_WEIGHT))
            return F.ceil(weight / self.tile_shingles)

        grids = assignments.groupBy("grid").agg(
            count_blocks(side != RIGHT).alias("n_left"),
            count_blocks(side != LEFT).alias("n_right"),
        )
        n_blocks = F.when(side == LEFT, F.col("n_left")).otherwise(F.col("n_right"))
        n_other_blocks = F.col("n_left") + F.col("n_right") - n_blocks
        block = F.pmod(F.xxhash64("set_key"), n_blocks)
        other_block = F.col("facing")
        # A cell compared with itself needs only the tiles on and above the diagonal.
        tile_side = F.when(
            side == BOTH_SIDES, F.signum(block - other_block).cast("int")
        ).otherwise(side)
        tile = F.when(tile_side == RIGHT, F.concat_ws(" ", "grid", other_block, block))
        tile = tile.otherwise(F.concat_ws(" ", "grid", block, other_block))
        return (
            lookup(assignments, grids.dropna(), "grid")
            .withColumn("facing", F.explode(F.sequence(F.lit(0), n_other_blocks - 1)))
            .select(tile.alias("tile"), tile_side.alias("side"), *_ASSIGNMENT_COLUMNS)
        )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row per cluster, with the lowest `doc_id`. Rows with a null `doc_id` are dropped."""
    return _select_deduplicated_documents(
        documents, join.groups(documents).filter("doc_id = component_id")
    )


def _select_deduplicated_documents(
    documents: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return one document per `doc_id` in `selected`. A hash join avoids sorting the others."""
    ids = in_hash_tables(selected.select("doc_id"), selected.count(), "doc_id")
    return documents.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _assign_representatives(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their `representative_id`, and one representative per set."""
    is_eligible = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    by_set = sets.filter(is_eligible).groupBy("digest", "set_key", "n_shingles")
    representatives = materialize(by_set.agg(F.min("doc_id").alias("doc_id")))
    members = lookup(
        sets,
        representatives.selectExpr("digest", "doc_id AS first_id"),
        "digest",
        how="left",
    )
    representative_id = F.when(is_eligible, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return members.withColumn(
        "representative_id", representative_id
    ), representatives.drop("digest")


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return the distinct (`leader`, `set_key`) pairs, including leaders paired with themselves.

    `home` is a set's highest-ranked leader, and `nearest` is the leader assigned to the largest
    number of its tokens.
    """
    set_window = Window.partitionBy("set_key")
    with_counts = lookup(
        postings, postings.groupBy("token").count(), "token"
    ).repartition("set_key")
    by_level = with_counts.groupBy(
        "set_key", F.col("token").bitwiseAND(LEVEL_BITS)
    ).agg(
        F.sort_array(F.collect_set(F.struct("count", "token")))["token"].alias(
            "rarest_first"
        ),
        F.min("n_spare").alias("n_spare"),
    )
    prefix_length = F.greatest(F.size("rarest_first") - F.col("n_spare"), F.lit(0))
    # The set with the fewest unshared tokens is the most likely to be similar to all the others.
    ranked = by_level.withColumn(
        "rank", F.struct(F.max(prefix_length).over(set_window).alias("n"), "set_key")
    )
    token = F.explode(F.slice("rarest_first", F.lit(1), prefix_length))
    prefix_tokens = materialize(ranked.select("set_key", "rank", token.alias("token")))
    leaders = prefix_tokens.groupBy("token").agg(
        F.max("rank").alias("elected"), F.count("*").alias("n")
    )
    leader_counts = (
        lookup(prefix_tokens, leaders.filter("n > 1"), "token")
        .groupBy("set_key", "elected")
        .count()
    )
    return leader_counts.select(
        F.col("elected.set_key").alias("leader"),
        "set_key",
        F.max("elected").over(set_window)["set_key"].alias("home"),
        F.max(F.struct("count", "elected"))
        .over(set_window)["elected"]["set_key"]
        .alias("nearest"),
    )


def _assign_to_leader_grids(neighbours: DataFrame) -> DataFrame:
    """Pair each set with its nearest leader, using one `grid` per leader and size band."""
    leaders = neighbours.filter("set_key = leader").withColumns(
        {
            "side": F.lit(LEFT),
            "band": F.explode(F.sequence("lowest_band", "highest_band")),
        }
    )
    followers = neighbours.filter("set_key != leader AND leader = nearest")
    assignments = leaders.unionByName(followers.withColumn("side", F.lit(RIGHT)))
    return assignments.select(
        F.concat_ws(" ", "leader", "band").alias("grid"), "side", *_ASSIGNMENT_COLUMNS
    )


def _assign_to_cells(neighbours: DataFrame) -> DataFrame:
    """Pair each set with every size-compatible cell where it has a neighbour in another group."""
    with_cells = neighbours.withColumn("cell", F.xxhash64("home", "band"))
    leader_cells = with_cells.groupBy("leader", "cell", "band").agg(
        F.min("group"), F.max("group")
    )
    leader_cells = leader_cells.toDF(
        "leader", "other", "other_band", "first_group", "last_group"
    )
    candidates = (
        lookup(with_cells, leader_cells, "leader")
        .filter("other_band BETWEEN lowest_band AND highest_band")
        .filter("group != first_group OR group != last_group")
    )
    cell, other_cell = F.col("cell"), F.col("other")
    grid = F.concat_ws(" ", F.least(cell, other_cell), F.greatest(cell, other_cell))
    side = (
        F.when(cell < other_cell, LEFT)
        .when(cell > other_cell, RIGHT)
        .otherwise(BOTH_SIDES)
    )
    assignments = candidates.select(cell, other_cell, *_ASSIGNMENT_COLUMNS).distinct()
    return materialize(
        assignments.select(grid.alias("grid"), side.alias("side"), *_ASSIGNMENT_COLUMNS)
    )


def _size_bands(threshold_percent: int) -> dict[str, Column]:
    """Return a set's size `band` (two per doubling) and the band range of possible matches."""
    size = F.col("n_shingles")
    sizes = {
        "band": size,
        "lowest_band": F.floor(size * threshold_percent / 100),
        "highest_band": F.ceil(size * 100 / threshold_percent),
    }
    return {name: F.floor(2 * F.log2(size + 1)) for name, size in sizes.items()}
