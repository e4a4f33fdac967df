"""Detect communities (informal caucuses) in the co-signing graph and compare them with blocs."""

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.graphs import symmetrize_edges
from pagemill.operators.joins import broadcast_if_small, lookup
from pagemill.operators.signatures import find_cosigner_pairs, get_primary_blocs
from pagemill.sources.tables import read_table
from pagemill.workspace import materialize_and_clean_up, materialize, measure


def find_communities(
    edges: DataFrame, tolerance: float = 0.002
) -> tuple[DataFrame, float]:
    """Return each `node`'s `community` and the modularity, given `src`, `dst`, `weight` edges.

    Uses the Louvain method (Blondel et al., 2008). Nodes move to the neighbouring community with
    the highest modularity gain until the total gain is below `tolerance`. Communities are then
    aggregated into nodes, and the process repeats until a level also gains less than `tolerance`.
    """
    level_edges = symmetrize_edges(materialize(edges.select("src", "dst", "weight")))
    assignments, modularity = _run_local_moving(level_edges, tolerance)
    level_assignments = assignments
    while True:
        for endpoint in ("src", "dst"):
            level_edges = lookup(
                level_edges, level_assignments.toDF(endpoint, "merged"), endpoint
            ).drop(endpoint)
            level_edges = level_edges.withColumnRenamed("merged", endpoint)
        level_edges = materialize(
            level_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        level_assignments, new_modularity = _run_local_moving(level_edges, tolerance)
        if new_modularity - modularity < tolerance:
            return assignments, modularity
        remapped = lookup(
            assignments, level_assignments.toDF("community", "merged"), "community"
        )
        assignments = remapped.selectExpr("node", "merged AS community")
        modularity = new_modularity


def _run_local_moving(
    symmetric_edges: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local-moving phase of the Louvain method.

    Simultaneous moves by neighbours can cancel out their gains, so only a sample of the nodes may
    move per iteration. An iteration that lowers modularity is retried with half the fraction.
    Community assignments are broadcast when small enough, to avoid shuffling the edges.
    """
    strengths = symmetric_edges.groupBy("src").agg(F.sum("weight").alias("strength"))
    # A zero-weight self-loop makes each node's current community one of its candidates.
    self_loops = strengths.select(
        "src", F.col("src").alias("dst"), F.lit(0).alias("weight")
    )
    edges, graph_metrics = measure(
        lookup(symmetric_edges.union(self_loops), strengths, "src"),
        weight=F.sum("weight"),
        loops=F.count_if(F.col("src") == F.col("dst")),
        node_bytes=F.zeroifnull(F.max(F.octet_length(F.col("src").cast("string")))),
    )
    total_weight = graph_metrics["weight"] or 1
    assignments = strengths.selectExpr("src AS node", "src AS community", "strength")
    metric_exprs = {
        name: F.zeroifnull(F.sum(name)) / total_weight for name in ("fit", "gain")
    }

    best = None
    modularity = -math.inf
    move_fraction = 0.75
    for salt in count():
        dst_communities = assignments.selectExpr("node AS dst", "community")
        community_edges = edges.join(
            broadcast_if_small(
                dst_communities, graph_metrics["loops"], 2 * graph_metrics["node_bytes"]
            ),
            "dst",
        )
        scored, metrics = measure(
            _score_moves(community_edges, assignments, total_weight), **metric_exprs
        )
        if metrics["fit"] < modularity - 1e-12:
            move_fraction /= 2
        else:
            best, modularity = scored, metrics["fit"]
            if metrics["gain"] < tolerance:
                return best.select("node", "community"), modularity
        may_move = (
            F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(2**32))
            < move_fraction * 2**32
        )
        next_community = F.when(may_move, F.col("preferred")).otherwise(
            F.col("community")
        )
        assignments = best.select("node", next_community.alias("community"), "strength")


def _score_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's modularity contribution (`fit`), `preferred` community and move `gain`."""
    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("volume"))
    self_loop_weight = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight"))
    ).alias("loop")
    candidates = (
        edges.groupBy(F.col("src").alias("node"), "strength", "community")
        .agg(F.sum("weight").alias("ties"), self_loop_weight)
        .transform(lookup, volumes, "community")
    )
    strength = F.col("strength")
    is_current = F.isnotnull("loop")
    contribution = F.col("ties") - strength * (F.col("volume") / total_weight)
    score = contribution + F.zeroifnull(
        strength * (strength / total_weight) - F.col("loop")
    )
    return candidates.groupBy("node", "strength").agg(
        F.max(F.when(is_current, F.col("community"))).alias("community"),
        F.max_by("community", F.struct(score, is_current, "community")).alias(
            "preferred"
        ),
        F.sum(F.when(is_current, contribution)).alias("fit"),
        (2 * (F.max(score) - F.sum(F.when(is_current, score)))).alias("gain"),
    )


def find_caucuses(signers: DataFrame) -> DataFrame:
    """Return each signer's caucus, identified by its minimum member name, and its bloc alignment.

    Edges are weighted by shared bills and require at least two; isolated signers are singletons.
    `bloque` is the signer's primary bloc, `community_bloc` is the most common bloc in the caucus,
    and `bloc_share` is the fraction of the caucus in that bloc.
    """
    edges = find_cosigner_pairs(signers, min_shared=2).select(
        "member_a", "member_b", "n_shared"
    )
    assignments, modularity = find_communities(edges.toDF("src", "dst", "weight"))
    members = get_primary_blocs(signers).join(
        assignments.toDF("firmante", "caucus"), "firmante", "left"
    )
    members = members.withColumn("caucus", F.coalesce("caucus", "firmante"))

    bloc_count = F.when(F.isnotnull("bloque"), F.col("count"))
    bloc_sort_key = F.when(F.isnotnull("bloque"), F.struct(-bloc_count, "bloque"))
    caucuses = (
        members.groupBy("caucus", "bloque")
        .agg(F.count("*").alias("count"), F.min("firmante").alias("smallest"))
        .groupBy("caucus")
        .agg(
            F.min("smallest").alias("community"),
            F.sum("count").alias("community_size"),
            F.min_by("bloque", bloc_sort_key).alias("community_bloc"),
            (F.max(bloc_count) / F.sum("count")).alias("bloc_share"),
        )
    )
    return lookup(members, caucuses, "caucus").select(
        "firmante",
        "community",
        "community_size",
        "bloque",
        "community_bloc",
        "bloc_share",
        F.lit(modularity).alias("modularity"),
    )


def signer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_caucuses` on the signers in `data_dir`."""
    return materialize_and_clean_up(
        spark, lambda: find_caucuses(read_table(spark, data_dir, "bill_signers"))
    )
