"""Co-signer network analysis: pair similarity, connected components and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.graphs import (
    symmetrize_edges,
    core_numbers,
    label_components,
    page_rank,
)
from pagemill.operators.joins import lookup
from pagemill.operators.signatures import (
    find_cosigner_pairs,
    build_endorsement_edges,
    signatures,
)
from pagemill.sources.tables import read_table
from pagemill.workspace import materialize


def pair_cosigners(signers: DataFrame) -> DataFrame:
    """Return signer pairs sharing at least two bills, with Jaccard similarity and year range."""
    return find_cosigner_pairs(signers, min_shared=2).select(
        F.col("member_a").alias("signer_a"),
        F.col("member_b").alias("signer_b"),
        F.col("n_shared").alias("n_bills"),
        "jaccard",
        F.col("min_value").alias("first_year"),
        F.col("max_value").alias("last_year"),
    )


def group_cosigners(signers: DataFrame) -> DataFrame:
    """Group signers into connected components of frequent co-signers.

    An edge links two signers who share at least three bills and at least 20% of each one's bills.
    """
    pairs = find_cosigner_pairs(signers, min_shared=3)
    edges = materialize(
        _pairs_to_edges(pairs.filter(5 * F.col("n_shared") >= F.greatest("n_a", "n_b")))
    )
    members = label_components(_distinct_signer_names(signers), "firmante", edges)
    groups = members.groupBy("component").agg(
        F.min("firmante").alias("group_name"), F.count("*").alias("group_size")
    )
    degrees = symmetrize_edges(edges).groupBy("src").count().toDF("firmante", "n_ties")
    signer_groups = lookup(members, groups, "component").drop("component")
    return signer_groups.join(degrees, "firmante", "left").fillna(0, "n_ties")


def compute_signer_core_numbers(signers: DataFrame) -> DataFrame:
    """Compute each signer's degree and k-core number, linking signers who share at least two bills.

    `core` is the largest k such that the signer belongs to a subgraph with minimum degree k.
    """
    cores = core_numbers(
        _pairs_to_edges(find_cosigner_pairs(signers, min_shared=2))
    ).select(
        F.col("node").alias("firmante"),
        F.col("degree").alias("n_partners"),
        F.col("core").cast("int"),
    )
    return _distinct_signer_names(signers).join(cores, "firmante", "left").fillna(0)


def rank_influence(signers: DataFrame) -> DataFrame:
    """Compute each signer's support (weighted in-degree) and PageRank in the endorsement graph."""
    edges = materialize(
        build_endorsement_edges(signers)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    ranks = page_rank(_distinct_signer_names(signers).toDF("node"), edges).toDF(
        "firmante", "influence"
    )
    support = edges.groupBy("dst").sum("weight").toDF("firmante", "support")
    ranked = ranks.join(support, "firmante", "left").fillna(0, "support")
    return ranked.select("firmante", "support", "influence")


def estimate_signer_reach(signers: DataFrame) -> DataFrame:
    """Estimate each signer's number of distinct co-signers, with about 1% relative error.

    Builds a bounded-size HyperLogLog sketch of each bill's signers and merges the sketches per
    signer, which avoids generating signer pairs.
    """
    bill_signatures = signatures(signers)
    sketches = bill_signatures.groupBy("expediente").agg(
        F.hll_sketch_agg("firmante", 13).alias("sketch")
    )
    n_cosigners = F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1
    return (
        lookup(bill_signatures, sketches, "expediente")
        .groupBy("firmante")
        .agg(
            F.count("*").alias("n_bills"),
            F.greatest(n_cosigners, F.lit(0)).alias("approx_partners"),
        )
    )


def cosigner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `pair_cosigners` on the signers in `data_dir`."""
    return pair_cosigners(read_table(spark, data_dir, "bill_signers"))


def cosigner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `group_cosigners` on the signers in `data_dir`."""
    return group_cosigners(read_table(spark, data_dir, "bill_signers"))


def cosigner_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_signer_core_numbers` on the signers in `data_dir`."""
    return compute_signer_core_numbers(read_table(spark, data_dir, "bill_signers"))


def signer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rank_influence` on the signers in `data_dir`."""
    return rank_influence(read_table(spark, data_dir, "bill_signers"))


def approx_signer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_signer_reach` on the signers in `data_dir`."""
    return estimate_signer_reach(read_table(spark, data_dir, "bill_signers"))


def _distinct_signer_names(signers: DataFrame) -> DataFrame:
    return signers.select("firmante").dropna().distinct()


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("member_a").alias("src"), F.col("member_b").alias("dst"))
