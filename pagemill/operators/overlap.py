"""Compute exact set overlaps, such as the bills that two signers share.

A naive self-join is quadratic in the size of the largest group, so this module uses a
prefix-filtered set-similarity join (Chaudhuri, Ganti and Kaushik, 2006). With groups ordered by
size, two members who share `t` groups must share one that is not among the `t - 1` largest of
either. Those largest groups form a member's suffix: they generate no candidate pairs, and are only
checked for pairs found through the prefixes. A very large group is in the suffix of all its
members, so its cost is linear in its row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.operators.joins import lookup
from pagemill.operators.ranking import top_n_per_group
from pagemill.workspace import materialize

# Approximate number of a group's members paired in one task; larger groups are split into tiles.
TILE_MEMBERS = 512


def find_overlapping_pairs(
    memberships: DataFrame,
    member: str,
    group: str,
    min_shared: int = 1,
    value: Column | int = 0,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Find member pairs that share at least `min_shared` groups, ignoring duplicate rows.

    The result has `member_a` < `member_b`, their group counts `n_a` and `n_b`, `n_shared` and
    `jaccard`. `min_value` and `max_value` give the range of `value`, a per-group expression, over
    the shared groups.
    """
    deduplicated = memberships.select(group, member).dropna().distinct()
    group_stats = deduplicated.groupBy(group).agg(F.count("*"), F.lit(value))
    enriched = materialize(
        lookup(deduplicated, group_stats, group).toDF(
            "group", "member", "size", "value"
        )
    )
    non_singletons = enriched.filter(F.col("size") > 1)
    if min_shared == 1:
        pairs = _count_cooccurrences(non_singletons, tile_members)
    else:
        pairs = _count_pairs_with_skew_handling(
            non_singletons, min_shared - 1, tile_members
        )
    degrees = enriched.groupBy("member").count()
    n_shared = F.col("n_shared")
    return (
        pairs.filter(n_shared >= min_shared)
        .transform(lookup, degrees.toDF("member_a", "n_a"), "member_a")
        .transform(lookup, degrees.toDF("member_b", "n_b"), "member_b")
        .withColumn("jaccard", n_shared / (F.col("n_a") + F.col("n_b") - n_shared))
    )


def _count_pairs_with_skew_handling(
    memberships: DataFrame, suffix_length: int, tile_members: int
) -> DataFrame:
    sort_key = F.struct("size", "group", "value")
    largest_groups = top_n_per_group(
        memberships, ["member"], [sort_key.desc()], suffix_length
    )
    suffixes = largest_groups.groupBy("member").agg(
        F.sort_array(F.collect_list(sort_key)).alias("aside")
    )
    prefixes = lookup(memberships, suffixes, "member").filter(
        sort_key < F.col("aside")[0]
    )

    # The prefix join counts every shared group that sorts before both suffixes. Any others must be
    # in the suffix that starts first, so only its groups need to be looked up for the other member.
    a_suffix_starts_first = F.col("aside_a")[0] <= F.col("aside_b")[0]
    pairs = (
        _count_cooccurrences(prefixes, tile_members)
        .transform(lookup, suffixes.toDF("member_a", "aside_a"), "member_a")
        .transform(lookup, suffixes.toDF("member_b", "aside_b"), "member_b")
        .withColumn(
            "member",
            F.when(a_suffix_starts_first, F.col("member_b")).otherwise(
                F.col("member_a")
            ),
        )
        .withColumn(
            "open",
            F.when(a_suffix_starts_first, F.col("aside_a")).otherwise(F.col("aside_b")),
        )
    )
    for suffix_idx in range(suffix_length):
        pairs = (
            pairs.withColumn("group", F.get("open", suffix_idx)["group"])
            .join(memberships, ["member", "group"], "left")
            .withColumns(
                {
                    "n_shared": F.col("n_shared") + F.isnotnull("size").cast("int"),
                    "min_value": F.least("min_value", "value"),
                    "max_value": F.greatest("max_value", "value"),
                }
            )
            .drop("size", "value")
        )
    return pairs.select("member_a", "member_b", "n_shared", "min_value", "max_value")


def _count_cooccurrences(memberships: DataFrame, tile_members: int) -> DataFrame:
    """Count the groups shared by each pair of members.

    A group's members are hashed into blocks, and each pair of blocks is a separate join key, which
    spreads a large group across many tasks. Pair counts are partially aggregated before the shuffle.
    """
    n_blocks = F.ceil(F.col("size") / tile_members)
    blocked = memberships.select(
        "member",
        "group",
        "value",
        F.pmod(F.xxhash64("member"), n_blocks).alias("own_block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other_block"),
    )
    left = blocked.toDF("member_a", "group", "value", "block_a", "block_b")
    right = blocked.drop("value").toDF("member_b", "group", "block_b", "block_a")
    return (
        left.join(right.hint("merge"), ["group", "block_a", "block_b"])
        .filter(F.col("member_a") < F.col("member_b"))
        .groupBy("member_a", "member_b")
        .agg(
            F.count("*").alias("n_shared"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
