"""Recommend co-signers for each signer's next bill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import key_year
from pagemill.operators.graphs import symmetrize_edges
from pagemill.operators.ranking import top_n_per_group
from pagemill.operators.signatures import build_endorsement_edges, signatures
from pagemill.sources.tables import read_table
from pagemill.workspace import measure

# Fraction of a signature's weight retained after each year.
_YEARLY_DECAY = 0.9
# Popularity bonus, in endorsements, for a candidate with a 100% share of all signatures.
_POPULARITY_WEIGHT = 10


def recommend_cosigners(
    signers: DataFrame, before_year: int = 2023, top_n: int = 10
) -> DataFrame:
    """Return each signer's most likely co-signers, based on the bills before `before_year`.

    A candidate's score is the recency-weighted count of bills that one of the pair led and the
    other co-signed, plus a small popularity bonus. Signers with no co-signing history (cold start)
    therefore get the most active signers.
    """
    history = signers.filter(key_year() < before_year)
    activity, metrics = measure(
        signatures(history).groupBy("firmante").count(), all=F.sum("count")
    )
    most_active = activity.orderBy(F.desc("count"), "firmante").take(top_n + 1)

    recency = F.pow(F.lit(_YEARLY_DECAY), before_year - 1 - key_year())
    endorsements = symmetrize_edges(
        build_endorsement_edges(history).select("src", "dst", recency.alias("weight"))
    )
    fallback = F.explode(
        F.lit([row.firmante for row in most_active]).cast("array<string>")
    )
    popularity = _POPULARITY_WEIGHT * F.col("count") / F.lit(metrics["all"])
    scored = (
        endorsements.union(activity.select("firmante", fallback, F.lit(0.0)))
        .filter(F.col("src") != F.col("dst"))
        .groupBy(F.col("src").alias("firmante"), F.col("dst").alias("candidate"))
        .agg(F.sum("weight").alias("weight"))
        .join(activity.toDF("candidate", "count"), "candidate")
        .withColumn("score", F.round(F.col("weight") + popularity, 9))
    )
    top_candidates = top_n_per_group(
        scored, ["firmante"], [F.desc("score"), "candidate"], top_n
    )
    return top_candidates.select("firmante", "rank", "candidate", "score")


def cosigner_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `recommend_cosigners` on the signers in `data_dir`."""
    return recommend_cosigners(read_table(spark, data_dir, "bill_signers"))
