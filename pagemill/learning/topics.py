"""Cluster bill titles into topics, to explore the store without a keyword list."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions.binding import compute_once
from pagemill.functions.text import words
from pagemill.learning import UNLIMITED_ITERATIONS
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import top_n_per_group
from pagemill.operators.signatures import get_lead_entries
from pagemill.sources.tables import read_bill_texts, read_table
from pagemill.workspace import materialize, measure

# Words are hashed to this many dimensions, which fixes the size of the model that tasks receive.
_NUM_FEATURES = 2**14


def assign_topics(
    bills: DataFrame, n_topics: int, seed: int = 0, tolerance: float = 1e-3
) -> DataFrame:
    """Return each bill's title `words` and `topic`, using cosine k-means on TF-IDF vectors.

    Titles with no words are dropped. Clustering stops when no centroid moves more than `tolerance`.
    """
    tokenised = bills.select("expediente", compute_once(words("titulo")).alias("words"))
    titles, metrics = measure(
        tokenised.filter(F.size("words") > 0), titles=F.count("*")
    )
    if not metrics["titles"]:
        return titles.withColumn("topic", F.lit(0))
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="words", outputCol="counts"
    )
    # Add an empty title so that no word has an IDF of zero, which could produce zero vectors.
    empty_title = titles.sparkSession.range(1).select(F.array().cast("array<string>"))
    corpus = hashing_tf.transform(titles.select("words").union(empty_title))
    idf_model = IDF(inputCol="counts", outputCol="features").fit(corpus)
    vectors = idf_model.transform(hashing_tf.transform(titles))
    kmeans = KMeans(
        k=n_topics,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=UNLIMITED_ITERATIONS,
        tol=tolerance,
        seed=seed,
        predictionCol="topic",
    )
    return materialize(
        kmeans.fit(vectors).transform(vectors).select(*titles.columns, "topic")
    )


def describe_topics(titles: DataFrame, n_words: int = 10) -> DataFrame:
    """Return each topic's `topic_words`: words that are frequent in it and rare elsewhere."""
    occurrences = titles.select(
        "topic", F.explode(F.array_distinct("words")).alias("word")
    )
    count_in_topic = F.col("count")
    relevance = (
        count_in_topic
        * count_in_topic
        / F.sum("count").over(Window.partitionBy("word"))
    )
    scored = occurrences.groupBy("topic", "word").count().withColumn("score", relevance)
    top_words = top_n_per_group(scored, ["topic"], [F.desc("score"), "word"], n_words)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top_words.groupBy("topic").agg(ranked["word"].alias("topic_words"))


def find_topics(
    bills: DataFrame, referrals: DataFrame, n_topics: int = 40
) -> DataFrame:
    """Return each titled bill's topic and topic words, with its lead committee for comparison."""
    titles = assign_topics(bills, n_topics)
    lead_committees = get_lead_entries(referrals, "comision")
    enriched = lookup(titles, describe_topics(titles), "topic").join(
        lead_committees, "expediente", "left"
    )
    return enriched.select("expediente", "topic", "topic_words", "comision")


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_topics` on the bills and referrals in `data_dir`."""
    referrals = read_table(spark, data_dir, "bill_referrals")
    return find_topics(read_bill_texts(spark, data_dir), referrals)
