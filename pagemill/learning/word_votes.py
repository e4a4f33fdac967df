"""Predict committees and keywords for a bill from the words in its title and summary.

The model is a table. Each word votes for the labels it co-occurred with unusually often in
training, and a bill's votes are combined as independent evidence (noisy-OR). Training is an
aggregation and inference is a join, so neither the vocabulary nor the labels need to fit in memory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.binding import compute_once
from pagemill.functions.keys import key_year
from pagemill.functions.labels import stored_keywords
from pagemill.functions.text import or_empty, words
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import top_n_per_group
from pagemill.operators.signatures import get_lead_entries
from pagemill.sources.tables import read_bill_texts, read_table
from pagemill.workspace import materialize, measure

# Pseudo-count of unlabelled bills added to each word, to avoid overconfidence on rare words.
_SMOOTHING = 3
# A word votes for a label only if P(label | word) and its lift over the prior pass these limits.
_MIN_SHARE, _MIN_LIFT = 0.05, 1.5
# Summaries are noisier than titles, so words found only in the summary are down-weighted.
_SUMMARY_WEIGHT = 0.3


@dataclass(frozen=True)
class WordVotes:
    """Noisy-OR classifier with tables `votes` (word, label, vote) and `priors` (label, prior)."""

    votes: DataFrame
    priors: DataFrame

    @classmethod
    def train(cls, bills: DataFrame) -> "WordVotes":
        """Train on bills with `titulo`, `sumario` and an array of distinct `labels`."""
        vocabulary = F.array_union(words("titulo"), words("sumario")).alias("words")
        labelled = bills.filter(F.size("labels") > 0).select(vocabulary, "labels")
        examples, metrics = measure(labelled, bills=F.count("*"))
        priors = (
            examples.select(F.explode("labels").alias("label"))
            .groupBy("label")
            .agg((F.count("*") / metrics["bills"]).alias("prior"))
        )
        occurrences = examples.select(F.explode("words").alias("word"), "labels")
        cooccurrences = occurrences.select(
            "word", F.explode("labels").alias("label")
        ).groupBy("word", "label")
        posterior = F.col("count") / (F.col("n_uses") + _SMOOTHING)
        prior = F.col("prior")
        votes = (
            cooccurrences.count()
            .join(occurrences.groupBy("word").agg(F.count("*").alias("n_uses")), "word")
            .transform(lookup, priors, "label")
            .filter((posterior >= _MIN_SHARE) & (posterior > _MIN_LIFT * prior))
            .select("word", "label", F.log((1 - prior) / (1 - posterior)).alias("vote"))
        )
        return cls(materialize(votes), priors)

    def suggest(self, bills: DataFrame, n: int) -> DataFrame:
        """Return each bill's top `n` labels as `expediente`, `rank`, `label` and `confidence`.

        Falls back to the most frequent labels when a bill's words yield too few candidates.
        """
        top_priors = self.priors.orderBy(F.desc("prior"), "label").take(n)
        fallback = F.lit([row.label for row in top_priors]).cast("array<string>")
        tokenised = bills.select(
            "expediente", "sumario", compute_once(words("titulo")).alias("title")
        )
        weight = F.when(F.array_contains("title", F.col("word")), 1.0).otherwise(
            _SUMMARY_WEIGHT
        )
        weighted_votes = (
            tokenised.withColumn(
                "word", F.explode(F.array_union("title", words("sumario")))
            )
            .select("expediente", "word", weight.alias("weight"))
            .join(self.votes, "word")
            .select(
                "expediente", "label", (F.col("weight") * F.col("vote")).alias("vote")
            )
        )
        fallback_votes = bills.select("expediente", F.explode(fallback), F.lit(0.0))
        evidence = F.col("votes") - F.log1p(-F.least("prior", F.lit(0.999)))
        scored = (
            weighted_votes.union(fallback_votes)
            .groupBy("expediente", "label")
            .agg(F.sum("vote").alias("votes"))
            .transform(lookup, self.priors, "label")
            .withColumn("evidence", F.round(evidence, 9))
        )
        top_labels = top_n_per_group(
            scored, ["expediente"], [F.desc("evidence"), "label"], n
        )
        confidence = 1 - F.exp(-F.col("evidence"))
        return top_labels.select(
            "expediente", "rank", "label", confidence.alias("confidence")
        )


def predict_committees(
    bills: DataFrame, referrals: DataFrame, from_year: int = 2021
) -> DataFrame:
    """Predict the lead committee of each bill from `from_year` onward, training on earlier ones."""
    train_df, test_df = _train_test_split(bills, from_year)
    lead_committees = get_lead_entries(referrals, "comision")
    labelled = train_df.join(lead_committees, "expediente").withColumn(
        "labels", F.array("comision")
    )
    predictions = WordVotes.train(labelled).suggest(test_df, 1)
    return (
        test_df.join(lead_committees, "expediente", "left")
        .join(predictions, "expediente", "left")
        .select("expediente", "comision", "label", "confidence")
        .toDF("expediente", "actual", "predicted", "confidence")
    )


def suggest_keywords(bills: DataFrame, from_year: int = 2021) -> DataFrame:
    """Suggest three ranked keywords per bill from `from_year` onward, training on earlier tags."""
    train_df, test_df = _train_test_split(bills, from_year)
    suggestions = (
        WordVotes.train(train_df.withColumn("labels", stored_keywords()))
        .suggest(test_df, 3)
        .groupBy("expediente")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "label"))).alias("best"))
    )
    return test_df.join(suggestions, "expediente", "left").select(
        "expediente",
        F.sort_array(stored_keywords()).alias("actual"),
        or_empty("best.label").alias("suggested"),
    )


def committee_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `predict_committees` on the bills and referrals in `data_dir`."""
    referrals = read_table(spark, data_dir, "bill_referrals")
    return predict_committees(read_bill_texts(spark, data_dir), referrals)


def keyword_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `suggest_keywords` on the bills in `data_dir`."""
    return suggest_keywords(read_bill_texts(spark, data_dir))


def _train_test_split(bills: DataFrame, from_year: int) -> tuple[DataFrame, DataFrame]:
    return bills.filter(key_year() < from_year), bills.filter(key_year() >= from_year)
