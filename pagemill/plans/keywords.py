"""Keyword and title analysis of stored bills, used to choose search terms for the next harvest."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions.binding import let, compute_once
from pagemill.functions.labels import filing_date, stored_keywords
from pagemill.functions.text import (
    delete_breaks,
    escape_pattern,
    null_as_text,
    strip,
    words,
)
from pagemill.functions.times import month_start
from pagemill.sources.tables import read_bill_texts, read_table
from pagemill.workspace import materialize

_SELECTION_SCHEMA = pa.schema(
    {
        "pick_no": pa.int32(),
        "keyword": pa.string(),
        "n_bills": pa.int64(),
        "n_added": pa.int64(),
        "n_covered": pa.int64(),
    }
)


def escape_titles(bills: DataFrame) -> DataFrame:
    """Normalise each title to a single line and add a copy with pattern metacharacters escaped."""
    clean_title = null_as_text(strip(delete_breaks("titulo")))
    titles = bills.select("expediente", clean_title.alias("clean_title"))
    return titles.withColumn("escaped_title", escape_pattern("clean_title"))


def compute_keyword_trends(bills: DataFrame) -> DataFrame:
    """Compute the bill count, share and rolling 12-month total per keyword and filing month."""
    month = compute_once(month_start(filing_date())).alias("month")
    dated_bills = bills.select("keywords", month).dropna(subset="month")
    # Append a null keyword to every bill so the same aggregation also yields the monthly totals.
    keyword = F.explode(F.array_append(stored_keywords(), F.lit(None).cast("string")))
    counts = (
        dated_bills.select(keyword.alias("keyword"), "month")
        .groupBy("keyword", "month")
        .count()
    )
    month_index = F.year("month") * 12 + F.month("month")
    rolling_window = (
        Window.partitionBy("keyword").orderBy(month_index).rangeBetween(-11, 0)
    )
    totals = counts.groupBy("month").agg(F.max("count").alias("n_filed"))
    return (
        counts.join(totals, "month")
        .select(
            "keyword",
            "month",
            F.col("count").alias("n_bills"),
            (F.col("count") / F.col("n_filed")).alias("share"),
            F.sum("count").over(rolling_window).alias("n_last_12"),
        )
        .dropna(subset="keyword")
    )


def select_covering_keywords(bills: DataFrame, max_keywords: int = 15) -> DataFrame:
    """Greedily select up to `max_keywords` keywords to maximise coverage of the stored bills.

    Bills are first grouped by keyword set. Each iteration then runs one aggregation to score
    keywords by the sets that are still uncovered, and collects only the top row to the driver.
    """
    keyword_sets = materialize(
        bills.groupBy(F.sort_array(stored_keywords()).alias("keywords")).count()
    )
    result_rows = []
    selected_keywords = []
    n_covered = 0
    while len(result_rows) < max_keywords:
        is_uncovered = ~F.arrays_overlap(
            "keywords", F.lit(selected_keywords).cast("array<string>")
        )
        best = (
            keyword_sets.select("count", is_uncovered.alias("uncovered"), "keywords")
            .withColumn("keyword", F.explode("keywords"))
            .groupBy("keyword")
            .agg(
                F.sum("count").alias("n_bills"),
                F.sum(F.when(F.col("uncovered"), F.col("count"))).alias("n_added"),
            )
            .orderBy(F.desc("n_added"), "keyword")
            .first()
        )
        if best is None or not best.n_added:
            break
        n_covered += best.n_added
        selected_keywords.append(best.keyword)
        result_rows.append(
            best.asDict() | {"pick_no": len(selected_keywords), "n_covered": n_covered}
        )
    return bills.sparkSession.createDataFrame(
        pa.Table.from_pylist(result_rows, _SELECTION_SCHEMA)
    )


def count_title_phrases(bills: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Count the bigrams that occur in at least `min_share` of titles, as candidate keywords.

    Bigrams are partially aggregated within each task before the shuffle, and the counts are exact.
    """

    def extract_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        bigrams = F.zip_with(
            tokens, next_tokens, lambda a, b: F.concat(a, F.lit(" "), b)
        )
        return F.array_distinct(F.array_compact(bigrams))

    titles = bills.dropna(subset="titulo")
    n_titles = titles.count()
    return (
        titles.select(F.explode(let(words("titulo"), extract_bigrams)).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count("*").alias("approx_bills"))
        .filter(F.col("approx_bills") >= min_share * n_titles)
    )


def escaped_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `escape_titles` on the bills in `data_dir`."""
    return escape_titles(read_table(spark, data_dir, "bills"))


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_keyword_trends` on the bills in `data_dir`."""
    return compute_keyword_trends(read_table(spark, data_dir, "bills"))


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `select_covering_keywords` on the bills in `data_dir`."""
    return select_covering_keywords(read_table(spark, data_dir, "bills"))


def approx_frequent_title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_title_phrases` on the bills in `data_dir`."""
    return count_title_phrases(read_bill_texts(spark, data_dir))
