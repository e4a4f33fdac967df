"""Approximate distinct bill counts per keyword, computed from incremental harvest summaries."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.times import month_start
from pagemill.operators.cards import deduplicate_cards, extract_keyed_cards
from pagemill.sinks.reports import publish_report
from pagemill.sinks.results import iter_current_tables
from pagemill.sources.tables import read_pages
from pagemill.workspace import create_scratch_dir

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB, with about 0.8% relative error.
_SKETCH_BITS = 14
_HARVEST_PREFIX = "harvest-"
_SUMMARY_SCHEMA = "keyword string, month date, n_cards bigint, sketch binary"


def write_summaries(pages: DataFrame, summaries_dir: str, harvest_name: str) -> None:
    """Write card summaries per keyword and month, overwriting any with the same harvest name."""
    month = month_start("fetched_at").alias("month")
    cards = deduplicate_cards(
        extract_keyed_cards(pages), "keyword", month, "expediente"
    )
    summaries = cards.groupBy("keyword", "month").agg(
        F.count("*").alias("n_cards"),
        F.hll_sketch_agg("expediente", _SKETCH_BITS).alias("sketch"),
    )
    publish_report(
        summaries, summaries_dir, f"{_HARVEST_PREFIX}{quote(harvest_name, safe='')}"
    )


def read_reach(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """Return card counts and approximate distinct bill counts per keyword and month.

    Rows with a null month hold each keyword's all-time totals.
    """
    tables = iter_current_tables(spark, summaries_dir)
    paths = [path for name, path in tables if name.startswith(_HARVEST_PREFIX)]
    summaries = spark.read.schema(_SUMMARY_SCHEMA).parquet(*paths)
    return summaries.groupingSets(
        [["keyword", "month"], ["keyword"]], "keyword", "month"
    ).agg(
        F.sum("n_cards").alias("n_cards"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_bills"),
    )


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the landed pages and estimate keyword reach from the written summaries only."""
    summaries_dir = create_scratch_dir(spark, "keyword-reach")
    write_summaries(read_pages(spark, data_dir), summaries_dir, "all")
    return read_reach(spark, summaries_dir)
