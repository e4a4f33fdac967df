"""Harvest coverage reports: yield per run, keyword overlap and gaps in bill numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import key_number, key_origin, key_year
from pagemill.operators.cards import extract_keyed_cards
from pagemill.operators.fetches import FETCH_ORDER, filter_keyword_searches
from pagemill.operators.overlap import find_overlapping_pairs
from pagemill.operators.reshape import union_all
from pagemill.operators.sequences import GroupOrder
from pagemill.sources.record_files import filed_keys
from pagemill.sources.tables import read_pages, read_tables
from pagemill.workspace import materialize


def compare_keywords(pages: DataFrame) -> DataFrame:
    """Compute the pairwise overlap of keyword results to identify redundant searches."""
    cards = extract_keyed_cards(filter_keyword_searches(pages))
    pairs = find_overlapping_pairs(cards, member="keyword", group="expediente")
    return pairs.select(
        F.col("member_a").alias("keyword_a"),
        F.col("member_b").alias("keyword_b"),
        "n_a",
        "n_b",
        F.col("n_shared").alias("n_both"),
        "jaccard",
    )


def summarise_run_coverage(
    runs: DataFrame, pages: DataFrame, bills: DataFrame
) -> DataFrame:
    """Count fetches, distinct bills, new bills and cumulative known bills for each logged run."""
    run_bills = materialize(
        extract_keyed_cards(pages)
        .groupBy("run_id", "expediente")
        .agg(F.min(F.struct(*FETCH_ORDER)).alias("first"))
        .join(runs, "run_id", "left_semi")
    )
    new_bills = (
        run_bills.groupBy("expediente")
        .agg(F.min_by("run_id", "first").alias("run_id"))
        .join(bills, "expediente", "left_anti")
    )
    count_sources = {
        "n_fetches": pages.select("run_id", "fetch_id").distinct(),
        "n_keys": run_bills,
        "n_new": new_bills,
    }
    indicators = [
        df.select("run_id", F.lit(1).alias(name)) for name, df in count_sources.items()
    ]
    per_run = (
        union_all([runs, *indicators])
        .groupBy("run_id")
        .agg(
            F.max("started_at").alias("started_at"),
            *(F.count(c).alias(c) for c in count_sources)
        )
        .filter(F.isnotnull("started_at"))
    )
    run_order = GroupOrder([], ["started_at", "run_id"])
    totals = run_order.running_total(per_run, F.col("n_new"), "n_found")
    return totals.select(
        "run_id", *count_sources, (F.col("n_found") + bills.count()).alias("n_known")
    )


def find_number_gaps(pages: DataFrame, files: DataFrame, bills: DataFrame) -> DataFrame:
    """Find bill number ranges, per origin and year, absent from the store, files and cards."""
    sources = [bills, filed_keys(files), extract_keyed_cards(pages)]
    keys = union_all(source.select("expediente") for source in sources)
    numbers = keys.select(
        key_origin().alias("exp_origin"),
        key_year().alias("exp_year"),
        key_number().alias("number"),
    )
    known_numbers = numbers.dropna(subset=["exp_year", "number"]).distinct()
    number_order = GroupOrder(["exp_origin", "exp_year"], ["number"])
    first_missing = F.zeroifnull("below") + 1
    return (
        number_order.previous(known_numbers, F.col("number"), "below")
        .filter(first_missing < F.col("number"))
        .select(
            "exp_origin",
            "exp_year",
            first_missing.alias("first_missing"),
            (F.col("number") - 1).alias("last_missing"),
            (F.col("number") - first_missing).alias("n_missing"),
        )
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compare_keywords` on the pages in `data_dir`."""
    return compare_keywords(read_pages(spark, data_dir))


def run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `summarise_run_coverage` on the runs, pages and bills in `data_dir`."""
    runs, bills = read_tables(spark, data_dir, "harvest_runs", "bills")
    return summarise_run_coverage(runs, read_pages(spark, data_dir), bills)


def key_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_number_gaps` on the pages, record files and bills in `data_dir`."""
    files, bills = read_tables(spark, data_dir, "record_files", "bills")
    return find_number_gaps(read_pages(spark, data_dir), files, bills)
