"""Load the full and keyword harvests into one bill store and run the saved searches against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.labels import stored_keywords
from pagemill.functions.text import or_empty
from pagemill.jobs.full_harvest import harvest_all_into_store
from pagemill.jobs.keyword_harvest import merge_hits
from pagemill.operators.cards import scan_pages
from pagemill.operators.fetches import filter_planned_pages
from pagemill.operators.reshape import union_all
from pagemill.operators.search import search_bills
from pagemill.sinks.bill_store import BillStore
from pagemill.sinks.harvest_results import publish_harvest
from pagemill.sources.tables import read_pages, read_tables
from pagemill.workspace import create_scratch_dir

_COUNT_COLUMNS = ("n_signers", "n_referrals", "n_steps")


def search_store(params: DataFrame, store: BillStore) -> DataFrame:
    """Return the currently stored bills that match each saved parameter sheet."""
    return search_bills(params, store.read("bills"), *store.read_children())


def harvest_and_search(
    params: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    store: BillStore,
    results_dir: str,
) -> DataFrame:
    """Run the full harvest, then the keyword harvest, each with its own results subdirectory.

    Returns every bill in the final store with its keywords, child row counts and matching
    `sheets`. `source` is `stored` for existing bills, otherwise the harvest that inserted the bill.
    """
    full_inserts = harvest_all_into_store(pages, store, f"{results_dir}/full")
    scan = scan_pages(filter_planned_pages(params, runs, pages))
    keyword_inserts = publish_harvest(
        scan, f"{results_dir}/keywords", lambda _: merge_hits(scan, store)
    )
    # Union narrow rows and aggregate once to avoid six separate joins to the bills table.
    facts = [
        full_inserts.select("expediente", F.lit("full").alias("source")),
        keyword_inserts.select("expediente", F.lit("keyword").alias("source")),
        search_store(params, store).select("expediente", "sheet_id"),
        *(
            rows.select("expediente", F.col("ord").alias(name)).distinct()
            for name, rows in zip(_COUNT_COLUMNS, store.read_children(), strict=True)
        ),
    ]
    per_bill = (
        union_all(facts)
        .groupBy("expediente")
        .agg(
            F.max("source").alias("source"),
            F.sort_array(F.collect_list("sheet_id")).alias("sheets"),
            *(F.count(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    return (
        store.read("bills")
        .join(per_bill, "expediente", "left")
        .select(
            "expediente",
            F.coalesce("source", F.lit("stored")).alias("source"),
            "titulo",
            stored_keywords().alias("keywords"),
            *(F.zeroifnull(name).cast("int").alias(name) for name in _COUNT_COLUMNS),
            or_empty("sheets").alias("sheets"),
        )
    )


def shared_store_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `harvest_and_search` on a copy of the store in `data_dir`."""
    params, runs = read_tables(spark, data_dir, "search_params", "harvest_runs")
    store = BillStore.trial_copy(spark, data_dir)
    results_dir = create_scratch_dir(spark, "results")
    return harvest_and_search(
        params, runs, read_pages(spark, data_dir), store, results_dir
    )
