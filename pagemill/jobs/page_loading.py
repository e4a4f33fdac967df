"""Load landed pages into tables and quarantine invalid pages and cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import card, page
from pagemill.functions.binding import compute_once
from pagemill.functions.page import GOOD
from pagemill.functions.text import is_blank
from pagemill.operators.cards import CARD_KEY, extract_cards
from pagemill.operators.fetches import (
    FETCH_ORDER,
    PAGE_KEY_COLUMNS,
    classify_fetches,
    has_state,
    get_landed_outcomes,
    strip_keyword,
    deduplicate_fetches,
)
from pagemill.operators.joins import broadcast_if_few
from pagemill.operators.ranking import last_per_group
from pagemill.schemas import TABLE_SCHEMAS
from pagemill.sinks.append_table import AppendTable
from pagemill.sinks.reports import REJECTS, publish_report, write_rejects, write_report
from pagemill.sinks.results import publishing
from pagemill.sources.landing import read_landing_folder
from pagemill.sources.tables import read_pages, read_table
from pagemill.workspace import (
    materialize,
    measure,
    run_concurrently,
    create_scratch_dir,
)


def page_table(spark: SparkSession, table_dir: str) -> AppendTable:
    """Return the table of good fetches that were the latest for their page at load time."""
    return AppendTable(
        spark, f"{table_dir}/pages", TABLE_SCHEMAS["result_pages"], "fetch_id"
    )


def quarantine_table(spark: SparkSession, table_dir: str) -> AppendTable:
    """Return the table of failed and broken fetches, with their `state`."""
    schema = f"{TABLE_SCHEMAS['result_pages']}, state string"
    return AppendTable(spark, f"{table_dir}/quarantine", schema, "fetch_id")


def get_latest_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the latest good fetch of each page across all loads."""
    return last_per_group(
        page_table(spark, table_dir).read(), PAGE_KEY_COLUMNS, FETCH_ORDER
    )


def ingest_pages(pages: DataFrame, runs: DataFrame, table_dir: str) -> DataFrame:
    """Load the page and quarantine tables and return one audit row per fetch.

    The load is idempotent: only new fetches are written.
    """
    spark = pages.sparkSession
    target = page_table(spark, table_dir)
    quarantine = quarantine_table(spark, table_dir)
    landed = get_landed_outcomes(pages)
    fetches = materialize(
        landed.groupBy(landed.columns).agg(F.count("*").alias("n_copies"))
    )

    columns = [*PAGE_KEY_COLUMNS, *FETCH_ORDER]
    valid = (
        fetches.filter(has_state(GOOD))
        .select(columns)
        .unionByName(target.read().select(columns))
    )
    latest = last_per_group(valid, PAGE_KEY_COLUMNS, FETCH_ORDER).select(
        "fetch_id", F.lit(True).alias("is_current")
    )
    current = materialize(latest)

    def load(table: AppendTable, candidates: DataFrame) -> None:
        new_fetches, metrics = measure(table.lacking(candidates), n=F.count("*"))
        table.write(
            deduplicated.join(broadcast_if_few(new_fetches, metrics["n"]), "fetch_id")
        )

    deduplicated = strip_keyword(deduplicate_fetches(pages))
    invalid = fetches.filter(~has_state(GOOD)).select("fetch_id", "state")
    run_concurrently(
        spark, lambda: load(target, current), lambda: load(quarantine, invalid)
    )
    audit_columns = [
        "n_copies",
        "state",
        "stated_total",
        "url_page",
        "known_run",
        "is_current",
    ]
    return (
        fetches.withColumn("url_page", page.page_of_url(F.col("url")))
        .join(runs.select("run_id", F.lit(True).alias("known_run")), "run_id", "left")
        .join(current, "fetch_id", "left")
        .fillna(False)
        .select("fetch_id", *PAGE_KEY_COLUMNS, *audit_columns)
    )


def load_landing_folder(
    spark: SparkSession, landing_dir: str, results_dir: str
) -> DataFrame:
    """Load a directory of saved HTML pages into a table with each page's state and card count.

    Files whose path does not identify a page are written to the rejects.
    """
    files = read_landing_folder(spark, landing_dir)
    has_ids = F.isnotnull("fetch_id") & F.isnotnull("run_id") & F.isnotnull("page_no")
    n_cards = F.when(has_state(GOOD), F.size("cards")).otherwise(0)
    fetches = classify_fetches(files.filter(has_ids), cards=page.cards)
    pages = fetches.withColumn("n_cards", n_cards).drop("cards")
    with publishing(spark, results_dir) as run_dir:
        table, _ = run_concurrently(
            spark,
            lambda: write_report(pages, run_dir, "pages"),
            lambda: write_rejects(
                files.filter(~has_ids).select("path", "n_bytes"), run_dir
            ),
        )
    return table


def quarantine_cards(pages: DataFrame, results_dir: str) -> DataFrame:
    """Quarantine cards missing a key, type or title, along with their `defects` and raw HTML."""
    key_defect = (
        F.when(F.isnotnull("expediente"), None)
        .when(F.isnull(card.metadata()), "no_metadata")
        .when(F.isnull(card.key_text()), "no_key_span")
        .otherwise("bad_key")
    )
    defects = F.array(
        key_defect,
        F.when(is_blank(card.bill_type()), "no_type"),
        F.when(is_blank(card.title()), "no_title"),
    )
    validated = extract_cards(pages).withColumn(
        "defects", compute_once(F.array_compact(defects))
    )
    invalid_cards = validated.filter(F.size("defects") > 0).select(
        *CARD_KEY,
        *PAGE_KEY_COLUMNS,
        "defects",
        card.key_text().alias("key_text"),
        "expediente",
        "card_html",
    )
    return publish_report(invalid_cards.distinct(), results_dir, REJECTS)


def page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed pages into a new page table and return one audit row per fetch."""
    runs = read_table(spark, data_dir, "harvest_runs")
    return ingest_pages(
        read_pages(spark, data_dir), runs, create_scratch_dir(spark, "page-ingest")
    )


def card_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid cards and return one row per card and defect."""
    cards = quarantine_cards(
        read_pages(spark, data_dir), create_scratch_dir(spark, "card-rejects")
    )
    return cards.select(
        *CARD_KEY, F.explode("defects").alias("defect"), "key_text", "expediente"
    )
