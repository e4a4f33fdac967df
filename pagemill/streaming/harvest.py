"""Streaming jobs that process the bills on incoming pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import card, labels
from pagemill.functions.binding import compute_once
from pagemill.functions.labels import label, stored_keywords
from pagemill.functions.text import or_empty
from pagemill.jobs.full_harvest import store_unseen
from pagemill.jobs.store_updates import upsert_keywords
from pagemill.operators.cards import CARD_KEY, extract_keyed_cards, scan_pages
from pagemill.operators.fetches import (
    PAGE_KEY_COLUMNS,
    filter_empty_searches,
    filter_keyword_searches,
)
from pagemill.operators.joins import lookup
from pagemill.schemas import PAGE_KEY
from pagemill.sinks.bill_store import BillStore
from pagemill.sinks.change_log import ChangeLog, bill_bucket, run_bucket
from pagemill.sinks.document_table import record_store
from pagemill.sinks.failure_log import append_failure_log
from pagemill.sources.record_files import filed_keys
from pagemill.sources.tables import (
    read_table,
    stream_landed_pages,
    ensure_min_partitions,
)
from pagemill.streaming.base import PageStreamJob
from pagemill.workspace import materialize, run_concurrently, create_scratch_dir


class FullHarvest(PageStreamJob):
    """Stores each new bill from the empty search exactly once, when its first card arrives.

    Keys with a record file in `record_files` are skipped. Each batch deduplicates against the
    store's key index, so neither a restart nor redelivered pages can store a bill twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store_dir: str,
        record_files: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.store = record_store(spark, store_dir)
        # Sort so that a batch can skip the Parquet pages of other years and bill numbers.
        sort_cols = ["anio", "expediente"]
        self.filed = (
            None
            if record_files is None
            else materialize(filed_keys(record_files).orderBy(sort_cols))
        )
        self.failed_pages = self._table(
            "failed_pages", PAGE_KEY, PAGE_KEY_COLUMNS, run_bucket()
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        return filter_empty_searches(pages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scan = scan_pages(ensure_min_partitions(batch))
        failed = scan.failed.select(PAGE_KEY_COLUMNS).distinct()
        logged = self.failed_pages.current(of=failed, before=batch_id)
        unlogged = failed.join(logged, PAGE_KEY_COLUMNS, "left_anti")
        run_concurrently(
            self.spark,
            lambda: store_unseen(scan, self.store, self.filed),
            lambda: self._publish("rejects", scan.keyless, batch_id),
            lambda: self.failed_pages.write(failed, batch_id),
            lambda: append_failure_log(unlogged, self.folder, batch_id),
        )

    def result(self) -> DataFrame:
        return self.store.read()


class KeywordUpsert(PageStreamJob):
    """Adds the keyword of each incoming search hit to its bill, inserting unknown keys.

    The keyword store is initialized from `bills`. A batch writes only bills with a new keyword.
    """

    def __init__(self, spark: SparkSession, folder: str, bills: DataFrame):
        super().__init__(spark, folder)
        self.initial = bills.select("expediente", stored_keywords().alias("initial"))
        self.initial_of = _build_bucketed_reader(self.initial)
        schema = "expediente string, keywords array<string>"
        self.changed = self._table("keywords", schema, ["expediente"], bill_bucket())

    def transform(self, pages: DataFrame) -> DataFrame:
        return filter_keyword_searches(pages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cards = extract_keyed_cards(ensure_min_partitions(batch))
        hits = materialize(
            cards.groupBy("expediente").agg(F.collect_set("keyword").alias("found"))
        )
        previous = self.changed.current(of=hits.select("expediente"), before=batch_id)
        existing_keywords = or_empty(F.coalesce("keywords", "initial"))
        updates = (
            hits.join(previous, "expediente", "left")
            .join(self.initial_of(hits), "expediente", "left")
            .filter(F.size(F.array_except("found", existing_keywords)) > 0)
        )
        merged_keywords = F.array_union(existing_keywords, F.sort_array("found")).alias(
            "keywords"
        )
        self.changed.write(updates.select("expediente", merged_keywords), batch_id)

    def result(self) -> DataFrame:
        keywords = F.sort_array(F.coalesce("keywords", "initial"))
        return self.initial.join(self.changed.current(), "expediente", "full").select(
            "expediente",
            keywords.alias("keywords"),
            (F.size(keywords) - F.size(or_empty("initial"))).alias("n_added"),
            F.isnull("initial").alias("is_new"),
        )


class StoreUpsert(PageStreamJob):
    """Upserts each batch's hits into the bill store, adding keywords and inserting new bills."""

    def __init__(self, spark: SparkSession, folder: str, store: BillStore):
        super().__init__(spark, folder)
        self.store = store

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_keywords(ensure_min_partitions(batch), self.store)

    def result(self) -> DataFrame:
        return self.store.read("bills")


class StateAlerts(PageStreamJob):
    """Emits one alert when a page newer than a stored bill shows that bill in a different state.

    Each batch writes its new alerts under `alerts`. A late-arriving earlier observation emits no
    new alert, but corrects `first_seen_at` in the result.
    """

    _KEY = ["expediente", "estado"]

    def __init__(self, spark: SparkSession, folder: str, bills: DataFrame):
        super().__init__(spark, folder)
        self.stored_of = _build_bucketed_reader(
            bills.select(
                "expediente", "stored_at", label(labels.STATE).alias("stored_estado")
            )
        )
        schema = """
            expediente string, estado string, stored_estado string, first_seen_at timestamp_ntz
        """
        self.deviations = self._table("deviations", schema, self._KEY, bill_bucket())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cards = extract_keyed_cards(ensure_min_partitions(batch))
        observed_state = compute_once(card.label(labels.STATE)).alias("estado")
        states = materialize(
            cards.select("expediente", "fetched_at", observed_state).dropna()
        )
        deviations = (
            lookup(states, self.stored_of(states), "expediente")
            .filter(F.col("fetched_at") > F.col("stored_at"))
            .filter(~F.equal_null("estado", "stored_estado"))
            .groupBy(*self._KEY, "stored_estado")
            .agg(F.min("fetched_at").alias("first_seen_at"))
        )
        previous = self.deviations.current(
            of=states.select(self._KEY), before=batch_id
        ).select(*self._KEY, F.col("first_seen_at").alias("known_since"))
        is_new = F.isnull("known_since")
        joined = deviations.join(previous, self._KEY, "left")
        changes = joined.filter(
            is_new | (F.col("first_seen_at") < F.col("known_since"))
        )
        written = self.deviations.write(changes, batch_id)
        self._publish("alerts", written.filter(is_new).drop("known_since"), batch_id)

    def result(self) -> DataFrame:
        return self.deviations.current()


def full_harvest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `FullHarvest` on the landed pages and return each new record with its source card key."""
    job_dir = create_scratch_dir(spark, "full-harvest-stream")
    job = FullHarvest(
        spark, job_dir, f"{job_dir}/store", read_table(spark, data_dir, "record_files")
    )
    return job.catch_up(stream_landed_pages(spark, data_dir)).select(
        "expediente",
        "anio",
        *CARD_KEY,
        "tipo",
        "titulo",
        F.size("firmantes").alias("n_signers"),
    )


def stream_keyword_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `KeywordUpsert` on the landed pages and return the final keyword store."""
    bills = read_table(spark, data_dir, "bills")
    job = KeywordUpsert(spark, create_scratch_dir(spark, "keyword-upsert"), bills)
    return job.catch_up(stream_landed_pages(spark, data_dir))


def stream_state_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `StateAlerts` on the landed pages and return the final alerts."""
    bills = read_table(spark, data_dir, "bills")
    job = StateAlerts(spark, create_scratch_dir(spark, "state-alerts"), bills)
    return job.catch_up(stream_landed_pages(spark, data_dir))


def _build_bucketed_reader(bills: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Write one row per bill to a bucketed table once, and return a per-batch lookup function."""
    spark = bills.sparkSession
    schema = bills.schema.toDDL()
    table = ChangeLog(
        spark,
        create_scratch_dir(spark, "bills"),
        schema,
        ("expediente",),
        bill_bucket(),
    )
    table.write(bills, batch_id=0)
    return lambda df: table.current(of=df.select("expediente"))
