"""Streams fed out of order, with repeated deliveries, a restart and a batch that runs twice."""

import random
from contextvars import ContextVar
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from pagemill.sinks.change_log import ChangeLog
from pagemill.sources.tables import read_tables, stream_pages
from pagemill.streaming import harvest, monitoring
from tests.support import brute_force
from tests.support.markup import ERROR_PAGE, card, fetch, page, span
from tests.support.parallel import precompute_concurrently
from tests.support.rows import assert_same_rows


@pytest.fixture(scope="module")
def fed(spark, data_dir, tmp_path_factory):
    """Each job after two overlapping deliveries of the shuffled pages, started anew for each."""
    pages = pq.read_table(f"{data_dir}/result_pages.parquet")
    order = random.Random(6).sample(range(len(pages)), len(pages))
    deliveries = [order[: len(order) // 2], order[len(order) // 2 - 40 :]]
    bills, files = read_tables(spark, data_dir, "bills", "record_files")
    root = tmp_path_factory.mktemp("streams")
    inputs = {
        harvest.FullHarvest: [str(root / "store"), files],
        monitoring.SearchProgress: [],
        harvest.KeywordUpsert: [bills],
        harvest.StateAlerts: [bills],
        monitoring.FailureLog: [],
        monitoring.FailureWindows: [],
        monitoring.FetchSessions: [],
        monitoring.RetryMatch: [],
    }

    def feed(job):
        inbox = root / job.__name__ / "inbox"
        folder = root / job.__name__ / "job"
        inbox.mkdir(parents=True)
        for number, rows in enumerate(deliveries):
            pq.write_table(pages.take(rows), inbox / f"{number}.parquet")
            job(spark, str(folder), *inputs[job]).catch_up(
                stream_pages(spark, str(inbox))
            )
        # Without its commit mark, the last batch looks interrupted and Spark runs it again.
        for mark in ("1", ".1.crc"):
            (folder / "checkpoint" / "commits" / mark).unlink()
        restarted = job(spark, str(folder), *inputs[job])
        restarted.catch_up(stream_pages(spark, str(inbox)))
        return restarted

    return precompute_concurrently(feed, inputs)


def read_log_lines(spark, job):
    lines = spark.read.text(f"{job.folder}/failure_log").collect()
    return sorted(row.value.replace("␊", "\n") for row in lines)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (monitoring.FailureWindows, brute_force.stream_failure_windows),
        (monitoring.SearchProgress, brute_force.stream_search_progress),
        (monitoring.FetchSessions, brute_force.stream_fetch_sessions),
        (monitoring.RetryMatch, brute_force.stream_retry_match),
    ],
)
def test_monitors_do_not_depend_on_arrival(fed, model, job, expected):
    assert_same_rows(fed(job).result(), expected(model))


def test_the_failure_log_has_each_page_once(spark, fed, model):
    job = fed(monitoring.FailureLog)
    expected = list(brute_force.stream_failure_log(model))
    assert_same_rows(job.result(), expected)
    assert read_log_lines(spark, job) == sorted(row[-1] for row in expected)


def test_keyword_upsert_does_not_depend_on_arrival(fed, model):
    job = fed(harvest.KeywordUpsert)
    assert_same_rows(job.result(), brute_force.stream_keyword_upsert(model))


def test_no_alert_is_raised_twice(spark, fed, model):
    job = fed(harvest.StateAlerts)
    expected = list(brute_force.stream_state_alerts(model))
    assert_same_rows(job.result(), expected)
    raised = spark.read.parquet(f"{job.folder}/alerts")
    assert_same_rows(
        raised.select("expediente", "estado"), [row[:2] for row in expected]
    )


def test_the_full_harvest_stores_each_bill_once(spark, fed, model):
    job = fed(harvest.FullHarvest)
    records = job.result().collect()
    sightings = brute_force.get_occurrences_without_files(model)
    assert sorted(record.expediente for record in records) == sorted(sightings)
    for record in records:
        cards = {
            (card.fetch.fetch_id, card.position): card
            for card in sightings[record.expediente]
        }
        source = cards[record.fetch_id, record.card_pos]
        assert (record.titulo, record.tramites) == (
            source.titulo,
            source.tables.get("Tramites", []),
        )

    failed = {
        fetch.page for fetch in model.fetches if fetch.failed and not fetch.keyword
    }
    assert read_log_lines(spark, job) == sorted(
        f": {page_no}" for _, _, page_no in failed
    )
    keyless = [
        (c.fetch.fetch_id, c.position) for c in model.cards if not (c.key or c.keyword)
    ]
    rejects = spark.read.parquet(f"{job.folder}/rejects")
    assert_same_rows(rejects.select("fetch_id", "card_pos").distinct(), keyless)


def test_a_bucket_needs_only_the_parts_since_it_was_written_whole(spark, tmp_path):
    log = ChangeLog(
        spark, str(tmp_path), "key bigint, value int", ("key",), F.expr("key div 3"), 3
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 5]:
        changed = spark.range(batch_id, 5).selectExpr(
            "id AS key", f"{batch_id} AS value"
        )
        assert_same_rows(log.write(changed, batch_id), changed)
    # What a batch leaves when it stops while it writes a bucket whole.
    (tmp_path / "bucket=1" / "part=6-whole").mkdir()
    assert_same_rows(log.current(), [(n, n) for n in range(5)])
    folders = {"/".join(file.split("/")[-3:-1]) for file in log.current().inputFiles()}
    assert folders == {"bucket=0/part=2-whole", "bucket=1/part=4-whole"}
    assert_same_rows(log.current(before=2), [(n, min(n, 1)) for n in range(5)])


def test_the_rows_read_per_batch_do_not_grow_with_the_history(
    make_table, tmp_path, monkeypatch
):
    opened = ContextVar("opened", default=[])
    read_parquet = DataFrameReader.parquet

    def noting_files(reader, *paths):
        table = read_parquet(reader, *paths)
        opened.get().extend(table.inputFiles())
        return table

    def landed(number, attempt=0):
        """A made-up run on a day of its own: a bill found by two searches, and a failed page."""
        listing = page(
            card(f"{number * 100}-D-2024", labels=span("Estado", f"nuevo {attempt}"))
        )
        pages = [
            (listing, f"agua {attempt}", 1),
            (listing, " ", 1),
            (ERROR_PAGE, " ", 2 + attempt),
        ]
        first_id = 10 * number + 5 * attempt
        seconds = 86_400 * number
        return [
            fetch(n, *own, number, seconds) for n, own in enumerate(pages, first_id)
        ]

    def rows_read(case):
        job, n_runs = case
        stored = [
            (f"{n * 100}-D-2024", datetime(2023, 1, 1), *[None] * 6)
            for n in range(n_runs)
        ]
        bills = make_table("bills", stored)
        inputs = [bills] if job in (harvest.KeywordUpsert, harvest.StateAlerts) else []
        stream = job(bills.sparkSession, f"{tmp_path}/{job.__name__}{n_runs}", *inputs)
        history = [row for number in range(n_runs) for row in landed(number)]
        for batch_id, rows in enumerate([history, landed(0, attempt=1)]):
            opened.set([])
            stream.apply(stream.transform(make_table("result_pages", rows)), batch_id)
        return sum(pq.read_metadata(file).num_rows for file in opened.get())

    monkeypatch.setattr(DataFrameReader, "parquet", noting_files)
    jobs = [monitoring.FailureLog, monitoring.SearchProgress, monitoring.FetchSessions]
    jobs += [monitoring.FailureWindows, harvest.KeywordUpsert, harvest.StateAlerts]
    read = precompute_concurrently(rows_read, list(product(jobs, (60, 180))))
    assert [read((job, 180)) for job in jobs] == [read((job, 60)) for job in jobs]
    assert all(read((job, 60)) > 30 for job in jobs)
