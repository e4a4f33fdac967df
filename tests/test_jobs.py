"""Test the on-disk outputs and idempotency of the batch jobs. All bills are synthetic."""

import csv
import json
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagemill.functions import html_tables
from pagemill.jobs import store_updates
from pagemill.jobs.archives import add_to_archives, current_archives, pack_files
from pagemill.jobs.fetch_followup import log_failures
from pagemill.jobs.keyword_harvest import harvest_keywords, harvest_keywords_into_store
from pagemill.jobs.keyword_reach import read_reach, write_summaries
from pagemill.jobs.page_loading import (
    get_latest_pages,
    ingest_pages,
    load_landing_folder,
    quarantine_table,
)
from pagemill.jobs.record_files import (
    backfill_store_from_files,
    write_new_bill_files,
    import_cells,
)
from pagemill.operators.records import summarise_records
from pagemill.operators.reshape import content_cells
from pagemill.schemas import CHILD_TABLE_NAMES
from pagemill.sinks.bill_store import INSERT, REMOVE, BillStore, TableChange
from pagemill.sinks.document_table import record_store
from pagemill.sinks.failure_log import read_log_by_run
from pagemill.sources.landing import landing_path
from tests.support.markup import ERROR_PAGE, START_TIME, card, fetch, page, span, table
from tests.support.rows import assert_same_rows

EARLIER_TIME = datetime(2023, 1, 1)
SIGNERS_HTML = table(
    "dp-firmantes", "<tr><th>Firmante<th>Cargo<tr><td>GIL<td>autor<tr><td>LUNA"
)
STEPS_HTML = table("dp-tramites", "<tr><th>Movimiento<tr><td>Giro<tr><td>Dictamen")
CARDS_PAGE = page(
    card("2-D-2024", "NUEVO", span("Estado", "abierto"), SIGNERS_HTML + STEPS_HTML),
    card("1-D-2020", "CAMBIADO", span("Estado", "cerrado"), STEPS_HTML),
    card("sin número"),
)


def read_lines(folder, suffix):
    parts = sorted(folder.rglob(f"part*{suffix}"))
    return "".join(path.read_text(encoding="utf-8") for path in parts).splitlines(
        keepends=True
    )


def snapshot_part_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("part*")}


@pytest.fixture
def pages(make_table):
    def make_pages(keyword="agua"):
        rows = [fetch(1, CARDS_PAGE, keyword), fetch(2, ERROR_PAGE, keyword, page_no=2)]
        return make_table("result_pages", rows * 2)

    return make_pages


@pytest.fixture
def plan(make_table):
    params = make_table(
        "search_params", [(1, 1, "strPalabras", "agua, luz", None, None)]
    )
    return params, make_table("harvest_runs", [(1, 1, START_TIME)])


@pytest.fixture
def store(spark, make_table, tmp_path):
    bill_store = BillStore(spark, str(tmp_path / "store"))
    bill = (
        "1-D-2020",
        EARLIER_TIME,
        "MENSAJE",
        "LUZ",
        [("Estado", "abierto")],
        None,
        None,
        [" x", None],
    )
    step = ("1-D-2020", 3, None, "Giro", None, None)
    bill_store.commit(
        TableChange("bills", INSERT, make_table("bills", [bill])),
        TableChange("bill_steps", INSERT, make_table("bill_steps", [step])),
    )
    return bill_store


def collect_store_tables(store):
    return [
        sorted(store.read(name).collect(), key=repr)
        for name in ("bills", *CHILD_TABLE_NAMES)
    ]


def test_keyword_harvest_writes_all_outputs(spark, plan, pages, tmp_path, published):
    for _ in range(2):
        harvest_keywords(*plan, pages(), str(tmp_path / "store"), str(tmp_path))
    header, *rows = csv.reader(read_lines(published("export"), ".csv"))
    assert header[:3] == ["Exp", "Ord", "Palabra Clave"] and "Firmantes.Cargo" in header
    assert [row[:3] for row in rows] == [
        ["2-D-2024", "0", "agua"],
        ["2-D-2024", "1", ""],
        ["1-D-2020", "0", "agua"],
        ["1-D-2020", "1", ""],
    ]
    (document,) = map(json.loads, read_lines(tmp_path / "store" / "anio=2024", ".json"))
    assert document["firmantes"][0] == {"Firmante": "GIL", "Cargo": "autor"}
    assert read_lines(published("failure_log"), ".txt") == ["agua: 2\n"]
    (reject,) = spark.read.parquet(str(published("rejects"))).collect()
    assert "sin número" in reject.card_html


def test_harvest_into_store_is_additive_and_idempotent(plan, pages, store, tmp_path):
    harvest_keywords_into_store(*plan, pages(), store, str(tmp_path))
    (old, new), signers, _, steps = snapshot = collect_store_tables(store)
    assert (old.titulo, old.keywords) == ("LUZ", [" x", None, "agua"])
    assert (new.titulo, new.keywords, new.stored_at) == ("NUEVO", ["agua"], START_TIME)
    assert [row.firmante for row in signers] == ["GIL", "LUNA"]
    assert [row[:2] for row in steps] == [
        ("1-D-2020", 3),
        ("2-D-2024", 0),
        ("2-D-2024", 1),
    ]
    harvest_keywords_into_store(*plan, pages(), store, str(tmp_path))
    assert collect_store_tables(store) == snapshot


@pytest.mark.parametrize(
    "job", ["upsert_keywords", "refresh_bills", "merge_new_steps", "retag_bills"]
)
def test_store_update_is_idempotent(plan, pages, store, job):
    source_df = plan[0] if job == "retag_bills" else pages()
    before = collect_store_tables(store)
    getattr(store_updates, job)(source_df, store)
    after = collect_store_tables(store)
    getattr(store_updates, job)(source_df, store)
    assert before != after == collect_store_tables(store)


def test_failed_commit_leaves_store_unchanged(store):
    before = collect_store_tables(store)
    failing_df = store.read("bill_steps").withColumn(
        "camara", F.raise_error("stop").cast("string")
    )
    with pytest.raises(PySparkException):
        removal = TableChange("bills", REMOVE, store.read("bills"))
        store.commit(removal, TableChange("bill_steps", INSERT, failing_df))
    assert collect_store_tables(store) == before
    store.commit(TableChange("bill_steps", REMOVE, store.read("bill_steps")))
    assert collect_store_tables(store) == [before[0], [], [], []]


@pytest.mark.parametrize("job", ["upsert_keywords", "refresh_bills", "harvest"])
def test_bill_insert_preserves_orphan_child_rows(
    make_table, plan, pages, store, tmp_path, job
):
    # The new bill's card lists two signers and has no referrals table.
    conflicting_signer, extra_signer = (
        ("2-D-2024", n, "VIEJO", None, None) for n in (1, 5)
    )
    orphan_referral = ("2-D-2024", 0, "HACIENDA")
    store.commit(
        TableChange(
            "bill_signers",
            INSERT,
            make_table("bill_signers", [conflicting_signer, extra_signer]),
        ),
        TableChange(
            "bill_referrals", INSERT, make_table("bill_referrals", [orphan_referral])
        ),
    )
    for _ in range(2):
        if job == "harvest":
            harvest_keywords_into_store(*plan, pages(), store, str(tmp_path))
        else:
            getattr(store_updates, job)(pages(), store)
    assert_same_rows(
        store.read("bill_signers").select("firmante"), zip(["GIL", "LUNA", "VIEJO"])
    )
    assert_same_rows(store.read("bill_referrals"), [orphan_referral])
    assert_same_rows(store.set_aside("bill_signers"), [conflicting_signer])


def test_updates_write_deltas_until_compaction(
    spark, make_table, data_dir, model, tmp_path
):
    store = BillStore(spark, str(tmp_path), data_dir, max_updates=2)
    key = min(key for key in model.bills if key.endswith("-D-2020"))
    for keyword in ("uno", "dos"):
        pages_df = make_table("result_pages", [fetch(1, page(card(key)), keyword)])
        store_updates.upsert_keywords(pages_df, store)
    assert (
        sum(
            pq.read_metadata(part).num_rows
            for part in snapshot_part_files(tmp_path / "v00000002")
        )
        == 1
    )

    compacted_df = store.read("bills")
    assert all("v00000003" in file for file in compacted_df.inputFiles())
    assert compacted_df.count() == len(model.bills)
    assert compacted_df.filter(F.col("expediente") == key).first().keywords[-2:] == [
        "uno",
        "dos",
    ]


def test_later_harvest_adds_keywords_and_rebuilds_corrupt_documents(
    spark, make_table, plan, pages, tmp_path
):
    store = record_store(spark, str(tmp_path / "store"))
    backfill_store_from_files(
        make_table("record_files", [("1-D-2020.json", EARLIER_TIME, "{")]), store
    )
    harvest_keywords(*plan, pages("agua"), store.path, str(tmp_path))
    # Delete the latest completion marker to simulate an interrupted write; the store must recover.
    max((tmp_path / "store/_index/notes").glob("*.done")).unlink()
    for part in snapshot_part_files(tmp_path / "store/_index"):
        part.unlink()
    for _ in range(2):
        harvest_keywords(*plan, pages("luz"), store.path, str(tmp_path))
    assert_same_rows(
        store.read().select("expediente", "titulo", "keywords", "revision"),
        [
            ("1-D-2020", "CAMBIADO", ["agua", "luz"], 2),
            ("2-D-2024", "NUEVO", ["agua", "luz"], 1),
        ],
    )


def test_child_row_ord_is_preserved_from_file_to_store(
    spark, make_table, store, tmp_path
):
    signers = {1: "GIL", 3: "LUNA", 2_000_000_000: "PAZ"}
    column = {str(("5-D-2020", ordinal)): name for ordinal, name in signers.items()}
    file = (
        "5-D-2020.json",
        EARLIER_TIME,
        json.dumps({"('Firmantes', 'Firmante')": column}),
    )
    document_store = record_store(spark, str(tmp_path / "records"))
    backfill_store_from_files(make_table("record_files", [file]), document_store)
    cells_df = (
        document_store.read().select(F.inline(content_cells())).select("ord", "cell")
    )
    assert_same_rows(cells_df, signers.items())
    assert summarise_records(document_store.read()).first().n_signers == 3
    store_updates.import_records(document_store.read(), store)
    assert_same_rows(
        store.read("bill_signers").select("ord", "firmante"), signers.items()
    )


def test_record_files_use_tuple_keys_for_child_columns(make_table, pages, tmp_path):
    (tmp_path / "1-D-2020.json").write_text("kept")
    status_df = write_new_bill_files(
        pages(), make_table("record_files", []), str(tmp_path)
    )
    assert_same_rows(
        status_df, [("1-D-2020.json", "conflict"), ("2-D-2024.json", "written")]
    )
    assert (tmp_path / "1-D-2020.json").read_text() == "kept"
    document = json.loads((tmp_path / "2-D-2024.json").read_bytes())
    roles = {"('2-D-2024', 0)": "autor", "('2-D-2024', 1)": None}
    assert document["('Firmantes', 'Cargo')"] == roles
    assert "Título" in document and not any("." in name for name in document)


def test_archive_update_writes_only_years_with_new_bills(
    spark, make_table, pages, tmp_path, published
):
    files_df = make_table(
        "record_files",
        [("/a/1-D-2020.json", EARLIER_TIME, "{"), ("/a/x.txt", EARLIER_TIME, "")],
    )
    for _ in range(2):
        pack_files(files_df, str(tmp_path))
    assert spark.read.parquet(str(published("rejects"))).first().file_path == "/a/x.txt"
    partition_snapshot = snapshot_part_files(published("archives") / "anio=2020")
    first_run, rerun = (
        add_to_archives(pages(" "), str(tmp_path)).collect() for _ in range(2)
    )
    assert_same_rows(first_run, [(2020, 1, 0, 1, False), (2024, 0, 1, 1, True)])
    assert_same_rows(rerun, [(2020, 1, 0, 1, False), (2024, 1, 0, 1, False)])
    assert (
        snapshot_part_files(published("archives") / "anio=2020") == partition_snapshot
    )

    members = current_archives(spark, str(tmp_path)).read().collect()
    unpacked_df = make_table(
        "record_files", [(row.file_name, EARLIER_TIME, row.body) for row in members]
    )
    cells = (
        import_cells(unpacked_df, str(tmp_path))
        .select("ord", "column_name", "cell")
        .collect()
    )
    assert {(0, "Título", "NUEVO"), (1, "Firmantes.Firmante", "LUNA")} <= set(cells)
    rejects_df = spark.read.parquet(str(published("rejects"))).select(
        "file_path", "problem"
    )
    assert_same_rows(rejects_df, [("1-D-2020.json", "unreadable_body")])


def test_harvest_creates_missing_archives(pages, tmp_path):
    expected = [(year, 0, 1, 1, True) for year in (2020, 2024)]
    assert_same_rows(add_to_archives(pages(" "), str(tmp_path)), expected)


def test_page_ingestion_is_incremental(spark, make_table, plan, pages, tmp_path):
    ingest_pages(pages(), plan[1], str(tmp_path))
    retry_df = make_table(
        "result_pages", [fetch(3, page(), seconds=5), fetch(4, page(), page_no=2)]
    )
    for _ in range(2):
        ingest_pages(pages().union(retry_df), plan[1], str(tmp_path))
    assert_same_rows(
        get_latest_pages(spark, str(tmp_path)).select("fetch_id"), [(3,), (4,)]
    )
    assert spark.read.parquet(str(tmp_path / "pages")).count() == 3
    quarantined_df = (
        quarantine_table(spark, str(tmp_path))
        .read()
        .select("fetch_id", "state", "html")
    )
    assert_same_rows(quarantined_df, [(2, "failed", ERROR_PAGE)])


def test_failure_log_is_overwritten(make_table, pages, tmp_path, published):
    log_failures(pages(), str(tmp_path))
    log_failures(
        make_table("result_pages", [fetch(9, ERROR_PAGE, run_id=7)]), str(tmp_path)
    )
    assert read_lines(published("failure_log"), ".txt") == [
        "# run 7\n",
        "agua: 1\n",
        "\n",
    ]


def test_log_without_failures_reads_as_empty(spark, make_table, tmp_path):
    log_failures(make_table("result_pages", [fetch(1, CARDS_PAGE)]), str(tmp_path))
    assert read_log_by_run(spark, str(tmp_path)).collect() == []


def test_pages_round_trip_through_landing_folder(
    spark, make_table, tmp_path, published
):
    keywords = ["", "a b/%2F*", "Agua", "agua", "ñ" * 50, "x" * 333]
    fetches = [
        fetch(n, CARDS_PAGE + "\r\n", keyword, page_no=n + 1)
        for n, keyword in enumerate(keywords)
    ]
    landing_files = (
        make_table("result_pages", fetches).select(landing_path(), "html").collect()
    )
    for path, html in [*landing_files, ("stray.html", "x")]:
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(html.encode())
    loaded_df = load_landing_folder(spark, str(tmp_path / "in"), str(tmp_path))
    columns = ["fetch_id", "run_id", "keyword", "page_no", "html", "n_cards"]
    assert_same_rows(
        loaded_df.select(columns), [(*row[:4], row[-1], 3) for row in fetches]
    )
    assert spark.read.parquet(str(published("rejects"))).count() == 1


def test_later_harvests_extend_keyword_summaries(spark, make_table, pages, tmp_path):
    later_df = make_table(
        "result_pages", [fetch(3, page(card("2-D-2024"), card("3/2024")))]
    )
    for name, pages_df in [
        ("march", pages()),
        ("later", later_df),
        ("later", later_df),
    ]:
        write_summaries(pages_df, str(tmp_path), name)
    expected = [
        ("agua", month, 4, 3) for month in (START_TIME.date().replace(day=1), None)
    ]
    assert_same_rows(read_reach(spark, str(tmp_path)), expected)


def test_bill_file_write_task_uses_one_python_worker(
    make_table, tmp_path, written_plans
):
    pages_df = make_table("result_pages", [fetch(1, page(card("1/2020")))])
    status_df = write_new_bill_files(
        pages_df, make_table("record_files", []), str(tmp_path / "out")
    )
    assert_same_rows(status_df, [("1-2020.json", "written")])
    (write_plan,) = (plan for plan in written_plans if "MapInArrow" in plan)
    assert "ArrowEvalPython" not in write_plan


def test_full_table_batch_is_not_materialised_as_python_objects():
    tables = pa.array(
        [f"<tr><td>{number}<td>{'x' * 500}" for number in range(5000)] + [None]
    )
    tracemalloc.start()
    try:
        grids = html_tables._read_tables(tables)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        {"header": None, "rows": [[str(number), "x" * 500]]} for number in range(5000)
    ]
    assert grids.to_pylist() == [*expected, None]
    assert html_tables._read_tables(tables[5000:]).to_pylist() == [None]
    assert peak_bytes < tables.nbytes
