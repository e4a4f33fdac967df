"""Incrementally load harvest runs into one record store and publish each sheet's latest results.

All pending runs are read in a single pass, with the same result as processing them sequentially by
start time. The store tracks how many fetches it has ingested per run, so later calls read only new
runs and runs with late-arriving pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import key_year
from pagemill.functions.labels import stored_keywords
from pagemill.functions.text import is_blank, or_empty
from pagemill.functions.times import epoch_seconds
from pagemill.jobs.keyword_harvest import document_changes
from pagemill.operators.cards import CARD_KEY, CARD_ORDER, scan_pages
from pagemill.operators.fetches import PAGE_KEY_COLUMNS, filter_planned_pages
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import last_per_group
from pagemill.operators.reshape import (
    KEYWORD_CELL,
    TITLE_CELL,
    aligned_cells,
    union_all,
)
from pagemill.sinks.append_table import AppendTable
from pagemill.sinks.document_table import RecordStore, record_store
from pagemill.sinks.failure_log import unescape_log_line, escaped_log_line
from pagemill.sinks.reports import write_rejects
from pagemill.sinks.results import publishing
from pagemill.sinks.sheet_results import VERSION_SCHEMA, SheetResults
from pagemill.sources.sheets import get_keyword_cells, split_keywords
from pagemill.sources.tables import read_pages, read_tables
from pagemill.workspace import (
    materialize,
    measure,
    run_concurrently,
    create_scratch_dir,
)


def harvest_runs(
    params: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    store_dir: str,
    results_dir: str,
) -> SheetResults:
    """Upsert bills from pending runs and publish the export and log of each sheet's latest run.

    A new bill is inserted from its first card; later cards only add keywords. Each export is a
    snapshot of the run's bills as stored at the end of that run, and is published even if empty.
    Cards without a key are published as `rejects`. Nothing is written if no runs are pending.
    """
    spark = pages.sparkSession
    store = record_store(spark, store_dir)
    results = SheetResults(spark, results_dir)
    ingested = AppendTable(
        spark, f"{store_dir}/_index/runs", f"edition {VERSION_SCHEMA}", "edition"
    )
    pending, metrics = measure(
        _get_pending_runs(runs, pages, ingested, results), n=F.count("*")
    )
    if not metrics["n"]:
        return results
    scan = scan_pages(filter_planned_pages(params, pending, pages), per=["run_id"])
    run_hits = lookup(scan.bills, pending, "run_id")
    hits = materialize(_merge_hits_across_runs(run_hits))
    changes = materialize(document_changes(hits.drop("sights"), store, scan.records))

    export_runs = pending.filter("is_shown")
    export_hits = run_hits.filter("is_shown")
    bills = _build_export_bills(export_hits, hits, changes, store)
    log = _build_log_lines(
        params,
        lookup(scan.failed.select(PAGE_KEY_COLUMNS).distinct(), export_runs, "run_id"),
    )
    with publishing(spark, results_dir) as run_dir:
        run_concurrently(
            spark,
            lambda: results.publish(
                export_runs, materialize(bills), log, run_dir.rpartition("/")[2]
            ),
            lambda: write_rejects(scan.keyless, run_dir),
        )
        # Write the store after the exports. Otherwise, a retry after an interruption would treat
        # keywords from later runs as already stored and export them.
        store.write(changes)
    ingested.add(pending)
    return results


def summarise_results(results: SheetResults) -> DataFrame:
    """Read the published files into one row per sheet with `run_id`, `log_lines` and `records`."""
    versions = materialize(results.editions())
    cells = F.col("cells")
    title = F.col("cells")[TITLE_CELL]
    content_cells = F.map_filter(
        cells, lambda name, cell: (name != KEYWORD_CELL) & ~is_blank(cell)
    )
    keywords = F.sort_array(
        F.collect_list(F.struct("ord", cells[KEYWORD_CELL].alias("keyword")))
    )
    bills = (
        results.read_exports(versions)
        .groupBy("sheet_id", "expediente")
        .agg(
            F.min("place").alias("place"),
            F.max(F.when(~is_blank(title), title)).alias("titulo"),
            F.array_compact(keywords["keyword"]).alias("keywords"),
            F.sum(F.size(content_cells)).cast("int").alias("n_cells"),
        )
    )
    record = F.struct("expediente", "titulo", "keywords", "n_cells").alias("records")
    dfs = [
        versions.select("sheet_id", "edition.run_id"),
        results.read_logs(versions).withColumn("log_lines", unescape_log_line("line")),
        bills.select("sheet_id", "place", record),
    ]
    array_aggs = map(_collect_ordered, ("log_lines", "records"))
    return (
        union_all(dfs)
        .groupBy("sheet_id")
        .agg(F.max("run_id").alias("run_id"), *array_aggs)
    )


def current_results_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest the earlier half of the runs, then all runs, and read back each sheet's results."""
    params, runs = read_tables(spark, data_dir, "search_params", "harvest_runs")
    pages = read_pages(spark, data_dir)
    work_dir = create_scratch_dir(spark, "current-results")
    median_start = runs.agg(F.percentile_approx("started_at", 0.5)).scalar()
    for batch in (runs.filter(F.col("started_at") <= median_start), runs):
        results = harvest_runs(
            params, batch, pages, f"{work_dir}/store", f"{work_dir}/results"
        )
    return summarise_results(results)


def _collect_ordered(name: str) -> Column:
    """Aggregate a column's non-null values into an array ordered by `place`."""
    entries = F.collect_list(F.when(F.isnotnull(name), F.struct("place", name)))
    return F.sort_array(entries)[name].alias(name)


def _get_pending_runs(
    runs: DataFrame, pages: DataFrame, ingested: AppendTable, results: SheetResults
) -> DataFrame:
    """Return pending runs and their `edition`; `is_shown` flags those replacing sheet results."""
    fetch_counts = pages.groupBy("run_id").agg(
        F.count_distinct("fetch_id").alias("n_fetches")
    )
    version = F.struct(
        "started_at", "run_id", F.zeroifnull("n_fetches").alias("n_fetches")
    )
    sheet_runs = runs.dropna(subset="sheet_id").join(fetch_counts, "run_id", "left")
    versions = sheet_runs.select("run_id", "sheet_id", version.alias("edition"))
    published = results.editions().selectExpr("sheet_id", "edition AS published")
    latest = last_per_group(versions, ["sheet_id"], ["edition"]).join(
        published, "sheet_id", "left"
    )
    export_runs = latest.filter("(edition > published) IS NOT false").withColumn(
        "shown", F.lit(1)
    )
    pending = union_all([ingested.lacking(versions), export_runs]).groupBy(
        versions.columns
    )
    return pending.agg((F.count("shown") > 0).alias("is_shown"))


def _merge_hits_across_runs(run_hits: DataFrame) -> DataFrame:
    """Return each bill's first card and `keywords`; `sights` has each keyword's first `edition`."""
    exploded = run_hits.select(
        "expediente", "edition", *CARD_ORDER, F.posexplode("keywords")
    )
    first_seen = F.min(
        F.struct("edition", *CARD_ORDER, "pos", F.col("col").alias("keyword"))
    )
    per_keyword = exploded.groupBy("expediente", "col").agg(first_seen.alias("first"))
    first_occurrences = F.sort_array(F.collect_list("first")).alias("sights")
    return (
        per_keyword.groupBy("expediente")
        .agg(first_occurrences)
        .select(
            *("expediente", "sights"),
            F.col("sights.keyword").alias("keywords"),
            *(F.col("sights")[0][name].alias(name) for name in CARD_ORDER),
        )
    )


def _build_export_bills(
    export_hits: DataFrame, hits: DataFrame, changes: DataFrame, store: RecordStore
) -> DataFrame:
    """Build the bills for `SheetResults.publish`, excluding keywords added by later runs."""
    keys = export_hits.select("expediente", key_year().alias("anio"))
    entries = materialize(store.look_up(keys))
    unchanged = store.fetch(entries.join(changes, "expediente", "left_anti"))
    records = (
        union_all([changes, unchanged])
        .join(hits.select("expediente", "sights"), "expediente")
        .join(
            entries.select("expediente", stored_keywords().alias("before")),
            "expediente",
            "left",
        )
    )
    epoch_micros = (epoch_seconds("fetched_at") * 1_000_000).cast("bigint")
    sort_keys = export_hits.select(
        "sheet_id",
        "edition",
        "expediente",
        F.array(epoch_micros, *CARD_KEY).alias("place"),
    )
    seen_keywords = F.filter("sights", lambda x: x["edition"] <= F.col("edition"))[
        "keyword"
    ]
    as_of_run = lookup(sort_keys, records, "expediente").withColumn(
        "keywords", F.array_union(or_empty("before"), seen_keywords)
    )
    return as_of_run.select(
        "sheet_id", "place", "expediente", aligned_cells().alias("rows")
    )


def _build_log_lines(params: DataFrame, failed_pages: DataFrame) -> DataFrame:
    """Build log lines for `SheetResults.publish`, keyed to sort by keyword position, then page."""
    position = F.array_position(split_keywords("form_text"), F.col("keyword"))
    return lookup(failed_pages, get_keyword_cells(params), "sheet_id").select(
        "sheet_id",
        F.array(position, "page_no").alias("place"),
        escaped_log_line().alias("line"),
    )
