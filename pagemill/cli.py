"""Command-line interface: `python -m pagemill <command> --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pagemill.catalog import QUERIES
from pagemill.jobs import (
    archives,
    current_results,
    fetch_followup,
    full_harvest,
    keyword_harvest,
    keyword_reach,
    page_loading,
    record_files,
    record_folder,
    rerun_digest,
    shared_harvest,
    store_exports,
    store_mending,
    store_updates,
)
from pagemill.session import build_session
from pagemill.sinks.bill_store import BillStore
from pagemill.sinks.document_table import record_store
from pagemill.sinks.reports import publish_report
from pagemill.sinks.results import iter_current_tables
from pagemill.sources.record_files import scan_record_folder
from pagemill.sources.sheets import read_sheets_csv
from pagemill.sources.tables import (
    read_optional_table,
    read_pages,
    read_record_files,
    read_table,
    read_tables,
    stream_landed_pages,
)
from pagemill.streaming import harvest, monitoring
from pagemill.streaming.base import PageStreamJob

_ARGUMENT_HELP = {
    "data": "data folder that holds <table>.parquet",
    "results": "folder for the job's exports, logs and rejects, which each run replaces",
    "records": "folder of the JSON record store",
    "store": "folder for the updates of the bill store, which starts as that of the data folder",
    "source": "file or folder to read",
    "folder": "folder of column-major record files, one <key>.json per bill",
    "name": "name of the query, stream or harvest",
    "every": "keep running and look for new pages at this interval, such as '1 minute'",
    "output": "new Parquet folder for the result; without it the first rows are shown",
}

_MONITORS = {
    "failure-log": monitoring.FailureLog,
    "failure-windows": monitoring.FailureWindows,
    "search-progress": monitoring.SearchProgress,
    "fetch-sessions": monitoring.FetchSessions,
    "retry-match": monitoring.RetryMatch,
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a subcommand; its parameters after the session become options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    store: str | None = None,
    output: str | None = None,
) -> None:
    """Run a named query without modifying the data directory or the store."""
    result_df = _get_choice(QUERIES, name)(spark, _resolve_data_dir(spark, data, store))
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


@command
def show_results(spark: SparkSession, results: str) -> None:
    """List the name and path of each current table in a results directory."""
    for name, path in sorted(iter_current_tables(spark, results)):
        print(name, path, sep="\t")


@command
def load_sheets(spark: SparkSession, source: str, data: str) -> None:
    """Create the search_params table from parameter sheets saved as CSV."""
    read_sheets_csv(spark, source).write.parquet(f"{data}/search_params.parquet")


@command
def load_record_folder(spark: SparkSession, source: str, data: str) -> None:
    """Create the record_files table from a directory of JSON record files."""
    scan_record_folder(spark, source).write.parquet(f"{data}/record_files.parquet")


@command
def load_landing_folder(spark: SparkSession, source: str, results: str) -> None:
    """Load fetched result pages from HTML files into a table."""
    page_loading.load_landing_folder(spark, source, results)


@command
def ingest_pages(spark: SparkSession, data: str, results: str) -> None:
    """Load the latest valid fetch of each page, and quarantine invalid fetches."""
    runs_df = read_table(spark, data, "harvest_runs")
    page_loading.ingest_pages(read_pages(spark, data), runs_df, results)


@command
def quarantine_cards(spark: SparkSession, data: str, results: str) -> None:
    """Quarantine cards with a missing key, type or title."""
    page_loading.quarantine_cards(read_pages(spark, data), results)


@command
def log_failures(spark: SparkSession, data: str, results: str) -> None:
    """Write a per-run log of the pages that returned server errors."""
    fetch_followup.log_failures(read_pages(spark, data), results)


@command
def plan_refetch(spark: SparkSession, data: str, results: str) -> None:
    """List the pages still missing from the harvests."""
    fetch_followup.plan_refetch(*_read_harvest_inputs(spark, data), results)


@command
def harvest_keywords(
    spark: SparkSession, data: str, records: str, results: str
) -> None:
    """Store and export every bill returned by the sheets' keyword searches."""
    keyword_harvest.harvest_keywords(
        *_read_harvest_inputs(spark, data), records, results
    )


@command
def harvest_runs(spark: SparkSession, data: str, records: str, results: str) -> None:
    """Harvest pending runs, and keep each sheet's latest export and log in sheet-<id>."""
    current_results.harvest_runs(*_read_harvest_inputs(spark, data), records, results)


@command
def harvest_into_store(
    spark: SparkSession, data: str, store: str, results: str
) -> None:
    """Merge bills from the sheets' keyword searches into the bill store, and export them."""
    bill_store = BillStore(spark, store, data)
    keyword_harvest.harvest_keywords_into_store(
        *_read_harvest_inputs(spark, data), bill_store, results
    )


@command
def harvest_all(spark: SparkSession, data: str, records: str, results: str) -> None:
    """Store every bill from the unfiltered search that has no document or record file yet."""
    files_df = read_optional_table(spark, data, "record_files")
    full_harvest.harvest_all(read_pages(spark, data), records, results, files_df)


@command
def harvest_all_into_store(
    spark: SparkSession, data: str, store: str, results: str
) -> None:
    """Insert new bills from the unfiltered search into the bill store."""
    bill_store = BillStore(spark, store, data)
    full_harvest.harvest_all_into_store(read_pages(spark, data), bill_store, results)


@command
def reharvest_documents(
    spark: SparkSession, data: str, records: str, results: str
) -> None:
    """Backfill the JSON record store from the record files, then apply the keyword harvest."""
    files_df = read_record_files(spark, data)
    document_store = record_store(spark, records)
    keyword_harvest.reharvest_documents(
        *_read_harvest_inputs(spark, data), files_df, document_store, results
    )


@command
def import_records(spark: SparkSession, records: str, data: str, store: str) -> None:
    """Merge the JSON record store into the bill store."""
    store_updates.import_records(
        record_store(spark, records).read(), BillStore(spark, store, data)
    )


@command
def consolidate_files(spark: SparkSession, data: str, store: str, results: str) -> None:
    """Merge the record files into the bill store."""
    bill_store = BillStore(spark, store, data)
    store_mending.consolidate_files(read_record_files(spark, data), bill_store, results)


@command
def repair_store(spark: SparkSession, data: str, store: str, results: str) -> None:
    """Deduplicate child rows, quarantine orphans, and restore missing rows from cards and files."""
    pages_df = read_pages(spark, data)
    files_df = read_optional_table(spark, data, "record_files")
    store_mending.repair_children(
        BillStore(spark, store, data), pages_df, files_df, results
    )


@command
def compact_store(spark: SparkSession, data: str, store: str) -> None:
    """Compact the bill store into a full snapshot so that older versions can be removed."""
    BillStore(spark, store, data).compact()


@command
def search(spark: SparkSession, data: str, store: str, results: str) -> None:
    """Run each saved sheet's search against the bill store."""
    params_df = read_table(spark, data, "search_params")
    bill_store = BillStore(spark, store, data)
    publish_report(shared_harvest.search_store(params_df, bill_store), results, "hits")


@command
def digest_reruns(spark: SparkSession, data: str, results: str) -> None:
    """Report the bills added, removed or changed since each sheet's previous run."""
    runs_df = read_table(spark, data, "harvest_runs")
    rerun_digest.write_rerun_digest(runs_df, read_pages(spark, data), results)


@command
def upsert_keywords(spark: SparkSession, data: str, store: str) -> None:
    """Upsert keywords from search hits into the bill store, inserting new bills."""
    store_updates.upsert_keywords(
        read_pages(spark, data), BillStore(spark, store, data)
    )


@command
def retag_bills(spark: SparkSession, data: str, store: str) -> None:
    """Tag stored bills with the saved keywords found in their titles and summaries."""
    params_df = read_table(spark, data, "search_params")
    store_updates.retag_bills(params_df, BillStore(spark, store, data))


@command
def refresh_bills(spark: SparkSession, data: str, store: str) -> None:
    """Update stored bills from their latest cards."""
    store_updates.refresh_bills(read_pages(spark, data), BillStore(spark, store, data))


@command
def merge_steps(spark: SparkSession, data: str, store: str) -> None:
    """Append scraped procedure steps that are missing from the store."""
    store_updates.merge_new_steps(
        read_pages(spark, data), BillStore(spark, store, data)
    )


@command
def export_store(
    spark: SparkSession, data: str, results: str, store: str | None = None
) -> None:
    """Export the bill store as a single CSV table."""
    bill_store = BillStore(spark, store or data, data)
    store_exports.export_store(
        bill_store.read("bills"), bill_store.read_children(), results
    )


@command
def export_bills(
    spark: SparkSession, data: str, results: str, store: str | None = None
) -> None:
    """Export each stored bill as a JSON document."""
    bill_store = BillStore(spark, store or data, data)
    store_exports.write_documents(
        bill_store.read("bills"), bill_store.read_children(), results
    )


@command
def import_files(spark: SparkSession, data: str, results: str) -> None:
    """Read the record files into a table of cells."""
    record_files.import_cells(read_record_files(spark, data), results)


@command
def export_files(spark: SparkSession, data: str, results: str) -> None:
    """Combine the record files into a single CSV table."""
    record_files.export_documents(read_record_files(spark, data), results)


@command
def adopt_files(spark: SparkSession, data: str, records: str) -> None:
    """Backfill the JSON record store from the record files."""
    record_files.backfill_store_from_files(
        read_record_files(spark, data), record_store(spark, records)
    )


@command
def file_new_bills(spark: SparkSession, data: str, folder: str) -> None:
    """Write a column-major record file for each bill that does not have one."""
    files_df = read_optional_table(spark, data, "record_files")
    record_files.write_new_bill_files(read_pages(spark, data), files_df, folder)


@command
def publish_record_folder(
    spark: SparkSession, data: str, folder: str, results: str, store: str | None = None
) -> None:
    """Publish one record file per bill, using its valid file or falling back to the bill store."""
    files_df = read_optional_table(spark, data, "record_files")
    bill_store = BillStore(spark, store or data, data)
    tables = bill_store.read("bills"), bill_store.read_children()
    record_folder.publish_record_folder(files_df, *tables, folder, results)


@command
def pack_files(spark: SparkSession, data: str, results: str) -> None:
    """Pack the record files into one compressed archive per year."""
    archives.pack_files(read_table(spark, data, "record_files"), results)


@command
def update_archives(spark: SparkSession, data: str, results: str) -> None:
    """Add new bills from a full harvest to the archives written by pack-files."""
    archives.add_to_archives(read_pages(spark, data), results)


@command
def summarise_reach(spark: SparkSession, name: str, data: str, results: str) -> None:
    """Add a harvest to the keyword summaries, and show each keyword's reach."""
    keyword_reach.write_summaries(read_pages(spark, data), results, name)
    keyword_reach.read_reach(spark, results).show()


@command
def stream_harvest(
    spark: SparkSession, data: str, records: str, results: str, every: str | None = None
) -> None:
    """Store new bills from the unfiltered search as its pages arrive."""
    files_df = read_optional_table(spark, data, "record_files")
    _run_streaming_job(
        harvest.FullHarvest(spark, results, records, files_df), data, every
    )


@command
def stream_keywords(
    spark: SparkSession, data: str, store: str, results: str, every: str | None = None
) -> None:
    """Upsert keywords and new bills into the bill store as keyword search pages arrive."""
    _run_streaming_job(
        harvest.StoreUpsert(spark, results, BillStore(spark, store, data)), data, every
    )


@command
def stream_alerts(
    spark: SparkSession,
    data: str,
    results: str,
    store: str | None = None,
    every: str | None = None,
) -> None:
    """Emit an alert when an incoming page shows a state change for a stored bill."""
    bills_df = read_table(spark, _resolve_data_dir(spark, data, store), "bills")
    _run_streaming_job(harvest.StateAlerts(spark, results, bills_df), data, every)


@command
def monitor(
    spark: SparkSession, name: str, data: str, results: str, every: str | None = None
) -> None:
    """Monitor failure-log, failure-windows, search-progress, fetch-sessions or retry-match."""
    _run_streaming_job(_get_choice(_MONITORS, name)(spark, results), data, every)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="pagemill")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for param in list(inspect.signature(function).parameters.values())[1:]:
            required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name}", required=required, help=_ARGUMENT_HELP[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    COMMANDS[options.pop("command")](
        SparkSession.getActiveSession() or build_session(), **options
    )


def _read_harvest_inputs(spark: SparkSession, data: str) -> list:
    return [
        *read_tables(spark, data, "search_params", "harvest_runs"),
        read_pages(spark, data),
    ]


def _resolve_data_dir(spark: SparkSession, data: str, store: str | None) -> str:
    return BillStore(spark, store, data).as_data_folder() if store else data


def _run_streaming_job(job: PageStreamJob, data: str, every: str | None) -> None:
    job.start(stream_landed_pages(job.spark, data), every).awaitTermination()


def _get_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(
            f"unknown name {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]
