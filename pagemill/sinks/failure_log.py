"""Read and write the failure log: one `keyword: page` line per result page with a server error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.fetches import PAGE_KEY_COLUMNS, SEARCH_KEY_COLUMNS
from pagemill.sinks.reports import write_batch
from pagemill.sinks.results import current

FAILURE_LOG = "failure_log"

# Line breaks in keywords are escaped as Unicode Control Pictures to keep one line per page.
_BREAKS, _PICTURES = "\n\r", "␊␍"
_HEADING = "# run "
_PARAGRAPH_END = "\n\n"
_PAGES_PER_PARAGRAPH = 10_000


def format_log_line() -> Column:
    """Format a page as `keyword: page`. If the keyword is empty, the line starts with the colon."""
    return F.concat("keyword", F.lit(": "), "page_no")


def escaped_log_line() -> Column:
    """Return `format_log_line` with line breaks escaped for writing to a file."""
    return F.translate(format_log_line(), _BREAKS, _PICTURES)


def unescape_log_line(line_col: str) -> Column:
    """Restore the line breaks in an escaped line, recovering the `format_log_line` value."""
    return F.translate(line_col, _PICTURES, _BREAKS)


def write_failure_log(failures: DataFrame, run_dir: str) -> None:
    """Write one log line for each distinct page in the failed fetches."""
    _lines(failures).write.text(f"{run_dir}/{FAILURE_LOG}")


def append_failure_log(failures: DataFrame, stream_dir: str, batch_id: int) -> None:
    """Append a micro-batch's newly failed pages. Replaying a batch does not duplicate lines."""
    write_batch(_lines(failures), f"{stream_dir}/{FAILURE_LOG}", batch_id, "text")


def write_log_by_run(failures: DataFrame, run_dir: str) -> None:
    """Write the failure log with each search's lines grouped under a run ID header.

    Headers keep lines traceable to their run without creating a small file per run.
    """
    lines = F.sort_array(
        F.collect_set(F.struct("page_no", escaped_log_line().alias("line")))
    )["line"]
    sections = failures.groupBy(
        *SEARCH_KEY_COLUMNS, F.floor(F.col("page_no") / _PAGES_PER_PARAGRAPH)
    ).agg(
        F.min("page_no").alias("page_no"),
        F.concat_ws("\n", F.concat(F.lit(_HEADING), "run_id"), lines).alias("text"),
    )
    sorted_sections = sections.sortWithinPartitions(PAGE_KEY_COLUMNS).select("text")
    sorted_sections.write.text(f"{run_dir}/{FAILURE_LOG}", lineSep=_PARAGRAPH_END)


def read_log_by_run(spark: SparkSession, results_dir: str) -> DataFrame:
    """Parse the current `write_log_by_run` log into `run_id`, `keyword`, `page_no` and `log_line`."""
    sections = spark.read.text(
        current(spark, results_dir, FAILURE_LOG), lineSep=_PARAGRAPH_END
    )
    run_id = F.regexp_extract("value", rf"\A{_HEADING}(.*)", 1).cast("bigint")
    lines = F.slice(F.split("value", "\n"), 2, _PAGES_PER_PARAGRAPH)
    entries = sections.withColumn("run_id", run_id).withColumn("line", F.explode(lines))
    line = unescape_log_line("line")
    return entries.select(
        "run_id",
        F.regexp_replace(line, r": -?[0-9]+\z", "").alias("keyword"),
        F.substring_index(line, ": ", -1).cast("int").alias("page_no"),
        line.alias("log_line"),
    )


def _lines(failures: DataFrame) -> DataFrame:
    pages = (
        failures.select(PAGE_KEY_COLUMNS)
        .distinct()
        .sortWithinPartitions(PAGE_KEY_COLUMNS)
    )
    return pages.select(escaped_log_line().alias("value"))
