"""The landing directory, where a fetcher saves each result page as an HTML file.

A page is identified by its path suffix: `k<keyword>/<run_id>_<page_no>_<fetch_id>.html`. The
keyword is hex-encoded UTF-8, which is safe on any file system, and a long keyword is split across
nested `k...` directories. The suffix may have any parent directories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.text import first_match, strip
from pagemill.sources.whole_files import read_whole_files

_DIGITS_PER_FOLDER = 200
_FETCH_PATH_PATTERN = (
    rf"((?:/k[0-9A-F]{{{_DIGITS_PER_FOLDER}}})*/k(?:[0-9A-F]{{2}})*)"
    r"/(-?[0-9]+)_(-?[0-9]+)_(-?[0-9]+)\.html\z"
)


def landing_path() -> Column:
    """Build a fetch's file path, relative to the landing directory."""
    keyword = F.regexp_replace(
        F.hex(strip("keyword")), f".{{{_DIGITS_PER_FOLDER}}}", "$0/k"
    )
    return F.format_string(
        "k%s/%d_%d_%d.html", keyword, "run_id", "page_no", "fetch_id"
    )


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per HTML file. Key columns are null if they cannot be parsed from the path."""
    files = read_whole_files(spark, landing_dir, ".html")
    keyword, run_id, page_no, fetch_id = (
        first_match("path", _FETCH_PATH_PATTERN, n) for n in (1, 2, 3, 4)
    )
    return files.select(
        fetch_id.try_cast("bigint").alias("fetch_id"),
        run_id.try_cast("bigint").alias("run_id"),
        F.unhex(F.translate(keyword, "/k", "")).cast("string").alias("keyword"),
        page_no.try_cast("int").alias("page_no"),
        F.col("modified_at").alias("landed_at"),
        F.col("content").alias("html"),
        "n_bytes",
        "path",
    )
