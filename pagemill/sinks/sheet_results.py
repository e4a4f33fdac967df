"""One results directory per saved sheet, at the fixed path `sheet-<id>`.

Each uses the layout of `sinks.results`, so `results.current` finds a sheet's `export` and
`failure_log`. Regardless of the number of sheets, one job writes all data files and a second writes
the commit markers. A marker records which harvest run produced the results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import csv_text
from pagemill.functions.binding import compute_once
from pagemill.functions.text import first_match
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import last_per_group
from pagemill.operators.reshape import KEYWORD_CELL, union_all
from pagemill.operators.sequences import GroupOrder
from pagemill.sinks.failure_log import FAILURE_LOG
from pagemill.sinks.named_files import write_files
from pagemill.sinks.results import PUBLISHED, RUN_NAME_PATTERN
from pagemill.sinks.sheet_export import EXPORT, KEY_HEADERS
from pagemill.sources.tables import create_empty_df
from pagemill.sources.whole_files import FileTree
from pagemill.workspace import exists

# A version identifies a harvest run and its landed fetch count. Newer versions compare greater.
VERSION_SCHEMA = "struct<started_at: timestamp_ntz, run_id: bigint, n_fetches: bigint>"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_TABLE_KEY = ["sheet_id", "name"]


@dataclass(frozen=True)
class SheetResults:
    """Per-sheet results under `path`, with each table split into files of about `file_bytes`."""

    spark: SparkSession
    path: str
    file_bytes: int = 16 << 20

    def folder(self, sheet_id: int) -> str:
        """Return a sheet's results directory."""
        return f"{self.path}/sheet-{sheet_id}"

    def editions(self) -> DataFrame:
        """Return each published `sheet_id`, its current version (`edition`) and `run` directory."""
        if not exists(self.spark, self.path):
            return create_empty_df(
                self.spark, f"sheet_id bigint, edition {VERSION_SCHEMA}, run string"
            )
        tree = FileTree(self.spark, self.path)
        sheets = (
            tree.top()
            .filter(F.col("is_folder") & F.isnotnull(_sheet_id_from_path()))
            .repartition("path")
        )
        markers = tree.entries(
            sheets.withColumn("path", F.concat("path", F.lit(f"/{PUBLISHED}")))
        )
        run_no = first_match("path", rf"/{RUN_NAME_PATTERN}\z", 1).try_cast("bigint")
        runs = markers.withColumns(
            {"sheet_id": _sheet_id_from_path(), "number": run_no}
        ).dropna()
        return tree.read(last_per_group(runs, ["sheet_id"], ["number"])).select(
            "sheet_id",
            F.from_json("content", VERSION_SCHEMA, _TIMESTAMP_OPTIONS).alias("edition"),
            F.substring_index("path", "/", -1).alias("run"),
        )

    def publish(
        self, versions: DataFrame, bills: DataFrame, log: DataFrame, run: str
    ) -> None:
        """Replace the results of the sheets in `versions`. `run` must be a name none has used.

        `bills` has the `rows` of `cells` for each `expediente` to export; `log` has each `line`.
        Both have a `sheet_id` and a numeric array `place`, the sort key for the output files.
        """
        cell_names = _collect_cell_names(versions, bills)
        export_text = lookup(bills, cell_names, "sheet_id").withColumn(
            "text", _csv_rows()
        )
        log_text = log.withColumn("text", F.concat("line", F.lit("\n")))
        texts = union_all(
            df.select("sheet_id", F.lit(name).alias("name"), "place", "text")
            for name, df in ((EXPORT, export_text), (FAILURE_LOG, log_text))
        )
        is_export = F.col("name") == EXPORT
        header = F.when(
            is_export, csv_text.line(F.concat(F.lit(list(KEY_HEADERS)), "names"))
        )
        suffix = F.when(is_export, "csv").otherwise("txt")
        path = F.format_string(
            f"sheet-%d/{run}/%s/part-%05d.%s", *_TABLE_KEY, "part", suffix
        )
        files = lookup(self._parts(versions, texts), cell_names, "sheet_id").select(
            path.alias("path"), F.concat_ws("", header, "texts").alias("content")
        )
        write_files(files, self.path)
        markers = versions.select(
            F.format_string(f"sheet-%d/{PUBLISHED}/{run}", "sheet_id").alias("path"),
            F.to_json("edition", _TIMESTAMP_OPTIONS).alias("content"),
        )
        write_files(markers, self.path)

    def read_exports(self, versions: DataFrame) -> DataFrame:
        """Read the exports of `versions`: `sheet_id`, `place`, `expediente`, `ord` and `cells`."""
        files = self._read(versions, EXPORT).withColumn(
            "lines", csv_text.split_csv_rows("content")
        )
        parsed = files.withColumn(
            "header", compute_once(csv_text.fields(F.get("lines", 0)))
        )
        rows = parsed.select("*", F.posexplode("lines").alias("number", "line")).filter(
            "number > 0"
        )
        n_keys = len(KEY_HEADERS)
        names, values = (
            F.slice(col, n_keys + 1, F.size(col)) for col in ("header", "fields")
        )
        return rows.withColumn("fields", csv_text.fields("line")).select(
            "sheet_id",
            F.array("part", "number").alias("place"),
            F.get("fields", 0).alias("expediente"),
            F.get("fields", 1).cast("int").alias("ord"),
            F.map_from_arrays(names, values).alias("cells"),
        )

    def read_logs(self, versions: DataFrame) -> DataFrame:
        """Read the failure logs of `versions`: `sheet_id`, `place` and `line`."""
        lines = F.posexplode(F.array_remove(F.split("content", "\n"), "")).alias(
            "number", "line"
        )
        rows = self._read(versions, FAILURE_LOG).select("sheet_id", "part", lines)
        return rows.select("sheet_id", F.array("part", "number").alias("place"), "line")

    def _parts(self, versions: DataFrame, texts: DataFrame) -> DataFrame:
        """Group each table's `texts` into parts by byte offset. Empty tables still get `part` 0."""
        ordering = GroupOrder(_TABLE_KEY, ["place"])
        with_offsets = ordering.running_total(texts, F.octet_length("text"), "end")
        start_offset = F.col("end") - F.octet_length("text")
        with_parts = with_offsets.withColumn(
            "part", F.floor(start_offset / self.file_bytes)
        )
        table_names = F.explode(F.lit([EXPORT, FAILURE_LOG])).alias("name")
        first_parts = versions.select("sheet_id", table_names, F.lit(0).alias("part"))
        sorted_texts = F.sort_array(F.collect_list(F.struct("end", "text")))[
            "text"
        ].alias("texts")
        return (
            union_all([with_parts, first_parts])
            .groupBy(*_TABLE_KEY, "part")
            .agg(sorted_texts)
        )

    def _read(self, versions: DataFrame, name: str) -> DataFrame:
        tree = FileTree(self.spark, self.path)
        table_dir = F.format_string(f"sheet-%d/%s/{name}", "sheet_id", "run").alias(
            "path"
        )
        files = tree.entries(versions.select(table_dir))
        balanced = files.repartition(self.spark.sparkContext.defaultParallelism, "path")
        part = first_match("path", "/part-([0-9]+)", 1).cast("int").alias("part")
        return tree.read(balanced).select(
            _sheet_id_from_path().alias("sheet_id"), part, "content"
        )


def _sheet_id_from_path() -> Column:
    return first_match("path", r"\Asheet-(-?[0-9]+)(?:/|\z)", 1).try_cast("bigint")


def _collect_cell_names(versions: DataFrame, bills: DataFrame) -> DataFrame:
    """Return each sheet's `names`: the keyword column, then its bills' other cell names, sorted."""
    keys = F.array_distinct(F.flatten(F.transform("rows", F.map_keys)))
    exploded = bills.select(
        "sheet_id", F.explode(F.array_remove(keys, KEYWORD_CELL)).alias("name")
    )
    names = F.array_prepend(F.sort_array(F.collect_set("name")), KEYWORD_CELL).alias(
        "names"
    )
    return (
        union_all([exploded, versions.select("sheet_id")])
        .groupBy("sheet_id")
        .agg(names)
    )


def _csv_rows() -> Column:
    """Serialize a bill's `rows` as CSV, in the column order given by `names`."""

    def format_row(cells: Column, index: Column) -> Column:
        values = F.transform("names", lambda name: cells[name])
        return csv_text.line(
            F.concat(F.array("expediente", index.cast("string")), values)
        )

    return F.concat_ws("", F.transform("rows", format_row))
