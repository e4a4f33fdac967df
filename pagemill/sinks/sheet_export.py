"""Wide tables as CSV that a spreadsheet can open and Spark can read back losslessly."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemill.operators.reshape import KEYWORD_CELL, unpivot_cells, union_all

# The spreadsheet column limit. It also bounds the number of column names collected to the driver.
MAX_COLUMNS = 16_384

EXPORT = "export"
KEY_HEADERS = ("Exp", "Ord")

_LONG_FORMAT_SCHEMA = "expediente string, ord int, column_name string, cell string"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header. Nulls become empty fields and empty strings are quoted."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, matching columns by position."""
    return _csv_reader(spark).schema(schema).csv(path)


@dataclass(frozen=True)
class SheetExport:
    """A CSV export, in wide format unless that would exceed the spreadsheet column limit."""

    spark: SparkSession
    path: str
    is_wide: bool = True

    def read_cells(self) -> DataFrame:
        """Read the export in long format: `expediente`, `ord`, `column_name` and `cell`."""
        if not self.is_wide:
            return read_csv(self.spark, self.path, _LONG_FORMAT_SCHEMA)
        names = (
            _csv_reader(self.spark)
            .csv(self.path, header=False)
            .first()[len(KEY_HEADERS) :]
        )
        values = [f"cell_{index}" for index in range(len(names))]
        schema = ", ".join(
            ["expediente string", "ord int", *(f"{name} string" for name in values)]
        )
        cells = F.map_from_arrays(F.lit(list(names)), F.array(*values)).cast(
            "map<string,string>"
        )
        return unpivot_cells(
            read_csv(self.spark, self.path, schema).withColumn("cells", cells)
        )


def export_table(df: DataFrame, run_dir: str) -> DataFrame:
    """Export a fixed-schema table sorted by key and `ord`, and return the written rows."""
    path = f"{run_dir}/{EXPORT}"
    write_csv(df.orderBy("expediente", "ord"), path)
    return read_csv(df.sparkSession, path, df.schema)


def export_sheet(
    df: DataFrame,
    run_dir: str,
    sort_cols: Sequence[str] = (),
    names: DataFrame | None = None,
) -> SheetExport:
    """Export rows of `expediente`, `ord` and `cells`, pivoted to one column per cell name.

    Cell names come from the single column of `names` if given, otherwise from `df`. The keyword
    column comes first. Bills are sorted across files by `sort_cols` and then by key.

    Above the spreadsheet column limit, fall back to long format with one line per cell. A row with
    no cells then gets a line with a null name, and each of `names` also gets one with a null key.
    """
    spark = df.sparkSession
    path = f"{run_dir}/{EXPORT}"
    max_cell_cols = MAX_COLUMNS - len(KEY_HEADERS)
    names_df = df.select(F.explode(F.map_keys("cells"))) if names is None else names
    cell_names = [name for (name,) in names_df.distinct().take(max_cell_cols + 1)]
    ordered = df.orderBy(*sort_cols, "expediente", "ord")
    if len(cell_names) > max_cell_cols:
        cell = F.explode_outer("cells").alias("column_name", "cell")
        cells = ordered.select("expediente", "ord", cell)
        name_dfs = [] if names is None else [names.distinct().toDF("column_name")]
        write_csv(union_all([cells, *name_dfs]), path)
        return SheetExport(spark, path, is_wide=False)
    columns = sorted(cell_names, key=lambda name: (name != KEYWORD_CELL, name))
    wide = ordered.select(
        "expediente", "ord", *(F.col("cells")[name] for name in columns)
    )
    _write_csv_with_header(wide, [*KEY_HEADERS, *columns], path)
    return SheetExport(spark, path)


def _write_csv_with_header(df: DataFrame, header: list[str], path: str) -> None:
    if len({name.lower() for name in header}) == len(header):
        write_csv(df.toDF(*header), path)
        return
    # Spark rejects names that differ only in case, so emit the header as each file's first row.
    cols = [f"field_{index}" for index in range(len(header))]
    first_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    flagged = df.toDF(*cols).withColumn(
        "opens_file", F.monotonically_increasing_id() == first_id
    )
    data_row = F.struct(*(F.col(col).cast("string").alias(col) for col in cols))
    header_row = F.struct(
        *(F.lit(name).alias(col) for name, col in zip(header, cols, strict=True))
    )
    rows = F.when(F.col("opens_file"), F.array(header_row, data_row)).otherwise(
        F.array(data_row)
    )
    writer = flagged.select(F.inline(rows)).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=0
    )
    writer.csv(path, header=False)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Use a null sentinel that never occurs in the data, so only unquoted empty fields read as null.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
