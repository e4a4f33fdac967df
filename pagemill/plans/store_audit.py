"""Bill store audits: summary counts, integrity checks, file reconciliation and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import labels
from pagemill.functions.binding import compute_once
from pagemill.functions.card import CHILD_TABLES, STEPS
from pagemill.functions.keys import key_origin, key_year
from pagemill.functions.labels import filing_date, label
from pagemill.functions.text import is_blank, parse_date, strip_to_null, text_as_null
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import top_n_per_group
from pagemill.operators.reshape import TITLE_CELL, TYPE_CELL, union_all
from pagemill.sources.record_files import check_files, filled_cells, newest_first
from pagemill.sources.tables import read_child_tables, read_record_files, read_table


def roll_up_bills(bills: DataFrame) -> DataFrame:
    """Roll up bill counts by year, origin and type. `level` is the number of grouping columns."""
    group_cols = ["anio", "exp_origin", "tipo"]
    with_key_parts = bills.withColumns({"anio": key_year(), "exp_origin": key_origin()})
    metrics = {
        "n_bills": F.count("*"),
        "n_with_link": F.count_if(~is_blank("link_url")),
        "n_with_summary": F.count_if(~is_blank("sumario")),
        "n_laws": F.count(label(labels.LAW)),
    }
    # Pre-aggregate so that the rollup does not replicate every bill once per level.
    base_counts = with_key_parts.groupBy(group_cols).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    level = len(group_cols) - F.bit_count(F.grouping_id())
    totals = base_counts.rollup(group_cols).agg(
        level.alias("level"), *(F.sum(n).alias(n) for n in metrics)
    )
    return totals.select("level", *group_cols, *metrics)


def audit_children(bills: DataFrame, child_dfs: list[DataFrame]) -> DataFrame:
    """Count duplicates, orphans, `ord` gaps and invalid step dates per child table and bill."""
    filings = bills.select(
        "expediente", F.lit(True).alias("is_stored"), filing_date().alias("filed_on")
    )
    child_rows = union_all(
        child_df.withColumn("table_name", F.lit(table.stored_as))
        for table, child_df in zip(CHILD_TABLES, child_dfs, strict=True)
    )
    row_counts = child_rows.groupBy("table_name", "expediente", "ord", "fecha").count()
    ordinal = F.col("ord").cast("bigint")
    step_date = F.col("day")
    checks = {
        "copy": F.sum("count") - F.count("*"),
        "orphan": F.count_if(F.isnull("is_stored")),
        "gap": F.max(ordinal) + 1 - F.count_if(ordinal >= 0),
        "bad_date": F.count_if(
            (F.col("table_name") == STEPS.stored_as) & F.isnull(step_date)
        ),
        "before_filing": F.count_if(step_date < F.col("filed_on")),
    }
    return (
        lookup(
            row_counts.withColumn("day", parse_date("fecha")),
            filings,
            "expediente",
            how="left",
        )
        .groupBy("table_name", "expediente")
        .agg(*(expr.alias(name) for name, expr in checks.items()))
        .unpivot(["table_name", "expediente"], list(checks), "problem", "n")
        .filter(F.col("n") > 0)
    )


def reconcile_files(files: DataFrame, bills: DataFrame) -> DataFrame:
    """Reconcile the record files with the bills table, returning a status for every key in either.

    The status shows whether the bill is missing from one side, has no readable file, or differs in
    type or title.
    """

    def normalize(text: Column | str) -> Column:
        return text_as_null(strip_to_null(text))

    def get_cell_value(name: str) -> Column:
        cells = F.filter(
            "cells", lambda cell: (cell["column_name"] == name) & (cell["ord"] == 0)
        )
        return normalize(F.get(cells, 0)["cell"])

    def keep_if_compared(name: Column, rows: Column) -> Column:
        return F.when(name.isin(TYPE_CELL, TITLE_CELL), rows).otherwise(F.create_map())

    pruned_document = F.transform_values("document", keep_if_compared)
    is_readable = F.isnull("problem")
    file_values = F.array(get_cell_value(TYPE_CELL), get_cell_value(TITLE_CELL))
    file_records = (
        check_files(files)
        .filter(F.isnotnull("expediente"))
        .withColumn("cells", compute_once(filled_cells(pruned_document)))
        .withColumn("in_file", file_values)
        .groupBy("expediente")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(is_readable).alias("n_readable"),
            F.min_by("in_file", F.when(is_readable, newest_first())).alias("in_file"),
        )
    )
    table_records = bills.select(
        "expediente", F.array(normalize("tipo"), normalize("titulo")).alias("in_table")
    )
    status = (
        F.when(F.col("n_files") == 0, "table_only")
        .when(F.isnull("in_table"), "file_only")
        .when(F.col("n_readable") == 0, "unreadable")
        .when(F.col("in_file") != F.col("in_table"), "differs")
        .otherwise("same")
    )
    joined = file_records.join(table_records, "expediente", "full").fillna(
        0, ["n_files", "n_readable"]
    )
    return joined.select("expediente", "n_files", "n_readable", status.alias("status"))


def draw_sample(bills: DataFrame, sample_size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a deterministic sample of bills, stratified by year and origin, for manual review.

    Bills are ranked by a hash of their key, so the result does not depend on row order. `weight`
    is the number of bills that each sampled bill represents.
    """
    strata_cols = ["anio", "exp_origin"]
    keys = bills.select(
        "expediente", key_year().alias("anio"), key_origin().alias("exp_origin")
    )
    hash_order = [F.xxhash64("expediente", F.lit(seed)), "expediente"]
    sample = top_n_per_group(keys, strata_cols, hash_order, sample_size, "draw_no")
    stratum_sizes = keys.groupBy(strata_cols).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return lookup(sample, stratum_sizes, *strata_cols).select(
        *strata_cols, "draw_no", "expediente", "stratum_size", weight.alias("weight")
    )


def bill_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `roll_up_bills` on the bills in `data_dir`."""
    return roll_up_bills(read_table(spark, data_dir, "bills"))


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `audit_children` on the bills and child tables in `data_dir`."""
    bills = read_table(spark, data_dir, "bills")
    return audit_children(bills, read_child_tables(spark, data_dir))


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reconcile_files` on the record files and bills in `data_dir`."""
    bills = read_table(spark, data_dir, "bills")
    return reconcile_files(read_record_files(spark, data_dir), bills)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `draw_sample` on the bills in `data_dir`."""
    return draw_sample(read_table(spark, data_dir, "bills"))
