"""Mergeable quantile sketches stored as DataFrames, based on DDSketch (Masson et al., 2019).

A sketch counts a group's non-negative values in buckets of geometrically increasing width. It has a
bounded number of rows and is accurate to within `RELATIVE_ERROR`. Sketches are merged by summing
counts, so merge order does not affect the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values are treated as zero and assigned to the null bucket.
_MIN_VALUE = 1e-6


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the non-null values per group and bucket, returning `keys`, `bucket` and the count `n`."""
    bucket = F.when(
        F.col(value_col) >= _MIN_VALUE,
        F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    buckets = df.dropna(subset=value_col).groupBy(*keys, bucket.alias("bucket"))
    return buckets.agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's value count `n` and one column per named quantile."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )
    bucket_value = F.zeroifnull(
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR)
    )
    quantile_exprs = (
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    cumulative = sketches.withColumn("reached", cumulative_fraction)
    return cumulative.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_exprs)
