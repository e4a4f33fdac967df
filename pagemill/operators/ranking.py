"""Select the first, last or top N rows of each group.

Each task applies the limit before the shuffle, so a skewed group does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit before the shuffle for `n` up to 1,000, its window group limit threshold.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group."""
    return first_per_group(df, keys, [F.desc(column) for column in order_by])
