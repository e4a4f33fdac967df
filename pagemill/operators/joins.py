"""Lookup joins and join hints for wide rows and skewed keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With two or three numeric columns, this many rows make a hash table of a few hundred MB.
MAX_BROADCAST_ROWS = 5_000_000
# The equivalent size limit for rows of any width, and the hash table overhead per row.
MAX_BROADCAST_BYTES = 256 << 20
_ROW_OVERHEAD_BYTES = 64
# Each running task of a shuffled hash join holds its own hash table in memory.
_ROWS_PER_HASH_TABLE = 1_000_000


def lookup(
    rows: DataFrame, facts: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `facts`, which has few rows per key, letting skewed keys split across tasks.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle
    and no later step relies on the join's partitioning. That rules out the cases that need it most:
    when `facts` or the result is aggregated by the join key. Wrapping the key in a struct forces
    separate shuffles for the join. It also makes the join null-safe: null keys match each other.
    """
    key = F.struct(*keys)
    keyed_facts = facts.select(
        key.alias("_key"), *(name for name in facts.columns if name not in keys)
    )
    return rows.join(keyed_facts, key == F.col("_key"), how).drop("_key")


def broadcast_if_few(narrow: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if within the row limit, to avoid shuffling the other side."""
    return F.broadcast(narrow) if n_rows <= MAX_BROADCAST_ROWS else narrow


def broadcast_if_small(rows: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Broadcast `rows` if within the size limit, assuming at most `row_bytes` of data per row."""
    can_broadcast = n_rows * (row_bytes + _ROW_OVERHEAD_BYTES) <= MAX_BROADCAST_BYTES
    return F.broadcast(rows) if can_broadcast else rows


def in_hash_tables(narrow: DataFrame, n_rows: int, key: Column | str) -> DataFrame:
    """Hint a shuffled hash join with `narrow` as the build side, to avoid sorting the other side.

    The hash tables cannot spill, so the partition count is increased if the row count requires it.
    """
    n_partitions = math.ceil(n_rows / _ROWS_PER_HASH_TABLE)
    if n_partitions > int(narrow.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        narrow = narrow.repartition(n_partitions, key)
    return narrow.hint("shuffle_hash")
