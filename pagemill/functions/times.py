"""TIMESTAMP_NTZ arithmetic. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return the exact number of seconds since the Unix epoch."""
    return seconds_between(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(timestamp_col)
    )


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(epoch_seconds(timestamp_col) / bucket_seconds).cast("bigint")


def month_start(timestamp_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp_col), "month")
