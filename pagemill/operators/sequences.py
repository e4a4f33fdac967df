"""Skew-tolerant window calculations over groups that may be too large for one task.

A standard window sends a whole group to one task. Here the rows are range-partitioned into *slices*
of roughly equal size regardless of group boundaries, so a large group spans many partitions. The
window runs within each partition. Only groups at partition boundaries are then aggregated, and
their carry-over values are broadcast. That is at most one row per partition, and the data itself
is not shuffled again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from pagemill.operators.joins import lookup
from pagemill.workspace import materialize


@dataclass(frozen=True)
class GroupOrder:
    """Window operations over rows grouped by `keys` and sorted by `order`.

    `n_slices` is the number of range partitions; Spark chooses it if omitted.
    """

    keys: Sequence[str]
    order: Sequence[str]
    n_slices: int | None = None

    def running_total(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the group's cumulative sum of the non-null `value`, including the current row."""
        running_sum = F.sum(value).over(_cumulative_window(self._within))
        local_df = materialize(self._slice(df).withColumn(name, running_sum))
        totals = self._at_cuts(local_df).agg(F.sum(value).alias("_total"))
        offset = F.sum("_total").over(_cumulative_window(self._across, -1))
        return self._carry(
            local_df, totals, offset, name, F.col(name) + F.zeroifnull("_carried")
        )

    def position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(df, F.lit(1), name)

    def previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the lag of the non-null `value`; the result is null on a group's first row."""
        return self._neighbour(df, value, name, F.lag, F.max_by)

    def following(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the lead of the non-null `value`; the result is null on a group's last row."""
        return self._neighbour(df, value, name, F.lead, F.min_by)

    def latest(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Forward-fill the last non-null `value` within each group, as an as-of join would."""
        last_value = F.last(value, ignorenulls=True).over(
            _cumulative_window(self._within)
        )
        local_df = materialize(self._slice(df).withColumn(name, last_value))
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        summary = self._at_cuts(local_df).agg(F.max_by(value, sort_key).alias("_edge"))
        carry = F.last("_edge", ignorenulls=True).over(
            _cumulative_window(self._across, -1)
        )
        return self._carry(local_df, summary, carry, name, F.coalesce(name, "_carried"))

    def spell_number(self, df: DataFrame, value_col: str, name: str) -> DataFrame:
        """Number each group's runs of equal, non-null values from 1 (gaps and islands)."""
        is_run_start = ~F.equal_null(value_col, F.lag(value_col).over(self._within))
        local_run_number = F.count_if(is_run_start).over(
            _cumulative_window(self._within)
        )
        local_df = materialize(self._slice(df).withColumn(name, local_run_number))
        summary = self._at_cuts(local_df).agg(
            F.min_by(value_col, name).alias("_first"),
            F.max_by(value_col, name).alias("_last"),
            F.max(name).alias("_spells"),
        )
        # A run that spans a partition boundary has been counted in both partitions.
        continues_run = F.col("_first") == F.lag("_last").over(self._across)
        n_prior_runs = F.sum("_spells").over(_cumulative_window(self._across, -1))
        offset = n_prior_runs - F.count_if(continues_run).over(
            _cumulative_window(self._across)
        )
        run_number = (F.col(name) + F.zeroifnull("_carried")).cast("int")
        return self._carry(local_df, summary, offset, name, run_number)

    def _neighbour(
        self,
        df: DataFrame,
        value: Column,
        name: str,
        shift: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        local_df = materialize(
            self._slice(df).withColumn(name, shift(value).over(self._within))
        )
        boundary = boundary_agg(value, F.struct(*self.order)).alias("_edge")
        summary = self._at_cuts(local_df).agg(boundary)
        carry = shift("_edge").over(self._across)
        return self._carry(local_df, summary, carry, name, F.coalesce(name, "_carried"))

    def _slice(self, df: DataFrame) -> DataFrame:
        partition_args = [self.n_slices] if self.n_slices else []
        partitioned = df.repartitionByRange(*partition_args, *self.keys, *self.order)
        return partitioned.withColumn("_slice", F.spark_partition_id())

    def _at_cuts(self, local_df: DataFrame) -> GroupedData:
        """Group rows by key and partition, keeping only keys that come first in some partition.

        No other key can span multiple partitions.
        """
        if self.keys:
            key = F.struct(*self.keys)
            first_keys = (
                local_df.groupBy("_slice")
                .agg(F.min(key).alias("_opening"))
                .select("_opening")
            )
            local_df = local_df.join(
                F.broadcast(first_keys), key == F.col("_opening"), "left_semi"
            )
        return local_df.groupBy(self._parts)

    def _carry(
        self,
        local_df: DataFrame,
        summary: DataFrame,
        carry: Column,
        name: str,
        result: Column,
    ) -> DataFrame:
        # Only groups spanning a boundary have a carry-over value: at most one row per partition.
        carry_df = summary.select(*self._parts, carry.alias("_carried")).dropna(
            subset="_carried"
        )
        joined = lookup(local_df, F.broadcast(carry_df), *self._parts, how="left")
        return joined.withColumn(name, result).drop("_slice", "_carried")

    @property
    def _parts(self) -> list[str]:
        return [*self.keys, "_slice"]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._parts).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


def _cumulative_window(window: WindowSpec, offset: int = 0) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
