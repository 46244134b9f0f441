"""Ordered window functions for large or skewed groups.

A regular window sorts each group in one task, which stalls when one customer, check or topic partition holds a third
of all rows. ``SplitWindow`` splits such groups into consecutive chunks, evaluates the window within each chunk, and
combines the result with a carry value computed from one-row summaries of the other chunks. The results are exact.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from cupel.operators.ranges import Ranges
from cupel.session import shuffle_partitions

# Minimum target chunk size and maximum number of chunks to plan.
PIECE_ROWS = 50_000
_MAX_SPLITS = 16_384


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class WindowFunction(ABC):
    """A function over a group's ordered rows that can be computed chunk by chunk."""

    value: Column | str

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one chunk that the other chunks need."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return a chunk's carry value, computed from the chunk summaries in its group."""

    @abstractmethod
    def result(self, row_window: WindowSpec, carry_value: Column) -> Column:
        """Return the final value for a row. ``carry_value`` is null if the row's group was not split."""


class Lag(WindowFunction):
    """The previous row's value; null for a group's first row."""

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)

    def result(self, row_window: WindowSpec, carry_value: Column) -> Column:
        return when(
            lag(lit(True)).over(row_window), lag(self.value).over(row_window)
        ).otherwise(carry_value)


class Lead(WindowFunction):
    """The next row's value; null for a group's last row."""

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def result(self, row_window: WindowSpec, carry_value: Column) -> Column:
        return when(
            lead(lit(True)).over(row_window), lead(self.value).over(row_window)
        ).otherwise(carry_value)


class RunningSum(WindowFunction):
    """The sum of a non-null column up to and including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(summary_window))

    def result(self, row_window: WindowSpec, carry_value: Column) -> Column:
        return F.sum(self.value).over(_cumulative_frame(row_window)) + coalesce(
            carry_value, lit(0)
        )


class RunningMax(WindowFunction):
    """The maximum non-null value up to and including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(_preceding_frame(summary_window))

    def result(self, row_window: WindowSpec, carry_value: Column) -> Column:
        return greatest(
            F.max(self.value).over(_cumulative_frame(row_window)), carry_value
        )


class GroupSum(WindowFunction):
    """The sum of a column over the current row's entire group."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(summary_window))

    def result(self, row_window: WindowSpec, carry_value: Column) -> Column:
        return coalesce(
            carry_value, F.sum(self.value).over(_unbounded_frame(row_window))
        )


class SplitWindow:
    """A window partitioned by ``keys`` and sorted by ``order_by``, which must be unique within each group.

    Chunk boundaries are computed once from ``reference_df``: any cheap DataFrame with these columns and roughly the
    same distribution as the data to be processed. With no keys, the whole table is one group.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        group_hash = xxhash64(lit(0), *keys)
        range_key = struct(group_hash.alias("_group"), *order_by)

        row_count = reference_df.count()
        num_chunks = min(
            math.ceil(row_count / PIECE_ROWS),
            4 * shuffle_partitions(reference_df.sparkSession),
            _MAX_SPLITS,
        )
        self._ranges = (
            Ranges.of(reference_df, range_key, num_chunks, row_count)
            if num_chunks > 1
            else None
        )
        # A group that contains no boundary lies between two adjacent boundaries, so it fits in one chunk.
        self._is_split = group_hash.isin(
            sorted({boundary["_group"] for boundary in self._ranges.cuts})
            if self._ranges
            else []
        )

    def add(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column for each named window function."""
        chunked = df.withColumn("_piece", lit(0))
        carry_values = dict.fromkeys(functions, lit(None))
        if self._ranges:
            chunked = self._ranges.numbered(df, "_piece")
            join_condition = [
                col(name).eqNullSafe(col("_for")[name])
                for name in (*self._keys, "_piece")
            ]
            # Safe to broadcast: there are at most two rows per boundary, regardless of table size.
            chunked = chunked.join(
                broadcast(self._carries(chunked, functions)), join_condition, "left"
            )
            carry_values = {name: col("_carried")[name] for name in functions}

        row_window = Window.partitionBy(*self._keys, "_piece").orderBy(*self._order)
        results = [
            function.result(row_window, carry_values[name]).alias(name)
            for name, function in functions.items()
        ]
        return chunked.select(*df.columns, *results)

    def _carries(
        self, chunked: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self._order)
        summaries = (
            chunked.filter(self._is_split)
            .groupBy(*self._keys, "_piece")
            .agg(
                *[
                    function.summary(sort_key).alias(name)
                    for name, function in functions.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self._keys).orderBy("_piece")
        carry_values = [
            function.carry(col(name), summary_window).alias(name)
            for name, function in functions.items()
        ]
        return summaries.select(
            struct(*self._keys, "_piece").alias("_for"),
            struct(*carry_values).alias("_carried"),
        )
