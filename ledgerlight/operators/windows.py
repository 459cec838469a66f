"""Window functions that can be computed slice by slice, for groups too large for one task.

:class:`ledgerlight.operators.skew.SkewSplitRows` runs them. Each function first produces partial
results within each slice. Every slice is then aggregated to one summary row, and a window over these
rows computes the carry: the other slices' contribution, which is combined with the partial results.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    rank,
    struct,
    when,
)


class SlicedWindow(ABC):
    @abstractmethod
    def within(self, window: WindowSpec, order_cols: Sequence[str]) -> Column:
        """Compute the partial result within one slice. For an unsliced group, this is the final result."""

    @abstractmethod
    def summary(self, partial: Column, order_cols: Sequence[str]) -> Column:
        """Aggregate one slice into the state that the other slices need."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the summaries of the other slices in its group."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Combine the partial result and the carry into the result over the whole group."""


@dataclass(frozen=True)
class Lag(SlicedWindow):
    """The previous row's value. Values must be non-null; wrap nullable values in a struct."""

    value: Column | str

    def within(self, window, order_cols):
        return lag(self.value).over(window.orderBy(*order_cols))

    def summary(self, partial, order_cols):
        return max_by(self.value, struct(*order_cols))

    def carry(self, summary, summary_window):
        return lag(summary).over(summary_window)

    def combine(self, partial, carry):
        return coalesce(partial, carry)


@dataclass(frozen=True)
class Lead(SlicedWindow):
    """The next row's value. Values must be non-null; wrap nullable values in a struct."""

    value: Column | str

    def within(self, window, order_cols):
        return lead(self.value).over(window.orderBy(*order_cols))

    def summary(self, partial, order_cols):
        return min_by(self.value, struct(*order_cols))

    def carry(self, summary, summary_window):
        return lead(summary).over(summary_window)

    def combine(self, partial, carry):
        return coalesce(partial, carry)


@dataclass(frozen=True)
class RunningCount(SlicedWindow):
    """The cumulative count of rows that meet the condition, including the current row."""

    condition: Column

    def within(self, window, order_cols):
        running_window = window.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return count_if(self.condition).over(running_window)

    def summary(self, partial, order_cols):
        return count_if(self.condition)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(summary_window) - summary

    def combine(self, partial, carry):
        return partial + carry


@dataclass(frozen=True)
class GroupSum(SlicedWindow):
    """The sum of the value over the whole group, or null if all values are null."""

    value: Column | str

    def within(self, window, order_cols):
        return F.sum(self.value).over(window)

    def summary(self, partial, order_cols):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def combine(self, partial, carry):
        return carry


@dataclass(frozen=True)
class Rank(SlicedWindow):
    """The rank within the group: one plus the number of rows with a lower value.

    The column must be the first sort column and contain no nulls. Ties may span multiple slices.
    """

    column: str

    def within(self, window, order_cols):
        return rank().over(window.orderBy(self.column)).cast("long")

    def summary(self, partial, order_cols):
        return struct(
            count("*").alias("rows"),
            F.max(self.column).alias("last_value"),
            F.max(partial).alias("last_rank"),
        )

    def carry(self, summary, summary_window):
        row_offset = F.sum(summary["rows"]).over(summary_window) - summary["rows"]
        prev_last_value = lag(summary["last_value"]).over(summary_window)
        new_value_rank = when(
            ~prev_last_value.eqNullSafe(summary["last_value"]),
            row_offset + summary["last_rank"],
        )
        prev_last_rank = F.max(new_value_rank).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return struct(
            row_offset.alias("rows_before"),
            prev_last_value.alias("open_value"),
            prev_last_rank.alias("open_rank"),
        )

    def combine(self, partial, carry):
        continues_tie = col(self.column) == carry["open_value"]
        return when(continues_tie, carry["open_rank"]).otherwise(
            carry["rows_before"] + partial
        )
