"""Global minimums, maximums and averages that KPIs compare individual customers against."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from ledgerlight.functions.money import AmountAggregates

AGGREGATES: dict[str, Callable[[], Column]] = {
    "lowest_score": lambda: F.min("creditscore"),
    "highest_score": lambda: F.max("creditscore"),
    "average_score": lambda: avg("creditscore"),
    "lowest_balance": lambda: F.min("balance"),
    "highest_balance": lambda: F.max("balance"),
    "average_balance": lambda: AmountAggregates.of("balance").mean_cutoff(),
    "lowest_age": lambda: F.min("age"),
    "highest_age": lambda: F.max("age"),
    "longest_tenure": lambda: F.max("tenure"),
    "average_tenure_in_whole_years": lambda: avg("tenure").cast("long"),
}


@dataclass(frozen=True)
class GlobalAggregates:
    """Exposes each of ``AGGREGATES`` over a table as a column expression, looked up by name.

    These are scalar subqueries, so building a KPI triggers no job and Spark merges a KPI's subqueries
    into one scan. Use :meth:`measured` to share that scan across multiple KPIs.
    """

    silver: DataFrame
    values: Row | None = None

    @classmethod
    def measured(cls, silver: DataFrame, *extra_aggs: Column) -> GlobalAggregates:
        """Eagerly compute all global aggregates in one scan, so query plans use them as literals.

        ``extra_aggs`` are computed in the same scan and are available by name in ``values``.
        """
        return cls(
            silver,
            silver.agg(
                *(build().alias(name) for name, build in AGGREGATES.items()),
                *extra_aggs,
            ).first(),
        )

    def __getitem__(self, name: str) -> Column:
        if self.values is not None:
            return lit(self.values[name])
        return self.silver.agg(AGGREGATES[name]().alias(name)).scalar()
