"""Monetary sums and means that do not depend on row order or partitioning.

Summing doubles accumulates rounding error, which is enough to misclassify a customer as
"above average" or to round half a cent the wrong way. Amounts are therefore summed as integer cents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    rint,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

# Below this limit, a double times 100 rounds to the correct cents. Larger amounts are cast to decimal first.
PLAIN_AMOUNT_LIMIT = 1e13
# Cents are summed in three parts of this many bits. Each sum fits in 64 bits for trillions of rows,
# and integer sums are much faster than a decimal sum.
PART_BITS = 21


def amount_difference(after: Column, before: Column) -> Column:
    """Return ``after - before`` to the cent, treating null as 0."""
    after_cents, before_cents = (
        coalesce(rint(amount * 100), lit(0)) for amount in (after, before)
    )
    return (after_cents - before_cents) / 100


@dataclass(frozen=True)
class AmountAggregates:
    """Aggregate expressions for a group's non-null amounts.

    ``rest`` is the residual that 64-bit integer cents cannot hold: fractions of a cent, and single amounts
    beyond 9e16. Results are exact when it is zero and have floating-point precision otherwise.
    """

    PACKED_TYPE: ClassVar[str] = (
        "struct<cents: decimal(30,0), rest: double, count: bigint>"
    )

    cents: Column
    rest: Column
    count: Column
    lowest: Column | None = None

    @classmethod
    def of(cls, amount: Column | str) -> AmountAggregates:
        amount = col(amount) if isinstance(amount, str) else amount
        is_below_limit = F.abs(amount) < PLAIN_AMOUNT_LIMIT
        cents_via_decimal = (amount.try_cast("decimal(19,2)") * 100).try_cast("long")
        cents = when(is_below_limit, rint(amount * 100).cast("long")).otherwise(
            cents_via_decimal
        )
        residual = (
            when(is_below_limit, amount - cents / 100)
            .when(cents.isNull(), amount)
            .otherwise(0.0)
        )
        low, middle = (
            F.sum(shiftright(cents, shift).bitwiseAND(2**PART_BITS - 1))
            for shift in (0, PART_BITS)
        )
        high = F.sum(shiftright(cents, 2 * PART_BITS)).cast("decimal(20,0)")
        total = ((high * 2**PART_BITS + middle) * 2**PART_BITS + low).cast(
            "decimal(30,0)"
        )
        return cls(zeroifnull(total), F.sum(residual), F.count(amount), F.min(amount))

    @classmethod
    def merge(cls, column: str, weight: Column | int = 1) -> AmountAggregates:
        """Merge packed partial aggregates. A weight of -1 subtracts an aggregate."""
        return cls(
            *(
                F.sum(col(column)[field] * weight)
                for field in ("cents", "rest", "count")
            )
        )

    def pack(self) -> Column:
        """Pack the aggregates into one struct column, for storage or a later merge."""
        return struct(self.cents, self.rest, self.count).cast(self.PACKED_TYPE)

    def total(self) -> Column:
        """Return the sum, or 0 if there are no amounts."""
        return coalesce(self.cents.cast("double") / 100 + self.rest, lit(0.0))

    def mean(self) -> Column:
        """Return the mean, or null if there are no amounts."""
        return try_divide(self.cents.cast("double"), self.count) / 100 + try_divide(
            self.rest, self.count
        )

    def rounded_mean(self) -> Column:
        """Return the mean to the cent, rounding half away from zero."""
        rounding_offset = when(self.cents < 0, -self.count).otherwise(self.count)
        exact = (
            call_function("div", 2 * self.cents + rounding_offset, 2 * self.count) / 100
        )
        return when(self._is_exact(), exact).otherwise(F.round(self.mean(), 2))

    def mean_cutoff(self) -> Column:
        """Return the mean floored to the cent, a threshold that an amount exceeds exactly when it exceeds the mean."""
        floored_cents = call_function(
            "div", self.cents - pmod(self.cents, self.count), self.count
        )
        exact = (floored_cents.cast("decimal(20,0)") / 100).cast("double")
        return when(self._is_exact(), exact).otherwise(
            greatest(self.mean(), lit(self.lowest))
        )

    def _is_exact(self) -> Column:
        return (self.rest == 0) & (self.count > 0)
