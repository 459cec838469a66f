"""Nested balance tiers (head/tail breaks): each tier holds the balances above the previous tier's mean.

A naive implementation needs one scan for each of dozens of tiers. Instead, all tiers are derived from
one histogram. If a mean falls inside a bin, another scan subdivides that bin along with the bins
expected to contain later means. A few single-column scans are enough to compute every tier exactly.
"""

from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerlight.functions.bands import value_band
from ledgerlight.functions.money import AmountAggregates
from ledgerlight.sources.figures import create_literal_df

BINS_PER_SPLIT = 1000
TIER_SCHEMA = "tier int, customers bigint, min_balance double, mean_balance double, total_balance double"


class _Bin(NamedTuple):
    """A histogram bin whose inclusive bounds, ``lowest`` and ``highest``, are observed values. Bins do not overlap."""

    lowest: Fraction
    highest: Fraction
    rows: int
    total: Fraction


def balance_tiers(silver: DataFrame) -> DataFrame:
    """Return one row per tier, from tier 0 (all balances) to the tier containing only the maximum balance."""
    balances = silver.select("balance")
    bins = sorted(_build_histogram(balances, value_band("balance")))
    tiers, bins_to_split = _compute_tiers(bins)
    while bins_to_split:
        unchanged_bins = [bin_ for bin_ in bins if bin_ not in bins_to_split]
        bins = sorted(
            unchanged_bins + _build_histogram(balances, _sub_bin_index(bins_to_split))
        )
        tiers, bins_to_split = _compute_tiers(bins)
    return create_literal_df(silver.sparkSession, tiers, TIER_SCHEMA)


def _compute_tiers(bins: list[_Bin]) -> tuple[list[tuple], list[_Bin]]:
    """Return the tiers and the bins that straddle a tier mean. The tiers are exact if there are no such bins."""
    if not bins:
        return [], []
    suffix_counts = list(accumulate((bin_.rows for bin_ in reversed(bins)), initial=0))[
        ::-1
    ]
    suffix_totals = list(
        accumulate((bin_.total for bin_ in reversed(bins)), initial=0)
    )[::-1]
    tiers, bins_to_split = [], []
    start = 0
    row_count = suffix_counts[0]
    total = suffix_totals[0]
    while True:
        mean = total / row_count
        tiers.append(
            (
                len(tiers),
                row_count,
                float(bins[start].lowest),
                float(mean),
                float(total),
            )
        )
        start = bisect_right(bins, mean, lo=start, key=lambda bin_: bin_.highest)
        if start == len(bins) or bins[start] in bins_to_split:
            return tiers, bins_to_split
        bin_, row_count, total = bins[start], suffix_counts[start], suffix_totals[start]
        if bin_.lowest <= mean:
            bins_to_split.append(bin_)
            rows_above = bin_.rows * float(
                (bin_.highest - mean) / (bin_.highest - bin_.lowest)
            )
            row_count = suffix_counts[start + 1] + max(rows_above, 1.0)
            total = (
                suffix_totals[start + 1]
                + max(rows_above, 1.0) * float(mean + bin_.highest) / 2
            )


def _sub_bin_index(bins: list[_Bin]) -> Column:
    """Return each balance's equal-width sub-bin index, or null if it falls outside ``bins``."""
    cases = (
        f"WHEN balance BETWEEN {low}D AND {high}D "
        f"THEN {i * (BINS_PER_SPLIT + 2)} + width_bucket(balance, {low}D, {high}D, {BINS_PER_SPLIT})"
        for i, (low, high) in enumerate(
            (float(bin_.lowest), float(bin_.highest)) for bin_ in bins
        )
    )
    return expr(f"CASE {' '.join(cases)} END")


def _build_histogram(balances: DataFrame, bin_index: Column) -> list[_Bin]:
    """Collect one bin per index. The number of bands and sub-bins is bounded regardless of table size."""
    bin_stats = (
        balances.groupBy(bin_index.alias("cell"))
        .agg(
            F.min("balance").alias("low"),
            F.max("balance").alias("high"),
            AmountAggregates.of("balance").pack().alias("tally"),
        )
        .where(col("cell").isNotNull())
    )
    return [_build_bin(row) for row in bin_stats.collect()]


def _build_bin(stats: Row) -> _Bin:
    lowest = Fraction(str(stats.low))
    highest = Fraction(str(stats.high))
    cents, remainder, row_count = stats.tally
    # Fractional cents are summed as floats. Clamp the total so rounding error cannot push the mean to the bin edge.
    min_total = lowest * (row_count - 1) + highest
    max_total = highest * (row_count - 1) + lowest
    return _Bin(
        lowest,
        highest,
        row_count,
        min(max(Fraction(cents) / 100 + Fraction(remainder), min_total), max_total),
    )
