"""Scorecard model: each attribute bin is assigned points, which sum to the log odds of the positive class.

Banks use scorecards because they are auditable. The model is stored as a small table, and scoring is a
single column expression, so it needs only one scan and also works on streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, lit

from ledgerlight.functions.customers import is_valid_flag
from ledgerlight.models.bins import (
    NUMERIC_BINS,
    Bin,
    group_bins_by_attribute,
    fit_bins,
    points_for,
)
from ledgerlight.models.regression import fit_logistic, log_odds
from ledgerlight.sources.figures import create_literal_df

SCORECARD_SCHEMA = """
    attribute string, up_to double, category string, rows bigint, positives bigint, is_pooled boolean, points double
"""
# Attribute name of the row that stores the base points (the intercept).
BASE_ATTRIBUTE = "(base)"
# Pseudo-count added to each bin at the base rate, to shrink the weights of small bins toward zero.
PRIOR_ROWS = 30
# An attribute is selected if its chi-square statistic is this many standard deviations above the null mean.
MIN_Z_SCORE = 2.0
SCALE_TOLERANCE = 0.1


@dataclass(frozen=True)
class Scorecard:
    base: Bin
    bins: tuple[Bin, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        attributes: Sequence[str],
        n_bins: int = NUMERIC_BINS,
    ) -> Scorecard:
        """Fit on all records with a valid label, using up to ``n_bins`` quantile bins per numeric attribute.

        Each bin gets its weight of evidence (WoE), its univariate contribution to the log odds. A logistic
        regression then scales each attribute's weights to account for correlation between attributes.
        """
        labeled_df = df.where(is_valid_flag(label_col))
        n_rows, n_positives = labeled_df.agg(
            count("*"), count_if(col(label_col) == 1)
        ).first()
        # Smoothing keeps the log odds finite when the input is empty or has only one class.
        base = Bin(
            BASE_ATTRIBUTE,
            None,
            None,
            n_rows,
            n_positives,
            points=log_odds((n_positives + 1e-3) / (n_rows + 2e-3)),
        )
        if n_positives in (0, n_rows):
            return cls(base)
        base_rate = n_positives / n_rows
        woe_bins = [
            [_with_points(bin_, _weight_of_evidence(bin_, base_rate)) for bin_ in bins]
            for bins in fit_bins(labeled_df, label_col, attributes, n_rows, n_bins)
            if _is_significant(bins, base_rate)
        ]
        if not woe_bins:
            return cls(base)
        features = [points_for(bins) for bins in woe_bins]
        initial_weights = [base.points] + [1.0] * len(woe_bins)
        intercept, *scales = fit_logistic(
            labeled_df,
            label_col,
            features,
            initial_weights,
            0.5 / n_rows,
            SCALE_TOLERANCE,
        )
        scaled_bins = (
            _with_points(bin_, bin_.points * scale)
            for bins, scale in zip(woe_bins, scales)
            for bin_ in bins
        )
        return cls(_with_points(base, intercept), tuple(scaled_bins))

    @classmethod
    def from_frame(cls, df: DataFrame) -> Scorecard:
        """Load a scorecard from the output of :meth:`to_frame`. Collects at most a few hundred rows."""
        bins = [Bin(*row) for row in df.select(*Bin._fields).collect()]
        (base,) = (bin_ for bin_ in bins if bin_.attribute == BASE_ATTRIBUTE)
        return cls(
            base, tuple(bin_ for bin_ in bins if bin_.attribute != BASE_ATTRIBUTE)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark, [self.base, *self.bins], SCORECARD_SCHEMA
        ).coalesce(1)

    def probability(self) -> Column:
        """Return the positive-class probability. It is never null: unseen categories are treated as rare."""
        points = sum(
            map(points_for, group_bins_by_attribute(self.bins)), lit(self.base.points)
        )
        return 1 / (1 + exp(-points))


def _with_points(bin_: Bin, points: float) -> Bin:
    """Return the bin with ``points`` set, rounded so the scorecard does not depend on summation order."""
    return bin_._replace(points=round(points, 6))


def _weight_of_evidence(bin_: Bin, base_rate: float) -> float:
    return log_odds(
        (bin_.positives + PRIOR_ROWS * base_rate) / (bin_.rows + PRIOR_ROWS)
    ) - log_odds(base_rate)


def _is_significant(bins: Sequence[Bin], base_rate: float) -> bool:
    chi_square = sum(
        (bin_.positives - base_rate * bin_.rows) ** 2 / bin_.rows for bin_ in bins
    ) / (base_rate * (1 - base_rate))
    degrees_of_freedom = max(len(bins) - 1, 1)
    return chi_square > degrees_of_freedom + MIN_Z_SCORE * math.sqrt(
        2 * degrees_of_freedom
    )
