"""Discretize attributes into bins and count the rows and positive labels in each bin."""

import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, when

from ledgerlight.functions.bands import value_band

NUMERIC_BINS = 10
# Minimum fraction of rows for a category to get its own bin. Rarer categories are pooled into one bin.
MIN_CATEGORY_SHARE = 0.005


class Bin(NamedTuple):
    """An attribute bin: either one ``category`` or the numeric interval (previous ``up_to``, ``up_to``].

    If neither field is set, the bin holds null values or, when ``is_pooled`` is true, all categories
    that have no bin of their own.
    """

    attribute: str
    up_to: float | None
    category: str | None
    rows: int
    positives: int
    is_pooled: bool = False
    points: float = 0.0

    def admits(self, value: Column) -> Column:
        if self.up_to is not None:
            return value <= self.up_to
        if self.category is not None:
            return value == self.category
        return value.isNotNull() if self.is_pooled else value.isNull()


def fit_bins(
    labeled_df: DataFrame,
    label_col: str,
    attributes: Sequence[str],
    n_rows: int,
    n_bins: int,
) -> list[list[Bin]]:
    """Compute the bins for each attribute in one scan. The input must have ``n_rows`` rows, labeled 0 or 1.

    Numeric attributes get ``n_bins`` approximately equal-frequency bins, or fewer when values tie.
    Bin edges come from bounded-size histograms, so they do not depend on row order.
    """
    dtypes = dict(labeled_df.dtypes)
    structs = array(
        *(
            _attribute_struct(index, name, dtypes[name] == "string")
            for index, name in enumerate(attributes)
        )
    )
    is_rare = col("category").isNotNull() & (col("rows") < n_rows * MIN_CATEGORY_SHARE)
    histogram_df = (
        labeled_df.select(label_col, inline(structs))
        .groupBy("place", "category", value_band("number"))
        .agg(
            F.max("number").alias("up_to"),
            count("*").alias("rows"),
            F.sum(label_col).alias("positives"),
        )
        .groupBy("place", is_rare, "up_to", when(~is_rare, col("category")))
        .agg(F.sum("rows"), F.sum("positives"))
    )
    fine_bins = [
        Bin(attributes[index], *fields, is_pooled)
        for index, is_pooled, *fields in histogram_df.collect()
    ]
    return [_merge_bins(bins, n_bins) for bins in group_bins_by_attribute(fine_bins)]


def group_bins_by_attribute(bins: Sequence[Bin]) -> list[list[Bin]]:
    """Return one list of bins per attribute, with numeric bins in ascending order and the pooled bin last."""
    sorted_bins = sorted(
        bins,
        key=lambda bin_: (
            bin_.attribute,
            bin_.is_pooled,
            bin_.up_to or 0.0,
            bin_.category or "",
        ),
    )
    return [
        list(group)
        for _, group in groupby(sorted_bins, key=lambda bin_: bin_.attribute)
    ]


def points_for(bins: Sequence[Bin]) -> Column:
    """Build an expression that maps each value to its bin's points, or to 0 if no bin matches."""
    value = col(bins[0].attribute)
    points = when(bins[0].admits(value), bins[0].points)
    for bin_ in bins[1:]:
        points = points.when(bin_.admits(value), bin_.points)
    return points.otherwise(0.0)


def _attribute_struct(index: int, name: str, is_categorical: bool) -> Column:
    number_expr, category_expr = ("NULL", name) if is_categorical else (name, "NULL")
    return expr(
        f"struct({index} AS place, double({number_expr}) AS number, string({category_expr}) AS category)"
    )


def _merge_bins(bins: list[Bin], n_bins: int) -> list[Bin]:
    """Merge sorted histogram bands into quantile bins by their midpoint rank. The last bin has no upper bound."""
    bands = [bin_ for bin_ in bins if bin_.up_to is not None]
    total_rows = sum(band.rows for band in bands)
    cumulative_rows = 0
    merged: dict[int, Bin] = {}
    for band in bands:
        bin_index = int((cumulative_rows + band.rows / 2) * n_bins / total_rows)
        cumulative_rows += band.rows
        current_bin = merged.get(bin_index, band._replace(rows=0, positives=0))
        merged[bin_index] = band._replace(
            up_to=math.inf if cumulative_rows == total_rows else band.up_to,
            rows=current_bin.rows + band.rows,
            positives=current_bin.positives + band.positives,
        )
    return [*merged.values(), *(bin_ for bin_ in bins if bin_.up_to is None)]
