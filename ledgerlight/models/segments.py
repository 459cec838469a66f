"""Segment customers by age, credit score, tenure, product count, balance and salary.

Runs k-means on z-scores, with one aggregation over all records per iteration. With good initial
centroids, a few iterations are enough. Spark ML's k-means does not accept initial centroids, and needs
dozens of passes and a cached copy of the table for every restart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
)

from ledgerlight.models.features import standardize_columns
from ledgerlight.models.seeding import init_centroids
from ledgerlight.schema import NUMERIC_COLUMNS
from ledgerlight.sources.scratch import pin

N_SEGMENTS = 6
# K-means has converged when at most this fraction of records would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.025
MAX_ITERATIONS = 100
Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in NUMERIC_COLUMNS)

Centroids = list[Sequence[float]]


def segment_customers(bronze_df: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return one row per distinct record, with its ``NUMERIC_COLUMNS`` and a zero-based ``segment``.

    Every segment is non-empty if the data has at least ``n_segments`` distinct feature vectors.
    """
    records_df = pin(
        bronze_df.select("rownumber", "customerid", *NUMERIC_COLUMNS).distinct()
    )
    features_df = records_df.withColumns(
        dict(zip(Z_SCORE_COLUMNS, standardize_columns(records_df, NUMERIC_COLUMNS)))
    )
    centroids = init_centroids(features_df, Z_SCORE_COLUMNS, n_segments)
    if not centroids:
        return records_df.withColumn("segment", lit(0))
    return _with_nearest_centroid(
        features_df, _fit_centroids(features_df, centroids, n_segments)
    ).drop(*Z_SCORE_COLUMNS)


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return the customer count and attribute means for each segment."""
    means = (avg(name).alias(f"mean_{name}") for name in NUMERIC_COLUMNS)
    return segmented_df.groupBy("segment").agg(count("*").alias("customers"), *means)


def _fit_centroids(
    features_df: DataFrame, centroids: Centroids, n_segments: int
) -> Centroids:
    """Update the centroids until convergence, splitting clusters while there are fewer than ``n_segments``."""
    means, _ = _update_centroids(features_df, centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        if len(means) < n_segments:
            split_centroids = _split_one_cluster(features_df, centroids, means)
            if split_centroids is None:
                return means
            centroids, (means, _) = split_centroids, _update_centroids(
                features_df, split_centroids, split_centroids
            )
            continue
        next_means, reassigned_fraction = _update_centroids(
            features_df, means, centroids
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return centroids
        centroids, means = means, next_means
    raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} steps")


def _update_centroids(
    features_df: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, float]:
    """Return each non-empty cluster's mean and the fraction of records reassigned since ``prev_centroids``."""
    is_reassigned = col("segment") != col("earlier")
    stats = sorted(
        _with_nearest_centroid(
            _with_nearest_centroid(features_df, centroids), prev_centroids, "earlier"
        )
        .groupBy("segment")
        .agg(
            count("*").alias("rows"),
            count_if(is_reassigned).alias("moved"),
            array(*map(avg, Z_SCORE_COLUMNS)).alias("mean"),
        )
        .collect()
    )
    return [row.mean for row in stats], sum(row.moved for row in stats) / sum(
        row.rows for row in stats
    )


def _split_one_cluster(
    features_df: DataFrame, centroids: Centroids, means: Centroids
) -> Centroids | None:
    """Return ``means`` with one replaced by two distinct points from its cluster, or ``None`` if none can be split."""
    point = array(*Z_SCORE_COLUMNS)
    extremes = sorted(
        _with_nearest_centroid(features_df, centroids)
        .groupBy("segment")
        .agg(F.min(point), F.max(point))
        .collect()
    )
    for i, (_, min_point, max_point) in enumerate(extremes):
        if min_point != max_point:
            return [*means[:i], min_point, max_point, *means[i + 1 :]]
    return None


def _with_nearest_centroid(
    features_df: DataFrame, centroids: Centroids, output_col: str = "segment"
) -> DataFrame:
    nearest = array_position("distances", array_min("distances")) - 1
    return (
        features_df.withColumn("distances", _squared_distances(centroids))
        .withColumn(output_col, nearest.cast("int"))
        .drop("distances")
    )


def _squared_distances(centroids: Centroids) -> Column:
    exprs = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(Z_SCORE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(exprs)})")
