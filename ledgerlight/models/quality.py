"""Evaluation metrics for binary classifiers."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, log

from ledgerlight.functions.customers import is_valid_flag

# Scores are ranked within log-odds bands (at most 8,001). This distributes the sort without affecting the result.
BANDS_PER_LOG_ODDS, LARGEST_LOG_ODDS = 100, 40
METRICS_SCHEMA = (
    "rows bigint, positives bigint, area_under_roc double, brier_score double"
)


class ClassificationMetrics(NamedTuple):
    """Evaluation results. Undefined metrics are ``None``, such as ROC AUC when only one class is present."""

    rows: int
    positives: int
    area_under_roc: float | None
    brier_score: float | None


def evaluate_predictions(
    scored_df: DataFrame, label_col: str, score_col: str
) -> ClassificationMetrics:
    """Compute the exact ROC AUC and Brier score over rows with a valid label. Only equal scores count as ties."""
    prob = col(score_col)
    pos_count = col("yes")
    neg_count = col("no")
    epsilon = math.exp(-LARGEST_LOG_ODDS)
    band = floor((log(prob + epsilon) - log(1 - prob + epsilon)) * BANDS_PER_LOG_ODDS)
    negatives_below = (
        F.sum(neg_count).over(Window.partitionBy("band").orderBy(score_col))
        - neg_count / 2
    )
    band_stats_df = (
        scored_df.where(is_valid_flag(label_col))
        .groupBy(score_col)
        .agg(
            count_if(col(label_col) == 1).alias("yes"),
            count_if(col(label_col) == 0).alias("no"),
        )
        .withColumn("band", band)
        .withColumn("ordered_within", pos_count * negatives_below)
        .groupBy("band")
        .agg(
            F.sum(pos_count),
            F.sum(neg_count),
            F.sum("ordered_within"),
            F.sum(pos_count * (1 - prob) ** 2 + neg_count * prob**2),
        )
    )
    n_positives = n_negatives = 0
    concordant_pairs = squared_error = 0.0
    for _, band_positives, band_negatives, band_concordant_pairs, band_error in sorted(
        band_stats_df.collect()
    ):
        concordant_pairs += band_positives * n_negatives + band_concordant_pairs
        n_positives = n_positives + band_positives
        n_negatives = n_negatives + band_negatives
        squared_error += band_error
    n_rows = n_positives + n_negatives
    n_pairs = n_positives * n_negatives
    return ClassificationMetrics(
        n_rows,
        n_positives,
        concordant_pairs / n_pairs if n_pairs else None,
        squared_error / n_rows if n_rows else None,
    )
