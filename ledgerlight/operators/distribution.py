"""Exact quantiles without a global sort, and customer metrics by quantile."""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from ledgerlight.functions.bands import value_band
from ledgerlight.functions.money import AmountAggregates
from ledgerlight.operators.reports import customer_count_aggs


def exact_quantiles(df: DataFrame, column: str, num_buckets: int) -> list[float]:
    """Return the exact quantile boundaries of a column's non-null values, or an empty list if it has none.

    Boundary ``k`` is the smallest value with at least ``k / num_buckets`` of the values at or below
    it. A bounded-size histogram locates the narrow band containing each boundary, and a second scan
    counts individual values only within those bands.
    """
    values = df.select(
        col(column).alias("value"), value_band(column).alias("band")
    ).dropna(subset="value")
    histogram = sorted(values.groupBy("band").count().collect())
    if not histogram or num_buckets < 2:
        return []
    bands, band_counts = zip(*histogram)
    cumulative_counts = list(accumulate(band_counts))
    targets = []
    for bucket in range(1, num_buckets):
        rank = (bucket * cumulative_counts[-1] + num_buckets - 1) // num_buckets
        band_index = bisect_left(cumulative_counts, rank)
        targets.append(
            (
                bands[band_index],
                rank - cumulative_counts[band_index] + band_counts[band_index],
            )
        )

    value_counts = (
        values.where(col("band").isin([band for band, _ in targets]))
        .groupBy("band", "value")
        .count()
        .withColumn(
            "through", F.sum("count").over(Window.partitionBy("band").orderBy("value"))
        )
    )
    rank_conditions = [
        (col("band") == band) & (col("through") >= rank) for band, rank in targets
    ]
    return list(
        value_counts.agg(
            *(F.min(when(condition, col("value"))) for condition in rank_conditions)
        ).first()
    )


def with_quantile(
    df: DataFrame, column: str, num_buckets: int, output_column: str
) -> DataFrame:
    """Add an ascending quantile bucket, 1 to ``num_buckets``. Null values are dropped and ties share a bucket."""
    above_boundary_flags = (
        (col(column) > boundary).cast("int")
        for boundary in exact_quantiles(df, column, num_buckets)
    )
    return df.where(col(column).isNotNull()).withColumn(
        output_column, sum(above_boundary_flags, lit(1))
    )


def salary_decile_comparison(silver: DataFrame) -> DataFrame:
    """Aggregate balance, credit score, card holders and exited customers by salary decile."""
    return (
        with_quantile(silver, "estimatedsalary", 10, "decile")
        .groupBy("decile")
        .agg(
            *customer_count_aggs("customers"),
            F.min("estimatedsalary").alias("min_salary"),
            F.max("estimatedsalary").alias("max_salary"),
            AmountAggregates.of("balance").mean().alias("mean_balance"),
            avg("creditscore").alias("mean_credit_score"),
            *customer_count_aggs("card_holders", "exited_customers"),
        )
    )
