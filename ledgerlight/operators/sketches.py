"""Single-scan, fixed-memory approximate aggregations built on Spark's mergeable sketches.

Sketches are merged in two stages: first within salt buckets derived from the partition ID, then
across buckets. Otherwise a single task would have to merge one sketch from every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

MERGE_SALT_BUCKETS = 256
# Exact up to 16,384 values and within 0.8% (one standard error) beyond.
THETA_LOG_ENTRIES = 14
# Rank error of about 0.15 percentage points at 99% confidence.
KLL_SIZE = 2000

PERCENTILE_MEASURES = ("balance", "creditscore", "estimatedsalary")
PERCENTILES = (5, 25, 50, 75, 95, 99)


def distinct_per_country(silver: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct customer and surname counts per country.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    sketch_inputs = {
        "distinct_customers": col("customerid"),
        # Hash first because the sketch ignores empty strings.
        "distinct_surnames": when(col("surname").isNotNull(), xxhash64("surname")),
    }
    partial_sketches = _group_by_salted_keys(silver, "geography").agg(
        count("*").alias("row_count"),
        *(
            theta_sketch_agg(value, THETA_LOG_ENTRIES).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    return partial_sketches.groupBy("geography").agg(
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, THETA_LOG_ENTRIES)).alias(name)
            for name in sketch_inputs
        ),
    )


def percentiles_per_age_group(
    silver: DataFrame,
    measures: Sequence[str] = PERCENTILE_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return approximate percentiles per age group and measure. Every estimate is a value from the input."""
    partial_sketches = _group_by_salted_keys(silver, "age_group").agg(
        *(
            kll_sketch_agg_double(col(name).cast("double"), KLL_SIZE).alias(name)
            for name in measures
        )
    )
    merged = partial_sketches.groupBy("age_group").agg(
        *(kll_merge_agg_double(name, KLL_SIZE).alias(name) for name in measures)
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return (
        merged.unpivot("age_group", list(measures), "measure", "sketch")
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
        .where(col("value_count") > 0)
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), estimates)).alias(
                "pct", "estimate"
            ),
        )
        .select("age_group", "measure", "pct", "value_count", "estimate")
    )


def frequent_surnames(silver: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every surname that makes up at least ``share`` of the non-null values, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is
    sized to keep the error below ``share / 8``, and the cutoff is midway between the two bounds.
    """
    num_counters = math.ceil(28 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = _group_by_salted_keys(
        silver.where(col("surname").isNotNull())
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(surname, {num_counters})").alias("sketch"),
    )
    # Group by a constant so that an empty table, which has no sketch to read, produces no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    most_frequent = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged.select("rows", most_frequent.alias("surname", "estimated_count"))
        .where(col("estimated_count") >= col("rows") * share * 0.75)
        .drop("rows")
    )


def _group_by_salted_keys(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS).groupBy(
        "lane", *keys
    )
