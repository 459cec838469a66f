"""Approximate aggregations over the customer extract, each using a single scan and fixed memory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import sketches
from ledgerlight.queries.inputs import read_silver


def distinct_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct customer and surname counts per country."""
    return sketches.distinct_per_country(read_silver(spark, data_dir))


def percentiles_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of balance, credit score and salary per age group to expose skew."""
    return sketches.percentiles_per_age_group(read_silver(spark, data_dir))


def frequent_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent surnames with approximate counts, without keeping a count for every surname."""
    return sketches.frequent_surnames(read_silver(spark, data_dir))
