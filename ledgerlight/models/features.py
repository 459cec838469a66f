"""Feature scaling for numeric model inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, struct


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a z-score expression for each column, using its mean and population standard deviation.

    Nulls and constant columns become 0.
    """
    stats = df.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        )
    ).first()
    return [
        coalesce((col(name) - mean) / stddev, lit(0.0)) if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, stats)
    ]
