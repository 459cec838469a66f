"""Pearson correlation of every pair of columns, using pairwise-complete observations.

One ``corr`` aggregate per pair is too wide for code generation and runs many times slower. Instead,
rows are grouped by null pattern. Each group yields one set of co-moments, and each pair pools
the groups in which both of its columns are non-null (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    when,
)

from ledgerlight import schema

# Bounds the broadcast of group means: n columns produce up to 2 ** n null patterns.
MAX_COLUMNS = 16


def attribute_correlations(
    df: DataFrame, columns: Sequence[str] = schema.NUMERIC_COLUMNS + schema.FLAG_COLUMNS
) -> DataFrame:
    """Return one row per alphabetically ordered column pair. The correlation is null if either column is constant."""
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be correlated at once")
    names = sorted(columns)
    # A zero-count placeholder group keeps every pair in the result when the input is empty.
    empty_group = df.sparkSession.range(0, 1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    group_moments = _moments_per_group(df, names).unionByName(
        empty_group, allowMissingColumns=True
    )

    a = col("a")
    b = col("b")
    products = col("products")
    pairs = (
        group_moments.select("*", posexplode(lit(names)).alias("a", "column_a"))
        .select("*", posexplode(lit(names)).alias("b", "column_b"))
        .where(a < b)
    )
    moment_columns = {
        "rows": col("rows"),
        "x": col("columns")[a],
        "y": col("columns")[b],
        "xx": products[a][a],
        "yy": products[b][b],
        "xy": products[b][a],
    }
    both_non_null = products[b][a].isNotNull()
    return _pool_moments(
        pairs.select(
            "column_a",
            "column_b",
            *(when(both_non_null, v).alias(name) for name, v in moment_columns.items()),
        )
    )


def _moments_per_group(df: DataFrame, names: list[str]) -> DataFrame:
    """Compute the row count, column means and ranges, and lower-triangular co-moment matrix per null pattern."""
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {2**i}, 0)" for i, name in enumerate(names)
    )
    values = df.selectExpr(
        f"{null_mask_sql} AS pattern", *(f"double({name}) AS {name}" for name in names)
    )
    means = values.groupBy("pattern").agg(
        *(expr(f"avg({name}) AS mean_{name}") for name in names)
    )
    centred = [f"({name} - mean_{name})" for name in names]
    stats_sql = _array_sql(
        f"struct(max(mean_{name}) AS mean, min({name}) AS low, max({name}) AS high)"
        for name in names
    )
    comoments_sql = _array_sql(
        _array_sql(f"sum({x} * {y})" for y in centred[: i + 1])
        for i, x in enumerate(centred)
    )
    return (
        values.join(broadcast(means), "pattern")
        .groupBy("pattern")
        .agg(
            count("*").alias("rows"),
            expr(stats_sql).alias("columns"),
            expr(comoments_sql).alias("products"),
        )
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _pool_moments(group_moments: DataFrame) -> DataFrame:
    pair_keys = ["column_a", "column_b"]
    pair_window = Window.partitionBy(*pair_keys)
    row_count = col("rows")

    def get_mean_offset(variable: str) -> Column:
        mean = col(variable)["mean"]
        return mean - F.sum(row_count * mean).over(pair_window) / F.sum(row_count).over(
            pair_window
        )

    def pool_comoment(left: str, right: str) -> Column:
        return F.sum(
            col(left + right)
            + row_count * col(f"{left}_offset") * col(f"{right}_offset")
        )

    def has_variance(variable: str) -> Column:
        return F.min(col(variable)["low"]) < F.max(col(variable)["high"])

    raw_correlation = pool_comoment("x", "y") / (
        sqrt(pool_comoment("x", "x")) * sqrt(pool_comoment("y", "y"))
    )
    correlation = when(
        has_variance("x") & has_variance("y"),
        greatest(lit(-1.0), least(lit(1.0), raw_correlation)),
    )
    return (
        group_moments.withColumns(
            {"x_offset": get_mean_offset("x"), "y_offset": get_mean_offset("y")}
        )
        .groupBy(*pair_keys)
        .agg(
            coalesce(F.sum(row_count), lit(0)).alias("pair_count"),
            correlation.alias("correlation"),
        )
    )
