"""Data quality checks to run on the bronze table before relying on the KPIs."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from ledgerlight import schema
from ledgerlight.operators.skew import HOT_KEY_ROWS, SkewSplitRows
from ledgerlight.operators.sparse_joins import prefilter_by_key
from ledgerlight.sources.scratch import pin


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and min/max (of the length, for strings).

    Columns of the same type family are unpivoted and grouped by value together, so each column is
    read once and duplicate values are combined map-side before the shuffle.
    """
    cells_by_profiler = defaultdict(list)
    for i, field in enumerate(df.schema):
        sql_type, profiler = _get_type_profiler(field.dataType)
        cell = struct(
            lit(i).alias("place"), col(field.name).cast(sql_type).alias("value")
        )
        cells_by_profiler[profiler].append(cell)

    # A zero-count placeholder group keeps each column in the result when the input is empty.
    partial_stats = df.sparkSession.range(0, len(df.columns), numPartitions=1)
    partial_stats = partial_stats.selectExpr(
        "int(id) AS place", "0L AS rows", "0 AS different"
    )
    for profiler, cells in cells_by_profiler.items():
        partial_stats = partial_stats.unionByName(
            profiler(df.select(inline(array(*cells)))), allowMissingColumns=True
        )
    return partial_stats.groupBy(
        lit(df.columns)[col("place")].alias("column_name")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(col("different") == 0, col("rows"))).alias("null_count"),
        F.sum("different").alias("distinct_count"),
        F.min("lowest").cast("double").alias("min_value"),
        F.max("highest").cast("double").alias("max_value"),
    )


def duplicate_customers(silver: DataFrame, heavy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Find customers that the KPIs count more than once.

    ``row_count > record_count`` indicates redelivered rows, ``record_count > 1`` means the customer
    appears under several row numbers, and ``version_count > 1`` means their attributes conflict.

    Duplicate IDs are found from ``customerid`` alone, so full rows are usually shuffled only for those IDs.
    """
    with_id = silver.where(col("customerid").isNotNull())
    duplicate_ids = pin(
        with_id.groupBy("customerid").count().where("count > 1").drop("count")
    )
    candidates = SkewSplitRows.split(
        prefilter_by_key(with_id, duplicate_ids, "customerid"), "customerid", heavy_rows
    )
    return (
        candidates.without_single_rows()
        .aggregate(_count_rows_records_and_versions)
        .rows()
    )


def _count_rows_records_and_versions(rows: DataFrame) -> DataFrame:
    versions = rows.groupBy("customerid", *schema.ATTRIBUTES).agg(
        count("*").alias("rows"),
        count_distinct("rownumber").alias("records"),
        F.max("rownumber").alias("latest"),
    )
    return versions.groupBy("customerid").agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("record_count"),
        count("*").alias("version_count"),
        F.max("latest").alias("latest_rownumber"),
    )


def _get_type_profiler(
    data_type: DataType,
) -> tuple[str, Callable[[DataFrame], DataFrame]]:
    if isinstance(data_type, IntegralType):
        return "bigint", _group_integral_values
    return (
        ("double", _group_fractional_values)
        if isinstance(data_type, FractionalType)
        else ("string", _group_string_values)
    )


def _group_integral_values(cells: DataFrame) -> DataFrame:
    """Count distinct integers with one bitmap per block of 64, shrinking the shuffle 64-fold for sequential values."""
    return cells.groupBy("place", shiftright("value", 6).alias("block")).agg(
        count("*").alias("rows"),
        expr("zeroifnull(bit_count(bit_or(shiftleft(1L, int(value & 63)))))").alias(
            "different"
        ),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _group_fractional_values(cells: DataFrame) -> DataFrame:
    return _group_by_value(cells, size="value")


def _group_string_values(cells: DataFrame) -> DataFrame:
    return _group_by_value(cells, size="length(value)")


def _group_by_value(cells: DataFrame, size: str) -> DataFrame:
    value_counts = cells.groupBy("place", "value").agg(count("*").alias("rows"))
    return value_counts.selectExpr(
        "place",
        "rows",
        "int(value IS NOT NULL) AS different",
        f"{size} AS lowest",
        f"{size} AS highest",
    )
