"""Peer group comparisons of customers by country, age group or surname."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    rint,
    row_number,
    spark_partition_id,
    when,
)

from ledgerlight.functions.money import AmountAggregates
from ledgerlight.operators.skew import HOT_KEY_ROWS, SkewSplitRows
from ledgerlight.operators.windows import GroupSum, Rank
from ledgerlight.sources.scratch import broadcast_if_small

PEER_GROUP_KEYS = ("geography", "age_group")


def above_peer_average(silver: DataFrame) -> DataFrame:
    """Return customers whose balance and credit score both exceed the means for their country and age group."""
    balance_aggs = AmountAggregates.of("balance")
    with_peer_stats = _with_peer_aggregates(
        silver,
        balance_aggs.mean().alias("peer_balance"),
        balance_aggs.mean_cutoff().alias("balance_cutoff"),
        avg("creditscore").alias("peer_credit_score"),
    )
    return with_peer_stats.where(
        (col("balance") > col("balance_cutoff"))
        & (col("creditscore") > col("peer_credit_score"))
    ).select(
        "rownumber",
        "customerid",
        *PEER_GROUP_KEYS,
        "balance",
        "creditscore",
        "peer_balance",
        "peer_credit_score",
    )


def peer_group_score_extremes(silver: DataFrame) -> DataFrame:
    """Return customers with the maximum or minimum credit score in their country and age group."""
    with_peer_stats = _with_peer_aggregates(
        silver,
        F.min("creditscore").alias("lowest"),
        F.max("creditscore").alias("highest"),
    )
    return filter_score_extremes(with_peer_stats, col("lowest"), col("highest")).select(
        *PEER_GROUP_KEYS, "side", "rownumber", "customerid", "creditscore"
    )


def filter_score_extremes(
    df: DataFrame, min_score: Column, max_score: Column
) -> DataFrame:
    """Keep rows matching either score, with ``side`` set to ``'max'`` or ``'min'``; rows matching both appear twice."""
    is_max = col("creditscore") == max_score
    is_min = col("creditscore") == min_score
    sides = array(when(is_max, "max"), when(is_min, "min"))
    return (
        df.where(is_max | is_min)
        .withColumn("side", explode(sides))
        .dropna(subset="side")
    )


def largest_balances_per_country(silver: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` records by balance in each country, including ties.

    Each partition is first pruned to the rows with its ``top`` highest distinct balances per country,
    which retains every row that can qualify. Ranks are then computed from counts per balance, so a
    country is never shuffled into a single task, even if all its balances tie.
    """
    local_window = Window.partitionBy("geography", "task").orderBy(desc("balance"))
    candidates = (
        silver.where(col("balance").isNotNull())
        .select(
            "geography",
            "rownumber",
            "customerid",
            "balance",
            spark_partition_id().alias("task"),
        )
        .withColumn("place", dense_rank().over(local_window))
        .where(col("place") <= top)
        .drop("task", "place")
        .distinct()
    )
    country_window = Window.partitionBy("geography").orderBy(desc("balance"))
    running_count = F.sum("count").over(
        country_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranks = (
        candidates.groupBy("geography", "balance")
        .count()
        .withColumns(
            {
                "place": row_number().over(country_window),
                "balance_rank": running_count - col("count") + 1,
            }
        )
        .where((col("place") <= top) & (col("balance_rank") <= top))
    )
    return _null_safe_join(candidates, ranks, ["geography", "balance"]).select(
        "geography", "balance_rank", "rownumber", "customerid", "balance"
    )


def same_surname_customers(
    silver: DataFrame, heavy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return records that share a surname, with the group's size and total balance and each record's balance rank.

    Duplicate rows count once, and null or empty surnames are excluded.
    """
    with_surname = silver.where(col("surname") != "").select(
        "rownumber", "customerid", "surname", "balance"
    )
    balance_desc_key = coalesce(-col("balance"), lit(float("inf")))
    ranked = (
        SkewSplitRows.split(with_surname, "surname", heavy_rows)
        .aggregate(lambda df: df.distinct().withColumn("standing", balance_desc_key))
        .ordered_by("standing", "rownumber")
        .with_windows(
            rank=Rank("standing"),
            namesakes=GroupSum(lit(1)),
            cents=GroupSum(rint(col("balance") * 100)),
        )
        .rows()
    )
    return ranked.where(col("namesakes") > 1).select(
        *with_surname.columns,
        "namesakes",
        (col("cents") / 100).alias("surname_balance"),
        when(col("balance").isNotNull(), col("rank")).alias("balance_rank"),
    )


def _with_peer_aggregates(silver: DataFrame, *aggs: Column) -> DataFrame:
    """Join each row to its peer group's aggregates; a window would shuffle a whole group into one task."""
    peer_stats = broadcast_if_small(silver.groupBy(*PEER_GROUP_KEYS).agg(*aggs))
    return _null_safe_join(silver, peer_stats, PEER_GROUP_KEYS)


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``join_keys`` using null-safe equality."""
    right_aliases = {key: f"_group_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_conditions).drop(
        *right_aliases.values()
    )
