"""Per-key operations that stay parallel under data skew.

A standard window sends all rows for a key to one task, which a hot key such as a pooled account or a
very common surname would overload. :class:`SkewSplitRows` keeps regular keys on that single-shuffle
path and distributes each hot key across many tasks. Results do not depend on which keys are treated as hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgerlight.operators.windows import SlicedWindow
from ledgerlight.sources.scratch import broadcast_if_small, pin

HOT_KEY_ROWS = 200_000
SAMPLED_ROWS_PER_HOT_KEY = 100
SLICES_PER_HOT_KEY_ROWS = 4

SLICE_COLUMN = "_slice"


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``.

    Spark applies the one-row limit both before and after the shuffle, so each task shuffles
    at most one row per key, even for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("_place", row_number().over(window))
        .where(col("_place") == 1)
        .drop("_place")
    )


@dataclass(frozen=True)
class SkewSplitRows:
    """Rows with a non-null key, split into regular keys (``light``) and hot keys (``heavy``)."""

    key: str
    light: DataFrame
    heavy: DataFrame | None = None
    slices: int = 0
    order: tuple[str, ...] = ()

    @classmethod
    def split(
        cls, df: DataFrame, key: str, heavy_rows: int = HOT_KEY_ROWS
    ) -> SkewSplitRows:
        """Sample the key column and isolate hot keys, those with an estimated row count above ``heavy_rows``."""
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / heavy_rows)
        hot_keys = (
            df.select(key)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(key).alias("_key_hash"))
            .agg((count("*") / fraction).alias("rows"))
            .where(col("rows") > heavy_rows)
        )
        total_hot_rows = hot_keys.agg(F.sum("rows")).first()[0]
        if total_hot_rows is None:
            return cls(key, df)
        hot_hashes = broadcast_if_small(hot_keys.select("_key_hash"))
        join_cond = xxhash64(key) == col("_key_hash")
        light, heavy = (
            df.join(hot_hashes, join_cond, join_type) for join_type in ("anti", "semi")
        )
        return cls(
            key,
            light,
            heavy,
            math.ceil(SLICES_PER_HOT_KEY_ROWS * total_hot_rows / heavy_rows),
        )

    def aggregate(self, transform: Callable[[DataFrame], DataFrame]) -> SkewSplitRows:
        """Apply an aggregation that groups by the key and additional columns.

        Regular keys are repartitioned by the key alone, so later steps can reuse the partitioning.
        Hot keys are partially aggregated, then shuffled by all of the grouping columns.
        """
        return self._map(
            lambda light: transform(light.repartition(self.key)), transform
        )

    def without_single_rows(self) -> SkewSplitRows:
        """Drop keys that have only one row. Hot keys always have more, so they are not checked."""
        with_counts = self.light.withColumn(
            "_rows", count("*").over(Window.partitionBy(self.key))
        )
        return replace(self, light=with_counts.where(col("_rows") > 1).drop("_rows"))

    def thin_heavy(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Reduce each hot key to a few rows with ``transform``, then union with the unchanged regular keys."""
        return self._map(lambda light: light, transform).rows()

    def where(self, condition: Column) -> SkewSplitRows:
        return self._map(
            lambda light: light.where(condition), lambda heavy: heavy.where(condition)
        )

    def ordered_by(self, *order_cols: str) -> SkewSplitRows:
        """Set the ascending sort order. ``order_cols`` must uniquely identify each row within a key.

        Hot keys are range-partitioned into evenly sized slices. The slices are materialized because
        the range boundaries are sampled and could change if lost partitions were recomputed.
        """

        def assign_slices(heavy: DataFrame) -> DataFrame:
            partitioned = heavy.repartitionByRange(self.slices, self.key, *order_cols)
            return pin(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

        return replace(self._map(lambda light: light, assign_slices), order=order_cols)

    def with_windows(self, **functions: SlicedWindow) -> SkewSplitRows:
        """Add a column for each window function, computed over all rows with the same key."""
        if not self.order:
            raise ValueError("call ordered_by before with_windows")
        return self._map(
            lambda light: self._within(light, [self.key], functions),
            lambda heavy: self._across_slices(heavy, functions),
        )

    def rows(self) -> DataFrame:
        return (
            self.light
            if self.heavy is None
            else self.light.unionByName(self.heavy.drop(SLICE_COLUMN))
        )

    def _map(
        self,
        light_func: Callable[[DataFrame], DataFrame],
        heavy_func: Callable[[DataFrame], DataFrame],
    ) -> SkewSplitRows:
        heavy = None if self.heavy is None else heavy_func(self.heavy)
        return replace(self, light=light_func(self.light), heavy=heavy)

    def _within(
        self, df: DataFrame, keys: list[str], functions: dict[str, SlicedWindow]
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: func.within(window, self.order) for name, func in functions.items()}
        )

    def _across_slices(
        self, df: DataFrame, functions: dict[str, SlicedWindow]
    ) -> DataFrame:
        keys = [self.key, SLICE_COLUMN]
        partial_df = self._within(df, keys, functions)
        summaries = partial_df.groupBy(*keys).agg(
            *(
                func.summary(col(name), self.order).alias(name)
                for name, func in functions.items()
            )
        )
        summary_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        carry_cols = (
            func.carry(col(name), summary_window).alias(name)
            for name, func in functions.items()
        )
        carry_df = summaries.select(*keys, struct(*carry_cols).alias("_carry"))
        final_cols = {
            name: func.combine(col(name), col("_carry")[name])
            for name, func in functions.items()
        }
        return (
            partial_df.join(broadcast_if_small(carry_df), keys)
            .withColumns(final_cols)
            .drop("_carry")
        )
