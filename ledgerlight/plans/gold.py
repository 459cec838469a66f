"""The gold layer: one table per KPI, computed with as few scans of silver as possible."""

import operator
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, struct, when

from ledgerlight.operators import kpis
from ledgerlight.operators.customer_lists import CustomerListRule
from ledgerlight.operators.summaries import ConditionalCount, Summary
from ledgerlight.operators.yardsticks import GlobalAggregates
from ledgerlight.session import run_concurrently
from ledgerlight.sources.compaction import CompactionResult, store
from ledgerlight.sources.figures import create_literal_df
from ledgerlight.sources.file_sizes import repartition_for_write
from ledgerlight.sources.scans import scanned_bytes
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import Warehouse

# Lists with less than this fraction of the customers do not justify their own scan of all columns.
SHORT_LIST_SHARE = 0.05
# These keys produce few groups and only need counts. Including the other keys in their aggregation would
# widen the high-cardinality surname groups, and compute the age groups' monetary sums once per key.
COUNT_GROUP_KEYS = ("gender", "geography", "balance")


@dataclass(frozen=True)
class ListSizes:
    """Silver row counts for each combination of customer list memberships."""

    rows: Mapping[frozenset[int], int]

    def share(self, number: int) -> float:
        return sum(
            count for lists, count in self.rows.items() if number in lists
        ) / max(sum(self.rows.values()), 1)

    def is_within(self, inner: int, outer: int) -> bool:
        return all(outer in lists for lists in self.rows if inner in lists)


def publish_gold(
    warehouse: Warehouse, kpi_numbers: Collection[int] = kpis.KPI_NUMBERS
) -> list[CompactionResult]:
    """Compute each KPI from silver and write it as a gold table, even if the result is empty."""
    spark = warehouse.spark
    silver = warehouse.silver.attach().read()
    summaries_by_keys = defaultdict(dict)
    for kpi in kpis.SUMMARIES.keys() & kpi_numbers:
        summary = kpis.SUMMARIES[kpi]()
        summaries_by_keys[summary.keys][kpi] = summary
    list_kpis = sorted(set(kpi_numbers) - kpis.SUMMARIES.keys())
    # The lists need two column-pruned scans, for global aggregates and row counts. These summaries share those scans.
    global_summaries = summaries_by_keys.pop((), {})
    count_summaries = {
        key: summaries_by_keys.pop((key,))
        for key in COUNT_GROUP_KEYS
        if (key,) in summaries_by_keys
    }

    global_aggs = (
        GlobalAggregates.measured(silver, *_figures(global_summaries))
        if global_summaries or list_kpis
        else GlobalAggregates(silver)
    )
    all_rules = kpis.build_kpi_lists(global_aggs)
    rules = {kpi: all_rules[kpi] for kpi in list_kpis}
    count_dfs, sizes = _compute_counts(silver, count_summaries, rules)
    superset_by_kpi = _find_superset_lists(rules, sizes)
    silver_rules = {
        kpi: rule for kpi, rule in rules.items() if kpi not in superset_by_kpi
    }
    builders = [
        partial(
            _build_customer_lists,
            silver,
            silver_rules,
            sizes,
            warehouse.target_file_bytes,
        ),
        partial(_build_global_summaries, global_aggs, global_summaries),
        *(
            partial(_build_grouped_summaries, silver, keys, summaries)
            for keys, summaries in summaries_by_keys.items()
        ),
    ]
    kpi_dfs = reduce(
        operator.or_,
        run_concurrently(spark, lambda build: build(), builders),
        count_dfs,
    )

    def get_kpi_df(kpi: int) -> DataFrame:
        if kpi not in superset_by_kpi:
            return kpi_dfs[kpi]
        superset_df = warehouse.gold(superset_by_kpi[kpi]).read()
        output_bytes = sizes.share(kpi) * scanned_bytes(silver)
        df = rules[kpi].unordered_rows(superset_df)
        return repartition_for_write(
            df, scanned_bytes(superset_df), output_bytes, warehouse.target_file_bytes
        )

    write_results = {}
    # Write subset lists last, after the superset tables they read from have been overwritten.
    for batch in (
        [kpi for kpi in kpi_numbers if kpi not in superset_by_kpi],
        superset_by_kpi,
    ):
        write_results.update(
            zip(
                batch,
                run_concurrently(
                    spark,
                    lambda kpi: store(get_kpi_df(kpi), warehouse.gold(kpi)),
                    batch,
                ),
            )
        )
    return [write_results[kpi] for kpi in kpi_numbers]


def _figures(summaries: Mapping[int, Summary]) -> list[Column]:
    return [
        struct(*summary.aggregates()).alias(f"kpi{kpi}")
        for kpi, summary in summaries.items()
    ]


def _extract_summaries(
    aggregated_df: DataFrame, summaries: Mapping[int, Summary]
) -> dict[int, DataFrame]:
    return {
        kpi: summary.rows_among(aggregated_df, f"kpi{kpi}")
        for kpi, summary in summaries.items()
    }


def _build_grouped_summaries(
    silver: DataFrame, keys: tuple[str, ...], summaries: Mapping[int, Summary]
) -> dict[int, DataFrame]:
    """Compute summaries with the same grouping keys in a single aggregation."""
    if len(summaries) == 1:
        return {kpi: summary.rows(silver) for kpi, summary in summaries.items()}
    return _extract_summaries(
        pin(silver.groupBy(*keys).agg(*_figures(summaries))), summaries
    )


def _build_global_summaries(
    yardsticks: GlobalAggregates, summaries: Mapping[int, Summary]
) -> dict[int, DataFrame]:
    """Build the single-row summaries from the precomputed global aggregates."""
    silver = yardsticks.silver
    values = yardsticks.values
    return {
        kpi: create_literal_df(
            silver.sparkSession,
            [values[f"kpi{kpi}"]],
            summary.rows(silver).schema.toDDL(),
        )
        for kpi, summary in summaries.items()
    }


def _compute_counts(
    silver: DataFrame,
    count_summaries: Mapping[str, Mapping[int, Summary]],
    rules: Mapping[int, CustomerListRule],
) -> tuple[dict[int, DataFrame], ListSizes]:
    """Compute customer counts for several grouping keys, and the list sizes, in a single aggregation."""
    keys = {
        key: _mask_uncounted_key(key, summaries.values())
        for key, summaries in count_summaries.items()
    }
    if rules:
        bit_by_kpi, keys["on_lists"] = kpis.build_membership_bitmask(rules)
    if not keys:
        return {}, ListSizes({})
    agg_exprs = [
        expr for summaries in count_summaries.values() for expr in _figures(summaries)
    ]
    dfs_by_key = _aggregate_grouping_sets(
        silver, keys, F.count("*").alias("row_count"), *agg_exprs
    )
    count_dfs = reduce(
        operator.or_,
        (
            _extract_summaries(dfs_by_key[key], summaries)
            for key, summaries in count_summaries.items()
        ),
        {},
    )
    if not rules:
        return count_dfs, ListSizes({})
    # Safe to collect: one row per combination of lists, regardless of the number of customers.
    mask_counts = dfs_by_key["on_lists"].select("on_lists", "row_count").collect()
    return count_dfs, ListSizes(
        {
            frozenset(kpi for kpi, bit in bit_by_kpi.items() if mask & bit): count
            for mask, count in mask_counts
        }
    )


def _mask_uncounted_key(key: str, summaries: Iterable[Summary]) -> Column:
    """Set the key to null in rows that no summary counts, so those rows do not create extra groups."""
    conditions = (
        summary.condition if isinstance(summary, ConditionalCount) else lit(True)
        for summary in summaries
    )
    return when(reduce(operator.or_, conditions), col(key))


def _aggregate_grouping_sets(
    rows: DataFrame, keys: Mapping[str, Column], *agg_exprs: Column
) -> dict[str, DataFrame]:
    """Return an aggregated DataFrame for each key, using a single scan with one grouping set per key."""
    columns = {f"by_{name}": key for name, key in keys.items()}
    grouped_by = coalesce(
        *(when(grouping(f"by_{name}") == 0, name) for name in keys)
    ).alias("grouped_by")
    grouping_sets = rows.withColumns(columns).groupingSets(
        [[column] for column in columns], *columns
    )
    aggregated_df = pin(grouping_sets.agg(grouped_by, *agg_exprs))
    return {
        name: aggregated_df.where(col("grouped_by") == name).withColumnRenamed(
            f"by_{name}", name
        )
        for name in keys
    }


def _find_superset_lists(
    rules: Mapping[int, CustomerListRule], sizes: ListSizes
) -> dict[int, int]:
    """Map each large list that is a subset of another to the superset it can read instead of silver.

    Picks the smallest superset that reads directly from silver, is smaller than silver and never duplicates a row.
    """
    large_lists = (kpi for kpi in rules if SHORT_LIST_SHARE <= sizes.share(kpi) < 1)
    superset_by_kpi, source_kpis = {}, []
    for kpi in sorted(large_lists, key=sizes.share, reverse=True):
        if supersets := [
            source_kpi for source_kpi in source_kpis if sizes.is_within(kpi, source_kpi)
        ]:
            superset_by_kpi[kpi] = min(supersets, key=sizes.share)
        elif not rules[kpi].may_list_twice():
            source_kpis.append(kpi)
    return superset_by_kpi


def _build_customer_lists(
    silver: DataFrame,
    rules: Mapping[int, CustomerListRule],
    sizes: ListSizes,
    target_file_bytes: int | None,
) -> dict[int, DataFrame]:
    """Build the customer lists without sorting, since a stored table has no row order.

    Each list's fraction of silver is known, so it is partitioned for the target file size up front.
    """
    fractions = {kpi: sizes.share(kpi) for kpi in rules}
    silver_bytes = scanned_bytes(silver)

    def repartition_list(
        df: DataFrame, source_df: DataFrame, fraction: float
    ) -> DataFrame:
        return repartition_for_write(
            df, scanned_bytes(source_df), fraction * silver_bytes, target_file_bytes
        )

    source_dfs = dict.fromkeys(rules, silver)
    small_lists = [kpi for kpi in rules if fractions[kpi] < SHORT_LIST_SHARE]
    if len(small_lists) > 1:
        prefiltered_df = silver.where(
            reduce(operator.or_, (rules[kpi].holds() for kpi in small_lists))
        )
        source_dfs |= dict.fromkeys(
            small_lists,
            pin(
                repartition_list(
                    prefiltered_df, silver, sum(fractions[kpi] for kpi in small_lists)
                )
            ),
        )
    return {
        kpi: repartition_list(
            rules[kpi].unordered_rows(source_df), source_df, fractions[kpi]
        )
        for kpi, source_df in source_dfs.items()
    }
