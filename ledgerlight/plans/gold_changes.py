"""Compare the gold metrics of two runs to detect anomalous changes before export."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from ledgerlight.functions.money import AmountAggregates
from ledgerlight.operators.kpis import KPI_NUMBERS, SUMMARIES
from ledgerlight.plans.control_totals import union_all
from ledgerlight.sources.figures import create_literal_df
from ledgerlight.sources.tables import Warehouse, sql_identifier, sql_string_literal


@dataclass(frozen=True)
class ChangeThresholds:
    """A metric is flagged if its relative change exceeds ``share``. Counts must also change by more than ``count``."""

    share: float = 0.1
    count: int = 20


def gold_changes(
    before: Warehouse,
    after: Warehouse,
    thresholds: ChangeThresholds = ChangeThresholds(),
    kpi_numbers: Collection[int] = KPI_NUMBERS,
) -> DataFrame:
    """Return ``value_before``, ``value_after`` and the anomaly flag ``jump`` for each metric in either run.

    Customer lists have the metrics ``row_count`` and ``total_balance``. In other tables each numeric
    value is a metric, identified by its column name and its row's group value. A missing count is
    treated as 0, and any other metric present in only one run is flagged.
    """
    tables = {
        (kpi, is_after): warehouse.gold(kpi).read()
        for is_after, warehouse in ((False, before), (True, after))
        for kpi in kpi_numbers
    }
    list_metrics_df = _aggregate_list_metrics(
        after, {key: df for key, df in tables.items() if key[0] not in SUMMARIES}
    )
    metrics_df = union_all(
        [
            list_metrics_df,
            *(
                _unpivot_summary(df, *key)
                for key, df in tables.items()
                if key[0] in SUMMARIES
            ),
        ]
    )

    is_count = bool_or("is_count")
    old, new = (
        coalesce(
            F.max(when(col("is_after") == side, col("value"))), when(is_count, 0.0)
        )
        for side in (False, True)
    )
    # Round so that floating-point error does not flag a change that is exactly at the threshold.
    exceeds_ratio = F.round(F.abs(new - old) - thresholds.share * F.abs(old), 9) > 0
    is_anomaly = coalesce(
        exceeds_ratio & (~is_count | (F.abs(new - old) > thresholds.count)),
        old.isNull() != new.isNull(),
    )
    return metrics_df.groupBy("kpi", "measure", "group_value").agg(
        old.alias("value_before"), new.alias("value_after"), is_anomaly.alias("jump")
    )


def _unpivot_summary(summary_df: DataFrame, kpi: int, is_after: bool) -> DataFrame:
    group_expr = next(
        (
            sql_identifier(name)
            for name, dtype in summary_df.dtypes
            if dtype == "string"
        ),
        "string(NULL)",
    )
    stack_args = [
        f"{sql_string_literal(name)}, {dtype == 'bigint'}, double({sql_identifier(name)})"
        for name, dtype in summary_df.dtypes
        if dtype != "string"
    ]
    return summary_df.selectExpr(
        str(kpi),
        str(is_after),
        group_expr,
        f"stack({len(stack_args)}, {', '.join(stack_args)})",
    )


def _aggregate_list_metrics(
    warehouse: Warehouse, list_dfs: dict[tuple[int, bool], DataFrame]
) -> DataFrame:
    """Compute the row count and total balance of every list, including empty ones, in a single aggregation."""
    placeholder_df = create_literal_df(
        warehouse.spark,
        [(*key, None) for key in list_dfs],
        "kpi int, is_after boolean, amount double",
    )
    amount_dfs = (
        df.selectExpr(*map(str, key), "coalesce(balance, 0D)")
        for key, df in list_dfs.items()
    )
    amount_aggs = AmountAggregates.of("amount")
    grouped = union_all([placeholder_df, *amount_dfs]).groupBy("kpi", "is_after")
    return grouped.agg(
        amount_aggs.count.alias("rows"), amount_aggs.total().alias("total")
    ).selectExpr(
        "kpi",
        "is_after",
        "string(NULL) AS group_value",
        "stack(2, 'row_count', true, double(rows), 'total_balance', false, total) AS (measure, is_count, value)",
    )
