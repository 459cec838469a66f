"""Change data capture (CDC) over a customer extract and a subsequent feed of updates.

Each update is a full-record upsert or a delete. Updates are applied in ``changed_at``, then
``update_id`` order, so arrival order and duplicate deliveries do not affect the result.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    explode_outer,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ledgerlight.functions.customers import age_group, clean_surname
from ledgerlight.functions.dates import utc_month
from ledgerlight.functions.money import AmountAggregates, amount_difference
from ledgerlight.operators.reports import customer_count_aggs, sum_aggs
from ledgerlight.operators.skew import HOT_KEY_ROWS, SkewSplitRows, get_last_row_per_key
from ledgerlight.operators.sparse_joins import prefilter_by_key
from ledgerlight.operators.windows import Lead, Lag, RunningCount
from ledgerlight.schema import ATTRIBUTES
from ledgerlight.sources.scratch import pin

UPDATE_ORDER = ("changed_at", "update_id")
RECORD_COLUMNS = ("customerid", *UPDATE_ORDER, "is_deleted", *ATTRIBUTES)


def extract_to_change_records(extract: DataFrame) -> DataFrame:
    """Convert extract rows with a customer ID to change records that sort before all real updates.

    Their ``changed_at`` is null, which sorts first, and the row number breaks ties.
    """
    cdc_columns = {
        "changed_at": lit(None).cast("timestamp"),
        "update_id": col("rownumber").cast("long"),
        "is_deleted": lit(False),
    }
    return updates_to_change_records(
        extract.where(col("customerid").isNotNull()).withColumns(cdc_columns)
    )


def updates_to_change_records(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean surnames and select ``RECORD_COLUMNS`` plus any extra columns."""
    return updates.withColumn("surname", clean_surname()).selectExpr(
        *RECORD_COLUMNS, *extra_columns
    )


def deciding_records(records: DataFrame, *per: str) -> DataFrame:
    """Return the latest record per customer and any additional key columns in ``per``."""
    return get_last_row_per_key(records, ["customerid", *per], UPDATE_ORDER)


def record_state() -> Column:
    """Return a record's attributes as a struct, or null for a delete."""
    return when(~col("is_deleted"), struct(*ATTRIBUTES))


def differing_attributes(left: Column, right: Column) -> Column:
    """Return the sorted, comma-separated names of the attributes that differ between two states."""
    return concat_ws(
        ",",
        *(
            when(~left[name].eqNullSafe(right[name]), name)
            for name in sorted(ATTRIBUTES)
        ),
    )


def customers_as_of(
    extract: DataFrame,
    updates: DataFrame,
    as_of: datetime,
    heavy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return a point-in-time customer snapshot for each ``basis``: ``actual`` and ``known``.

    ``actual`` applies updates effective by ``as_of``; ``known`` applies only those also received by then.
    A naive datetime is treated as UTC. Both snapshots share one shuffle.
    """
    cutoff = lit(as_of.replace(tzinfo=as_of.tzinfo or UTC).isoformat()).cast(
        "timestamp"
    )
    effective_updates = updates.where(col("changed_at") <= cutoff).withColumn(
        "is_known", col("received_at") <= cutoff
    )
    records = (
        extract_to_change_records(extract)
        .withColumn("is_known", lit(True))
        .union(updates_to_change_records(effective_updates, "is_known"))
    )
    latest_first = Window.partitionBy("customerid").orderBy(*map(desc, UPDATE_ORDER))
    bases = array(
        when(row_number().over(latest_first) == 1, "actual"),
        when(col("is_known"), "known"),
    )
    return (
        SkewSplitRows.split(records, "customerid", heavy_rows)
        .aggregate(
            lambda df: deciding_records(df, "is_known").withColumn(
                "bases", array_compact(bases)
            )
        )
        .rows()
        .where(~col("is_deleted"))
        .withColumns(
            {
                "age_group": age_group(),
                "update_id": expr("if(changed_at IS NULL, NULL, update_id)"),
            }
        )
        .select(
            explode("bases").alias("basis"),
            "customerid",
            *ATTRIBUTES,
            "age_group",
            "update_id",
            "changed_at",
        )
    )


def get_before_and_after_states(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each updated customer's original and current attributes as structs, null where absent."""
    originals = prefilter_by_key(
        extract_to_change_records(extract),
        pin(updates.select("customerid").distinct()),
        "customerid",
    )
    before = deciding_records(originals).select(
        "customerid", record_state().alias("before")
    )
    after = deciding_records(updates_to_change_records(updates)).select(
        "customerid", record_state().alias("after")
    )
    return after.join(before, "customerid", "left")


def customer_change_report(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Report customers added, removed or changed since the extract, with changed columns and balance delta."""
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        get_before_and_after_states(extract, updates)
        .where(~before.eqNullSafe(after))
        .select(
            "customerid",
            change_type.alias("change_type"),
            when(change_type == "changed", differing_attributes(before, after)).alias(
                "changed_columns"
            ),
            amount_difference(after["balance"], before["balance"]).alias(
                "balance_change"
            ),
        )
    )


def customer_history(
    extract: DataFrame, updates: DataFrame, heavy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each customer, with version numbers and validity intervals.

    ``valid_from`` is null for the extract record and ``valid_to`` is null for the current version.
    Only the last update at each timestamp applies, no-op updates do not create a version,
    and a delete leaves a gap.
    """
    not_deleted = ~col("is_deleted")
    records = extract_to_change_records(extract).unionByName(
        updates_to_change_records(updates)
    )
    return (
        SkewSplitRows.split(records, "customerid", heavy_rows)
        .aggregate(lambda df: deciding_records(df, "changed_at"))
        .ordered_by("changed_at")
        .with_windows(earlier=Lag(struct(record_state().alias("attributes"))))
        .where(~record_state().eqNullSafe(col("earlier.attributes")))
        .with_windows(version=RunningCount(not_deleted), valid_to=Lead("changed_at"))
        .rows()
        .where(not_deleted)
        .select(
            "customerid",
            "version",
            col("changed_at").alias("valid_from"),
            "valid_to",
            *ATTRIBUTES,
        )
    )


def month_end_country_trend(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute month-end metrics per country for each UTC month that has updates.

    To avoid exploding customers into one row per month, each record is aggregated once by
    country and validity interval, and only those aggregates are exploded across months.
    """
    month = utc_month("changed_at")
    updates_with_month = updates_to_change_records(updates).withColumn("since", month)
    first_changes = updates_with_month.groupBy("customerid").agg(
        F.min("since").alias("until")
    )
    initial_versions = deciding_records(extract_to_change_records(extract)).join(
        first_changes, "customerid", "left"
    )
    # Deduplication leaves at most one row per customer and month, so window partitions stay small.
    month_window = Window.partitionBy("customerid").orderBy("since")
    updated_versions = deciding_records(updates_with_month, "since").withColumn(
        "until", lead("since").over(month_window)
    )

    count_columns = ("customers", "long_tenure", "zero_balance", "exited_customers")
    interval_totals = (
        initial_versions.unionByName(updated_versions, allowMissingColumns=True)
        .where(~col("is_deleted"))
        .groupBy("geography", "since", "until")
        .agg(
            *customer_count_aggs(*count_columns),
            AmountAggregates.of("balance").pack().alias("balances"),
        )
    )
    valid_from = col("since")
    valid_to = col("until")
    month_start = col("month_start")
    return (
        interval_totals.withColumn("months", updates.agg(collect_set(month)).scalar())
        .withColumn("month_start", explode_outer("months"))
        .dropna(subset="month_start")
        .where(
            (valid_from.isNull() | (valid_from <= month_start))
            & (valid_to.isNull() | (month_start < valid_to))
        )
        .groupBy("month_start", "geography")
        .agg(
            *sum_aggs(*count_columns),
            AmountAggregates.merge("balances").total().alias("total_balance"),
        )
    )


def monthly_balance_bridge(
    extract: DataFrame, updates: DataFrame, heavy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Break down the change in total deposits for each UTC month that has updates.

    The closing balance is the opening balance plus four components: ``joined`` and ``removed`` for
    added and deleted customers, and ``inflow`` and ``outflow`` for those present at both ends of the
    month. Each customer contributes their net change over the month.
    """
    balance = when(~col("is_deleted"), coalesce("balance", lit(0.0)))
    previous_balance = col("held_before")

    def get_month_end_records(df: DataFrame) -> DataFrame:
        month_window = Window.partitionBy("customerid").orderBy("month_start")
        return deciding_records(df, "month_start").withColumn(
            "held_before", lag(balance).over(month_window)
        )

    records = extract_to_change_records(extract).unionByName(
        updates_to_change_records(updates)
    )
    delta = amount_difference(balance, previous_balance)
    in_both_months = balance.isNotNull() & previous_balance.isNotNull()
    components = {
        "joined": previous_balance.isNull(),
        "removed": balance.isNull(),
        "inflow": in_both_months & (delta > 0),
        "outflow": in_both_months & (delta < 0),
    }
    monthly_totals = (
        SkewSplitRows.split(
            records.withColumn("month_start", utc_month("changed_at")),
            "customerid",
            heavy_rows,
        )
        .aggregate(get_month_end_records)
        .rows()
        .groupBy("month_start")
        .agg(
            *(
                AmountAggregates.of(when(condition, delta)).total().alias(name)
                for name, condition in components.items()
            )
        )
    )
    # The unpartitioned window has one row per month. The extract's null month sorts first and seeds the running total.
    net_change = sum(map(col, components))
    closing_balance = F.sum(net_change).over(Window.orderBy("month_start"))
    return monthly_totals.select(
        "month_start",
        amount_difference(closing_balance, net_change).alias("opening_balance"),
        *components,
        F.round(closing_balance, 2).alias("closing_balance"),
    ).dropna(subset="month_start")
