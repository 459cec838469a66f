"""Reconciliation of the incrementally updated table against the next full extract."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count_distinct,
    lit,
    struct,
    when,
)

from ledgerlight.functions.money import amount_difference
from ledgerlight.operators.changes import (
    UPDATE_ORDER,
    deciding_records,
    differing_attributes,
    extract_to_change_records,
    record_state,
    updates_to_change_records,
)
from ledgerlight.operators.skew import SkewSplitRows
from ledgerlight.sources.scratch import pin


def compare_with_extract(
    extract: DataFrame, updates: DataFrame, next_extract: DataFrame
) -> DataFrame:
    """Return one row per customer in the merged table or the next extract, with a null ``break_type`` if they match.

    The three inputs share one shuffle on ``customerid``. The next extract's record is retained as
    ``extracted`` only for reconciliation breaks.
    """
    sources = {
        "start": extract_to_change_records(extract),
        "last": updates_to_change_records(updates),
        "next": extract_to_change_records(next_extract),
    }
    records = reduce(
        DataFrame.union,
        (df.withColumn("side", lit(name)) for name, df in sources.items()),
    )

    def pivot_by_source(df: DataFrame) -> DataFrame:
        source_states = {
            name: when(col("side") == name, struct(record_state().alias("state")))
            for name in sources
        }
        latest_by_customer = deciding_records(df, "side").groupBy("customerid")
        return latest_by_customer.agg(
            *(
                any_value(state, True).alias(name)
                for name, state in source_states.items()
            )
        )

    merged_state = coalesce("last", "start")["state"]
    next_state = col("next.state")
    is_break = ~merged_state.eqNullSafe(next_state)
    unmatched_type = when(merged_state.isNull(), "only_extract").when(
        next_state.isNull(), "only_merged"
    )
    break_type = unmatched_type.when(is_break, "differs")
    return (
        SkewSplitRows.split(records, "customerid")
        .aggregate(pivot_by_source)
        .rows()
        .where(merged_state.isNotNull() | next_state.isNotNull())
        .select(
            "customerid",
            break_type.alias("break_type"),
            when(
                break_type == "differs", differing_attributes(merged_state, next_state)
            ).alias("differing_columns"),
            amount_difference(next_state["balance"], merged_state["balance"]).alias(
                "balance_gap"
            ),
            when(is_break, next_state).alias("extracted"),
            col("start.state").eqNullSafe(next_state).alias("as_at_start"),
        )
    )


def explain_breaks(comparison: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the breaks in the materialized result of :func:`compare_with_extract`, adding ``updates_behind``.

    ``updates_behind`` counts updates since the customer's state last matched the next extract, and is null if it
    never did. Updates are only joined and aggregated, never sorted, so a hot key (a pooled account) spreads across tasks.
    """
    breaks = comparison.where("break_type IS NOT NULL")
    update_order = struct(*UPDATE_ORDER)
    matching_updates = (
        updates_to_change_records(updates)
        .join(breaks, "customerid")
        .where(record_state().eqNullSafe(col("extracted")))
    )
    with_last_match = pin(
        breaks.join(
            matching_updates.groupBy("customerid").agg(
                F.max(update_order).alias("matched")
            ),
            "customerid",
            "left",
        )
    )
    stale_customers = with_last_match.where(
        "as_at_start OR matched IS NOT NULL"
    ).select("customerid", "matched")
    missed_updates = updates.join(stale_customers, "customerid").where(
        col("matched").isNull() | (update_order > col("matched"))
    )
    missed_counts = missed_updates.groupBy("customerid").agg(
        count_distinct("update_id").alias("updates_behind")
    )
    return with_last_match.join(missed_counts, "customerid", "left").drop(
        "extracted", "as_at_start", "matched"
    )
