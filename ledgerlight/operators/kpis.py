"""Registry of the 34 KPIs, keyed by their published numbers."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, concat_ws, when

from ledgerlight.operators import customer_lists as lists
from ledgerlight.operators import summaries
from ledgerlight.operators.yardsticks import GlobalAggregates

KPI_NUMBERS = range(1, 35)

SUMMARIES: dict[int, Callable[[], summaries.Summary]] = {
    3: summaries.customers_per_gender,
    4: summaries.customers_per_surname,
    5: summaries.customers_per_country,
    6: summaries.overall_averages,
    7: summaries.balance_over_per_gender,
    12: summaries.tenure_range,
    13: summaries.product_count_range,
    15: summaries.zero_balance_count,
    18: summaries.credit_score_per_age_group,
    20: summaries.card_holders_per_age_group,
    21: summaries.active_members_per_age_group,
    22: summaries.balance_per_age_group,
    23: summaries.tenure_per_age_group,
    24: summaries.salary_per_age_group,
    26: summaries.active_men_and_women,
    27: summaries.long_tenure_per_country,
    29: summaries.zero_balance_per_country,
    31: summaries.salary_ratio,
}


def build_kpi_lists(stats: GlobalAggregates) -> dict[int, lists.CustomerListRule]:
    """Build the customer list rules, keyed by KPI number in ascending order."""
    return {
        1: lists.credit_score_extremes(stats),
        2: lists.aged_between(),
        8: lists.balance_over(),
        9: lists.loyal_and_active(),
        10: lists.above_average_balance(stats),
        11: lists.above_average_credit_score(stats),
        14: lists.exited_with_card_or_active(),
        16: lists.zero_balance_not_exited(),
        17: lists.above_averages_without_card(stats),
        19: lists.exited_by_age_group(),
        25: lists.more_products_than(),
        28: lists.active_younger_than(),
        30: lists.balance_extremes(stats),
        32: lists.best_tenure_and_score(stats, with_card=False),
        33: lists.best_tenure_and_score(stats, with_card=True),
        34: lists.youngest_and_oldest_with_card(stats),
    }


def kpi(silver: DataFrame, number: int) -> DataFrame:
    """Return the KPI with the given number as a lazily evaluated DataFrame."""
    if number not in KPI_NUMBERS:
        raise ValueError(f"there is no KPI {number}")
    if number in SUMMARIES:
        return SUMMARIES[number]().rows(silver)
    return build_kpi_lists(GlobalAggregates(silver))[number].rows(silver)


def build_membership_bitmask(
    rules: Mapping[int, lists.CustomerListRule],
) -> tuple[dict[int, int], Column]:
    """Return the bit assigned to each KPI list and a bitmask column encoding each row's membership."""
    bits = {number: 1 << i for i, number in enumerate(rules)}
    return bits, reduce(
        operator.add,
        (when(rules[n].holds(), bit).otherwise(0) for n, bit in bits.items()),
    )


def kpi_membership(silver: DataFrame) -> DataFrame:
    """Tag each record with the KPI lists it belongs to, producing one narrow table instead of sixteen wide ones.

    Rows are deduplicated before the bitmask is decoded to keep the shuffle small.
    """
    bits, bitmask = build_membership_bitmask(
        build_kpi_lists(GlobalAggregates.measured(silver))
    )
    records = silver.select(
        "rownumber", "customerid", bitmask.alias("on_lists")
    ).distinct()
    kpi_labels = [
        when(col("on_lists").bitwiseAND(bit) != 0, str(number))
        for number, bit in bits.items()
    ]
    return records.select(
        "rownumber",
        "customerid",
        concat_ws(",", *kpi_labels).alias("kpis"),
        bit_count("on_lists").alias("kpi_count"),
    )
