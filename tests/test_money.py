"""Validate monetary sums and means against exact rational arithmetic."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from ledgerlight.functions.money import AmountAggregates
from ledgerlight.operators.kpis import kpi
from ledgerlight.operators.silver import to_silver
from ledgerlight.sources.figures import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.made_up import make_customers, create_extract_df

CENTS_STRATEGY = st.integers(-5, 5) | st.integers(-(10**13), 10**13)


def create_amounts_df(spark, groups):
    rows = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    return create_literal_df(spark, rows, "key int, amount double")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(CENTS_STRATEGY, min_size=1, max_size=12), min_size=20, max_size=40
    )
)
def test_aggregates_are_exact(spark, groups):
    expected = []
    for key, cents in enumerate(groups):
        mean = Fraction(sum(cents), len(cents))
        rounded = math.copysign(math.floor(abs(mean) + Fraction(1, 2)), mean)
        expected.append((key, sum(cents) / 100, rounded / 100, math.floor(mean) / 100))

    aggregates = AmountAggregates.of("amount")
    amounts_df = create_amounts_df(
        spark, [[value / 100 for value in cents] for cents in groups]
    )
    assert (
        collect_sorted_rows(
            amounts_df.groupBy("key").agg(
                aggregates.total(), aggregates.rounded_mean(), aggregates.mean_cutoff()
            )
        )
        == expected
    )


def test_retracting_partial_aggregate_leaves_no_rounding_error(spark):
    grouped = create_amounts_df(
        spark, [[0.1, 0.2], [1e12, 0.07], [1e12, 0.07]]
    ).groupBy("key")
    merged = AmountAggregates.merge("tally", when(col("key") == 2, -1).otherwise(1))
    assert collect_sorted_rows(
        grouped.agg(AmountAggregates.of("amount").pack().alias("tally")).agg(
            merged.total(), merged.count
        )
    ) == [(0.3, 2)]


def test_mean_includes_huge_and_sub_cent_amounts(spark):
    aggregates = AmountAggregates.of("amount")
    means = collect_sorted_rows(
        create_amounts_df(spark, [[1e300, 3e300], [0.001, 0.002], [None]])
        .groupBy("key")
        .agg(aggregates.mean())
    )
    assert means == [(0, pytest.approx(2e300)), (1, pytest.approx(0.0015)), (2, None)]


@pytest.mark.parametrize(
    "balance", [10000000000000.01, -70000000000000.03, 1.1e16, 1.1e300]
)
def test_identical_large_balances_do_not_exceed_their_mean(spark, balance):
    assert (
        kpi(
            to_silver(create_extract_df(spark, make_customers(balance=[balance] * 22))),
            10,
        ).collect()
        == []
    )


def test_total_preserves_cent_precision_with_large_amounts(spark):
    amounts_df = create_amounts_df(
        spark, [[8e16, 0.01, 10000000000000.01, -8e16, -1e13]]
    )
    assert collect_sorted_rows(
        amounts_df.agg(AmountAggregates.of("amount").total())
    ) == [(0.02,)]
