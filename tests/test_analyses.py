"""Test optimized analyses against naive implementations of their definitions."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from ledgerlight.operators.correlations import attribute_correlations
from ledgerlight.operators.distribution import exact_quantiles
from ledgerlight.operators.drift import attribute_drift
from ledgerlight.operators.peers import largest_balances_per_country
from ledgerlight.operators.quality import profile_columns
from ledgerlight.operators.retention import retention_by_tenure
from ledgerlight.operators.silver import to_silver
from ledgerlight.operators.surnames import surname_repair
from ledgerlight.operators.tiers import balance_tiers
from tests.comparing import column, collect_sorted_rows
from tests.made_up import make_customers, create_extract_df

RNG = random.Random(4)
CENTS_BY_DISTRIBUTION = {
    "long tail": [0] * 900 + [int(RNG.lognormvariate(14, 2)) for _ in range(2000)],
    "within one band": [10**11 + RNG.randrange(10**6) for _ in range(2000)],
    "neighbouring cents": [10**9 + RNG.randrange(3) for _ in range(50)],
    "overdrawn": [-(3**power) for power in range(25)],
    "all equal": [10] * 7,
}


def create_customers_df(spark, **columns):
    return create_extract_df(spark, make_customers(**columns))


@pytest.mark.parametrize(
    "cents", CENTS_BY_DISTRIBUTION.values(), ids=CENTS_BY_DISTRIBUTION
)
def test_tiers_match_iterative_splits_at_mean(spark, cents):
    expected, tier_cents = [], cents
    while tier_cents:
        mean = Fraction(sum(tier_cents), len(tier_cents))
        expected.append(
            (
                len(expected),
                len(tier_cents),
                min(tier_cents) / 100,
                float(mean / 100),
                sum(tier_cents) / 100,
            )
        )
        tier_cents = [amount for amount in tier_cents if amount > mean]
    assert (
        collect_sorted_rows(
            balance_tiers(
                create_customers_df(spark, balance=[amount / 100 for amount in cents])
            )
        )
        == expected
    )


def test_tiers_terminate_when_balances_differ_by_one_ulp(spark):
    max_balance = math.nextafter(0.1, 1)
    tiers = balance_tiers(
        create_customers_df(spark, balance=[0.1] * 5 + [max_balance] * 2)
    )
    assert collect_sorted_rows(tiers.select("tier", "customers", "min_balance")) == [
        (0, 7, 0.1),
        (1, 2, max_balance),
    ]


@pytest.mark.parametrize(
    "cents", CENTS_BY_DISTRIBUTION.values(), ids=CENTS_BY_DISTRIBUTION
)
def test_exact_quantiles_match_nearest_rank_method(spark, cents):
    values = sorted(amount / 100 for amount in cents)
    expected = [
        values[math.ceil(Fraction(decile * len(values), 10)) - 1]
        for decile in range(1, 10)
    ]
    assert (
        exact_quantiles(create_customers_df(spark, balance=values), "balance", 10)
        == expected
    )


def test_surname_repair_matches_pairwise_comparison(spark):
    rng = random.Random(5)
    names = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("a\U0001f600?", repeat=length)
    ]
    names += [
        "".join(rng.choices("ab?", [20, 2, 3], k=rng.choice([8, 13, 17])))
        for _ in range(600)
    ]
    name_counts = Counter(names)

    def repair(corrupted_name):
        candidates = [
            name
            for name in name_counts
            if "?" not in name
            and corrupted_name.strip("?")
            and len(name) == len(corrupted_name)
            and all(
                pattern_char in ("?", char)
                for pattern_char, char in zip(corrupted_name, name)
            )
        ]
        return (
            corrupted_name,
            name_counts[corrupted_name],
            len(candidates),
            min(candidates, key=lambda name: (-name_counts[name], name), default=None),
        )

    expected = sorted(repair(name) for name in name_counts if "?" in name)
    assert (
        collect_sorted_rows(surname_repair(create_customers_df(spark, surname=names)))
        == expected
    )


def test_correlation_is_accurate_for_large_values_with_low_variance(spark):
    offsets = [0, 1, 2, 3, 5, 8]
    ages = [20, 25, 22, 40, 35, 60]
    df = create_customers_df(
        spark,
        balance=[1e9 + offset for offset in offsets],
        age=ages,
        tenure=[1, None, 1, None, 1, 1],
    )
    actual = {
        (a, b): stats
        for a, b, *stats in attribute_correlations(
            df, ["age", "balance", "tenure"]
        ).collect()
    }
    assert actual == {
        ("age", "balance"): [6, pytest.approx(np.corrcoef(offsets, ages)[0, 1])],
        ("age", "tenure"): [4, None],
        ("balance", "tenure"): [4, None],
    }


def test_largest_balances_keep_ties_at_cutoff_and_deduplicate_rows(spark):
    rows = make_customers(balance=[9.0, 5.0, 5.0, 5.0, 1.0, None])
    ranked = largest_balances_per_country(
        create_extract_df(spark, rows + rows[:1] * 5), top=2
    )
    assert collect_sorted_rows(ranked.select("rownumber", "balance_rank")) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_profile_distinguishes_extreme_and_adjacent_integers(spark):
    customer_ids = [-(2**63), -65, -64, -1, 0, 63, 63, 64, 2**63 - 2, 2**63 - 1, None]
    profile = profile_columns(
        create_customers_df(spark, customerid=customer_ids).select("customerid")
    )
    assert collect_sorted_rows(profile) == [
        ("customerid", 11, 1, 9, -(2.0**63), 2.0**63)
    ]


def test_retention_counts_customers_at_risk_throughout_tenure(spark):
    curve = retention_by_tenure(
        create_customers_df(
            spark, tenure=[1, 1, 3, 4, -1, 2], exited=[1, 0, 1, 0, 1, 9]
        )
    )
    assert collect_sorted_rows(curve.select("tenure", "at_risk", "retention")) == [
        (1, 4, 0.75),
        (3, 2, 0.375),
        (4, 1, 0.375),
    ]


def test_drift_flags_only_shifted_attribute(spark):
    baseline = to_silver(
        create_customers_df(spark, age=[25, 45] * 50, balance=[1000.0] * 100)
    )
    in_cents = to_silver(
        create_customers_df(spark, age=[45, 25] * 30, balance=[100000.0] * 60)
    )
    assert column(
        attribute_drift(baseline, in_cents).where("verdict <> 'stable'"), "attribute"
    ) == ["balance"]


def test_repairs_surname_corrupted_in_every_segment(spark):
    df = create_customers_df(spark, surname=["?b" * 8, "ab" * 8, "ab" * 7 + "ac"])
    assert collect_sorted_rows(surname_repair(df)) == [("?b" * 8, 1, 1, "ab" * 8)]
