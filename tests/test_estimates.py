"""Test that approximate aggregates stay within their documented error bounds."""

import pandas as pd
import pytest

from ledgerlight.operators import sketches
from ledgerlight.queries import estimates
from ledgerlight.queries.inputs import read_silver
from tests.comparing import assert_dataframes_equal


@pytest.fixture(scope="module")
def overflowing(spark):
    """Generate data whose cardinality exceeds every sketch's capacity.

    Surname frequencies fall both above and below the thresholds.
    """
    return spark.range(0, 200_000, numPartitions=6).selectExpr(
        "id AS customerid",
        "string(if(id % 2 = 0, id, -floor(1 / rand(1)))) AS surname",
        "if(id % 50 = 0, NULL, 'France') AS geography",
        "if(id % 3 = 0, '20s', '30s') AS age_group",
        "if(id % 4 = 0, 0, round(exp(randn(2) + 10), 2)) AS balance",
        "int(id % 551) AS creditscore",
        "double(id) AS estimatedsalary",
    )


def check_distinct_counts(estimated, silver):
    silver_pdf = silver.toPandas()
    actual = estimated.collect()
    assert len(actual) == silver_pdf.geography.nunique(dropna=False)
    for row in actual:
        country_pdf = silver_pdf[
            (
                silver_pdf.geography.isna()
                if row.geography is None
                else silver_pdf.geography == row.geography
            )
        ]
        assert row.row_count == len(country_pdf)
        assert row.distinct_customers == pytest.approx(
            country_pdf.customerid.nunique(), rel=0.05, abs=2
        )
        assert row.distinct_surnames == pytest.approx(
            country_pdf.surname.nunique(), rel=0.05, abs=2
        )


def check_percentiles(estimated, silver):
    melted_pdf = (
        silver.toPandas()
        .melt("age_group", sketches.PERCENTILE_MEASURES, "measure")
        .dropna()
    )
    values_by_group = {
        key: group.value for key, group in melted_pdf.groupby(["age_group", "measure"])
    }
    actual = dict(
        list(estimated.toPandas().sort_values("pct").groupby(["age_group", "measure"]))
    )
    assert actual.keys() == values_by_group.keys()
    for key, values in values_by_group.items():
        assert (
            tuple(actual[key].pct) == sketches.PERCENTILES
            and actual[key].estimate.is_monotonic_increasing
        )
        for row in actual[key].itertuples():
            assert row.value_count == len(values) and (values == row.estimate).any()
            assert (values < row.estimate).sum() <= len(values) * (
                row.pct + 0.5
            ) / 100 + 1
            assert (values <= row.estimate).sum() >= len(values) * (
                row.pct - 0.5
            ) / 100 - 1


def check_frequent_surnames(estimated, silver):
    exact: pd.Series = silver.select("surname").toPandas().surname.value_counts()
    actual = dict(estimated.collect())
    tolerance = 0.001 * exact.sum()
    assert (
        set(exact[exact >= 2 * tolerance].index)
        <= actual.keys()
        <= set(exact[exact >= tolerance].index)
    )
    assert all(abs(count - exact[name]) <= tolerance for name, count in actual.items())


@pytest.mark.parametrize(
    ("query", "check"),
    [
        (estimates.distinct_per_country, check_distinct_counts),
        (estimates.percentiles_per_age_group, check_percentiles),
        (estimates.frequent_surnames, check_frequent_surnames),
    ],
)
def test_error_bounds_hold_on_stored_tables(spark, query, check, data_dir):
    check(query(spark, data_dir), read_silver(spark, data_dir))


@pytest.mark.parametrize(
    ("estimate", "check"),
    [
        (sketches.distinct_per_country, check_distinct_counts),
        (sketches.percentiles_per_age_group, check_percentiles),
        (sketches.frequent_surnames, check_frequent_surnames),
    ],
)
def test_error_bounds_hold_beyond_sketch_capacity(overflowing, estimate, check):
    check(estimate(overflowing), overflowing)


def test_duplicate_rows_do_not_change_distinct_counts(overflowing):
    original = overflowing
    duplicated = overflowing.union(overflowing.coalesce(1))
    assert_dataframes_equal(
        *(
            sketches.distinct_per_country(df).drop("row_count")
            for df in (original, duplicated)
        )
    )
