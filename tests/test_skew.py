"""Verify that skewed keys are distributed across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, rank

from ledgerlight.operators import changes, peers, quality
from ledgerlight.operators.skew import SLICE_COLUMN, SkewSplitRows
from ledgerlight.operators.windows import GroupSum, Lead, Lag, Rank, RunningCount
from ledgerlight.queries.changes import CUSTOMER_HISTORY_SQL, MONTHLY_BALANCE_BRIDGE_SQL
from ledgerlight.queries.inputs import read_silver
from ledgerlight.queries.quality import DUPLICATE_CUSTOMERS_SQL
from ledgerlight.queries.reports import SAME_SURNAME_CUSTOMERS_SQL
from ledgerlight.sources.datasets import CUSTOMERS, UPDATES
from tests.comparing import assert_matches_sql, assert_dataframes_equal, column


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where keys 0 and 1 each hold a third of the rows and half the scores tie."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 < 2, id % 3, id div 10 + 2) AS key",
        "if(id % 2 = 0, 25, pmod(hash(id), 50)) AS score",
    )


def test_skewed_keys_are_split_into_small_slices(lopsided):
    split_rows = SkewSplitRows.split(lopsided, "key", heavy_rows=200).ordered_by(
        "score", "id"
    )
    assert set(column(split_rows.heavy, "key")) == {0, 1}
    assert max(column(split_rows.heavy.groupBy(SLICE_COLUMN).count(), "count")) < 200
    assert split_rows.rows().count() == 3000


def test_split_handles_many_skewed_keys(spark):
    split_rows = SkewSplitRows.split(
        spark.range(45_001).selectExpr("id DIV 3 AS key"), "key", heavy_rows=2
    )
    assert (split_rows.light.count(), split_rows.heavy.count(), split_rows.slices) == (
        1,
        45_000,
        90_000,
    )


def test_sliced_windows_match_native_windows(lopsided):
    split_rows = (
        SkewSplitRows.split(lopsided, "key", heavy_rows=400)
        .ordered_by("score", "id")
        .with_windows(
            previous=Lag("id"),
            following=Lead("id"),
            fifths=RunningCount(col("id") % 5 == 0),
            total=GroupSum("score"),
            rank=Rank("score"),
        )
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("score", "id")
    expected_df = lopsided.withColumns(
        {
            "previous": lag("id").over(ordered_window),
            "following": lead("id").over(ordered_window),
            "fifths": count_if(col("id") % 5 == 0).over(ordered_window),
            "total": F.sum("score").over(key_window),
            "rank": rank().over(key_window.orderBy("score")).cast("long"),
        }
    )
    assert split_rows.heavy is not None
    assert_dataframes_equal(split_rows.rows(), expected_df)


def test_windows_require_ordering(lopsided):
    with pytest.raises(ValueError, match="ordered_by"):
        SkewSplitRows.split(lopsided, "key").with_windows(rank=Rank("score"))


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        pytest.param(
            peers.same_surname_customers, SAME_SURNAME_CUSTOMERS_SQL, id="namesakes"
        ),
        pytest.param(
            quality.duplicate_customers, DUPLICATE_CUSTOMERS_SQL, id="duplicates"
        ),
    ],
)
def test_skewed_extract_results_match_reference_sql(spark, awkward_dir, analysis, sql):
    assert_matches_sql(
        analysis(read_silver(spark, awkward_dir), heavy_rows=60), sql, awkward_dir
    )


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        pytest.param(changes.customer_history, CUSTOMER_HISTORY_SQL, id="history"),
        pytest.param(
            changes.monthly_balance_bridge, MONTHLY_BALANCE_BRIDGE_SQL, id="bridge"
        ),
    ],
)
def test_skewed_change_feed_results_match_reference_sql(
    spark, awkward_dir, analysis, sql
):
    result_df = analysis(
        CUSTOMERS.read(spark, awkward_dir),
        UPDATES.read(spark, awkward_dir),
        heavy_rows=60,
    )
    assert_matches_sql(result_df, sql, awkward_dir)
