from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgerlight.operators.sparse_joins import (
    PRESERVES_UNMATCHED,
    sparse_join,
    prefilter_by_key,
)
from ledgerlight.session import clone_session
from ledgerlight.sources.scratch import BROADCAST_SETTING, pin

ROWS, EVERY = 20_000, 20
# Broadcast limits, in bytes, that trigger each join strategy for 1,000 keys.
LIMITS_BY_JOIN_STRATEGY = {"broadcast": 2**20, "filter": 6000, "shuffle": 240}


def create_join_inputs(spark, strategy, key_expr="id"):
    """Return the left and right DataFrames for a sparse join.

    The left has int keys, a null and column names that collide with the filter's internal columns.
    The right has every twentieth key as a long, plus one duplicate and a null.
    """
    session = clone_session(
        spark,
        {
            BROADCAST_SETTING: str(LIMITS_BY_JOIN_STRATEGY[strategy]),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )
    ids_df = session.range(ROWS).selectExpr("int(nullif(id, 1)) AS id")
    left_df = ids_df.selectExpr("'own' AS slot", f"{key_expr} AS key", "id AS bits")
    right_ids_df = session.range(0, ROWS, EVERY).union(
        session.sql("VALUES (0L), (NULL)")
    )
    return left_df, pin(right_ids_df.selectExpr(f"{key_expr} AS key", "-id AS partner"))


@pytest.mark.parametrize("key", ["id", "named_struct('id', id, 'note', string(null))"])
@pytest.mark.parametrize("route", LIMITS_BY_JOIN_STRATEGY)
def test_every_strategy_matches_native_join(spark, route, key):
    left_df, right_df = create_join_inputs(spark, route, key)
    for how in PRESERVES_UNMATCHED:
        joined_df = sparse_join(left_df, right_df, "key", how)
        expected_df = left_df.join(right_df, "key", how)
        assert joined_df.dtypes == expected_df.dtypes
        assert Counter(joined_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize(
    "route, most",
    [("broadcast", ROWS // EVERY), ("filter", ROWS // 12), ("shuffle", ROWS)],
)
def test_prefilter_keeps_all_matching_rows_without_shuffle(spark, route, most, capsys):
    filtered_df = prefilter_by_key(*create_join_inputs(spark, route), "key")
    assert filtered_df.where(col("key") % EVERY == 0).count() == ROWS // EVERY
    assert filtered_df.count() <= most
    filtered_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_prefilter_is_skipped_when_filter_would_be_saturated(spark):
    left_df, right_df = create_join_inputs(spark, "shuffle")
    assert prefilter_by_key(left_df, right_df, "key") is left_df


def test_sparse_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="sparse join"):
        sparse_join(spark.range(1), spark.range(1), "id", "full")
