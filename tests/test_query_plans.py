"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from ledgerlight.operators.changes import deciding_records, updates_to_change_records
from ledgerlight.operators.deliveries import (
    delivery_summary,
    infer_column_types,
    judge_lines,
    to_bronze,
)
from ledgerlight.operators.kpis import KPI_NUMBERS, kpi
from ledgerlight.operators.sparse_joins import prefilter_by_key
from ledgerlight.operators.surnames import mask_names
from ledgerlight.plans.customer_table import CustomerTable, split_by_load_month
from ledgerlight.queries import quality, reports
from ledgerlight.queries.inputs import read_silver
from ledgerlight.sources.datasets import CSV_LINES, CUSTOMERS, UPDATES
from ledgerlight.sources.scratch import BROADCAST_SETTING, broadcast_if_small, pin


@pytest.fixture
def limited(spark):
    """Yield a setter for the session's broadcast limit and unset the limit on teardown."""
    yield lambda limit_bytes: spark.conf.set(BROADCAST_SETTING, limit_bytes)
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that captures physical plans, with auto-broadcast disabled to simulate large tables."""

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_physical_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_kpis_are_lazy_and_avoid_python_udfs_joins_and_windows(
    spark, sample_dir, plan_of
):
    spark.sparkContext.setJobGroup("planning", "building every KPI")
    plans = [
        plan_of(kpi(read_silver(spark, sample_dir), number)) for number in KPI_NUMBERS
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert not [
        plan for plan in plans if re.search("EvalPython|Join|Cartesian|Window", plan)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(kpi(read_silver(spark, sample_dir), 27))
    assert "GreaterThan(tenure,5)" in plan
    assert "ReadSchema: struct<geography:string,tenure:int>" in plan


def test_monthly_load_pushes_down_timestamp_filter(spark, sample_dir, plan_of):
    _, monthly_df = next(split_by_load_month(UPDATES.read(spark, sample_dir)))
    assert "GreaterThanOrEqual(received_at" in plan_of(monthly_df)


@pytest.mark.parametrize("read", [to_bronze, judge_lines])
def test_csv_lines_are_parsed_once_without_shuffle(spark, sample_dir, plan_of, read):
    plan = plan_of(read(CSV_LINES.read(spark, sample_dir)))
    assert plan.count("from_csv(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("summarise", [infer_column_types, delivery_summary])
def test_csv_summaries_parse_each_line_once(spark, sample_dir, plan_of, summarise):
    assert plan_of(summarise(CSV_LINES.read(spark, sample_dir))).count("from_csv(") == 1


def test_superseded_updates_are_dropped_before_the_shuffle(spark, sample_dir, plan_of):
    _, before_shuffle = plan_of(
        deciding_records(updates_to_change_records(UPDATES.read(spark, sample_dir)))
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_unskewed_surnames_are_shuffled_once(spark, sample_dir, plan_of):
    assert (
        plan_of(reports.same_surname_customers(spark, sample_dir)).count("Exchange")
        == 1
    )


def test_peer_comparison_uses_broadcast_join_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.above_peer_average(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_join_side_above_limit_is_not_broadcast(spark, limited, plan_of):
    limited(1000)
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(5000)), "id")
    assert "Broadcast" not in plan_of(joined_df)
    assert joined_df.count() == 100


@pytest.mark.parametrize("wide", ["{}", "array(struct({}))", "map(1, {})"])
def test_broadcast_limit_applies_to_decoded_size_not_file_size(
    spark, limited, plan_of, wide
):
    wide_df = spark.range(200).selectExpr(
        "id", wide.format("repeat('x', 10000)") + " AS wide"
    )
    limited(10**6)
    assert "Broadcast" not in plan_of(
        spark.range(100).join(broadcast_if_small(wide_df), "id")
    )
    limited(3 * 10**6)
    assert "Broadcast" in plan_of(
        spark.range(100).join(broadcast_if_small(wide_df), "id")
    )


def test_small_files_with_wide_rows_are_not_auto_broadcast(spark, limited, capsys):
    wide_df = spark.range(200).selectExpr("id", "repeat('x', 10000) AS wide")
    limited(10**6)
    spark.range(10**9).join(broadcast_if_small(wide_df), "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_duplicate_customers_are_prefiltered_before_the_shuffle(
    spark, sample_dir, plan_of
):
    _, before_shuffle = plan_of(quality.duplicate_customers(spark, sample_dir)).split(
        "Exchange hashpartitioning"
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", before_shuffle)


def test_prefilter_applies_only_to_small_key_sets(spark, limited):
    df = spark.range(100)
    keys_df = pin(spark.range(10))
    assert prefilter_by_key(df, keys_df, "id").count() == 10
    limited(1)
    assert prefilter_by_key(df, keys_df, "id") is df


def test_customer_base_table_gets_predicate_pushdown_and_no_shuffle(
    spark, sample_dir, warehouse, plan_of, capsys
):
    table = CustomerTable.start(
        CUSTOMERS.read(spark, sample_dir), warehouse.table("current"), buckets=3
    )
    table.append(UPDATES.read(spark, sample_dir))
    plan = plan_of(table.read())
    assert plan.count("Bucketed: true") == 2
    assert all(
        "current_changes" in subplan.split("FileScan")[1]
        for subplan in plan.split("Exchange")[1:]
    )

    table.read().where("customerid = 15 AND geography = 'France'").explain("formatted")
    base_scan = re.search(r"\(1\) Scan.*current_base(.+\n)+", capsys.readouterr().out)[
        0
    ]
    assert (
        "EqualTo(customerid,15)" in base_scan
        and "EqualTo(geography,France)" in base_scan
    )


def test_name_masking_yields_few_false_candidates(spark):
    names_df = spark.range(10_000).selectExpr(
        "concat('Name', lpad(id, 4, '0')) AS surname", "1L AS row_count"
    )
    corrupted_df = names_df.where("hash(surname) % 50 = 0")
    corrupted_df = corrupted_df.selectExpr(
        "overlay(surname, '?', 1 + pmod(hash(surname, 1), 8)) AS surname"
    ).distinct()
    candidates_df = mask_names(names_df, corrupted_df)
    assert (
        candidates_df.count()
        < 8 * candidates_df.join(corrupted_df, "surname", "semi").count()
    )
