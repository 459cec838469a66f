"""Tests for streaming jobs, including recovery from a failure between writing and committing a micro-batch."""

import os
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from ledgerlight import schema
from ledgerlight.plans import layers
from ledgerlight.plans.customer_table import CustomerTable
from ledgerlight.queries import streams
from ledgerlight.sources import folders
from ledgerlight.sources.compaction import compact_table
from ledgerlight.sources.datasets import CUSTOMERS, UPDATES
from ledgerlight.sources.increments import AppendTable, SnapshotTable
from ledgerlight.sources.scratch import pin
from ledgerlight.streaming import alerts as alert_jobs
from ledgerlight.streaming import feeds, ingest, running
from ledgerlight.streaming.alerts import AttritionAlerts, start_attrition_alerts
from ledgerlight.streaming.daily_counts import start_daily_counts
from ledgerlight.streaming.live_kpis import (
    EXTREMES_INPUT_COLUMNS,
    ScoreExtremesStore,
    start_age_group_report,
    start_score_extremes,
)
from ledgerlight.streaming.upserts import start_upserts
from tests import made_up
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import make_customers, create_extract_df, update, create_updates_df
from tests.stopping import stopped_at

CUSTOMER_FEED = made_up.make_edge_case_customers(), schema.EXTRACT
UPDATE_FEED = made_up.make_edge_case_updates(), schema.UPDATES
APPENDING = (AppendTable, "append")
PUBLISHING = (SnapshotTable, "publish")


@pytest.mark.parametrize(
    ("start", "feed", "storing", "sql"),
    [
        pytest.param(
            start_age_group_report,
            CUSTOMER_FEED,
            PUBLISHING,
            streams.LIVE_AGE_GROUP_REPORT_SQL,
            id="report",
        ),
        pytest.param(
            start_score_extremes,
            CUSTOMER_FEED,
            APPENDING,
            streams.LIVE_SCORE_EXTREMES_SQL,
            id="extremes",
        ),
        pytest.param(
            start_daily_counts,
            UPDATE_FEED,
            PUBLISHING,
            streams.DAILY_UPDATE_COUNTS_SQL,
            id="counts",
        ),
        pytest.param(
            start_attrition_alerts,
            UPDATE_FEED,
            APPENDING,
            streams.ATTRITION_ALERTS_SQL,
            id="alerts",
        ),
        pytest.param(
            start_upserts,
            UPDATE_FEED,
            APPENDING,
            streams.UPSERTED_SILVER_SQL,
            id="upserts",
        ),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, reopen, tmp_path, start, feed, storing, sql
):
    (rows, feed_schema), input_dir = feed, tmp_path / "inbox"
    if start is start_upserts:
        CustomerTable.start(CUSTOMERS.read(spark, awkward_dir), reopen().table("live"))

    def write_input_and_run(part):
        made_up.write_parquet(input_dir / f"{part}.parquet", rows[part::3], feed_schema)
        table = reopen().table("live")
        start(
            feeds.read_parquet_stream(
                spark, str(input_dir), feed_schema, files_per_batch=1
            ),
            table,
        ).awaitTermination()
        return table

    write_input_and_run(2)
    with stopped_at(*storing, once_done=True):
        write_input_and_run(0)
    assert_matches_sql(write_input_and_run(1).read(), sql, awkward_dir)


def test_csv_lines_are_ingested_into_bronze_and_silver_exactly_once(
    spark, awkward_dir, warehouse, tmp_path
):
    lines = made_up.make_edge_case_lines()
    input_dir = tmp_path / "inbox"
    for part in (0, 1, 1):
        made_up.write_csv(input_dir / f"{part}.csv", lines[part::2])
        ingest.catch_up(
            feeds.read_line_stream(spark, str(input_dir)),
            warehouse.bronze,
            warehouse.silver,
        )
        assert warehouse.bronze.read().count() == warehouse.silver.read().count() > 0
        assert compact_table(spark, warehouse.silver.sql_name).files_after == 1
    assert_matches_sql(warehouse.silver.read(), streams.CSV_TO_SILVER_SQL, awkward_dir)


@pytest.mark.parametrize("renames", [0, 1, 3, 5])
def test_stream_appends_to_batch_loaded_tables_after_interruption(
    spark, warehouse, reopen, tmp_path, renames
):
    layers.ingest_bronze(
        made_up.write_csv(tmp_path / "batch.csv", [made_up.make_csv_line()] * 9),
        warehouse,
    )
    layers.build_silver(warehouse)
    made_up.write_csv(tmp_path / "inbox" / "next.csv", [made_up.make_csv_line()])
    line_stream = feeds.read_line_stream(spark, str(tmp_path / "inbox"))
    reopened_warehouse = reopen()
    with stopped_at(folders, "move", passing=renames):
        ingest.catch_up(line_stream, warehouse.bronze, warehouse.silver)
    ingest.catch_up(line_stream, reopened_warehouse.bronze, reopened_warehouse.silver)
    for table in (reopened_warehouse.bronze, reopened_warehouse.silver):
        assert table.read().count() == spark.read.parquet(table.folder).count() == 10


def test_state_store_config_does_not_modify_shared_session(spark, tmp_path):
    with patch.object(
        spark.conf, "set", side_effect=AssertionError("the shared session was changed")
    ):
        stream = running.with_state_store_config(
            feeds.read_line_stream(spark, str(tmp_path)), partitions=7
        )
    assert (
        stream.isStreaming
        and stream.sparkSession.conf.get(running.STATE_PARTITIONS_KEY) == "7"
    )


def test_file_with_old_modification_time_is_ingested(spark, warehouse, tmp_path):
    for name, file_times in (("recent.csv", None), ("old.csv", (1, 1))):
        os.utime(
            made_up.write_csv(tmp_path / "inbox" / name, [made_up.make_csv_line()]),
            file_times,
        )
        ingest.catch_up(
            feeds.read_line_stream(spark, str(tmp_path / "inbox")),
            warehouse.bronze,
            warehouse.silver,
        )
    assert warehouse.silver.read().count() == 2


def test_multi_file_table_is_replayed_without_copying(spark, warehouse, tmp_path):
    for score in range(5):
        path = Path(CUSTOMERS.path(str(tmp_path)), f"{score}.parquet")
        made_up.write_parquet(path, make_customers(creditscore=[score]), schema.EXTRACT)
    with patch.object(
        feeds, "scratch_folder", side_effect=AssertionError("the table was copied")
    ):
        bronze_stream = feeds.replay(
            spark, CUSTOMERS, str(tmp_path), EXTREMES_INPUT_COLUMNS
        )
    table = warehouse.table("extremes")
    query = start_score_extremes(bronze_stream, table)
    query.awaitTermination()
    assert len(query.recentProgress) == feeds.REPLAY_BATCHES
    assert collect_sorted_rows(table.read().select("side", "creditscore")) == [
        ("max", 4),
        ("min", 0),
    ]


def test_running_query_refreshes_table_after_each_batch(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    table = warehouse.table("live")
    input_dir.mkdir()
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query = start_age_group_report(
        feeds.read_parquet_stream(spark, str(input_dir), schema.EXTRACT),
        table,
        "100 milliseconds",
    )
    try:
        for count in (1, 2):
            made_up.write_parquet(
                tmp_path / "next.parquet", make_customers(age=[25]), schema.EXTRACT
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{count}.parquet")
            while (
                len(
                    [
                        progress
                        for progress in query.recentProgress
                        if progress.numInputRows
                    ]
                )
                < count
            ):
                query.processAllAvailable()
            assert collect_sorted_rows(
                table.read().select("age_group", "customers")
            ) == [("20s", count)]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_score_extremes_retract_superseded_rows_and_keep_ties_across_batches(
    spark, warehouse
):
    table = warehouse.table("extremes")
    extremes = ScoreExtremesStore(table)
    batches = [
        ([None], []),
        ([600], [("max", 600), ("min", 600)]),
        ([700, 600], [("max", 700), ("min", 600), ("min", 600)]),
        ([0, 700], [("max", 700), ("max", 700), ("min", 0)]),
    ]
    for batch_id, (scores, expected) in enumerate(batches):
        extremes.take_in(
            create_extract_df(spark, make_customers(creditscore=scores)), batch_id
        )
        assert (
            collect_sorted_rows(table.read().select("side", "creditscore")) == expected
        )


def test_late_update_reassigns_or_retracts_alert(spark, warehouse):
    table = warehouse.table("alerts")
    alerts = AttritionAlerts(table)
    batches = [
        (
            [update(1, 1, "2024-01-01"), update(2, 1, "2024-01-09", exited=1)],
            [(2, "exited")],
        ),
        (
            [update(3, 1, "2024-01-05", exited=1, balance=0.0)],
            [(3, "balance_emptied"), (3, "exited")],
        ),
        (
            [
                update(4, 1, "2024-01-03", is_deleted=True),
                update(2, 1, "2024-01-09", exited=1),
            ],
            [],
        ),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        alerts.take_in(create_updates_df(spark, rows), batch_id)
        assert (
            collect_sorted_rows(table.read().select("update_id", "alert")) == expected
        )


def test_history_scan_is_pruned_to_partitions_needed_by_late_updates(
    spark, warehouse, capsys
):
    def explain_and_pin(df):
        df.explain("formatted")
        return pin(df)

    def capture_batch_plans(batch_id, *rows):
        with patch.object(alert_jobs, "pin", explain_and_pin):
            alerts.take_in(create_updates_df(spark, rows), batch_id)
        return capsys.readouterr().out

    table = warehouse.table("alerts")
    alerts = AttritionAlerts(table)
    for month in (1, 2, 3):
        in_order_update = update(
            month, 1, f"2024-0{month}-01", hascrcard=int(month == 2)
        )
        assert "alerts_history" not in capture_batch_plans(month, in_order_update)
    assert re.search(
        r"PartitionFilters: .*step#\d+L = 3\)",
        capture_batch_plans(4, update(4, 1, "2024-02-15", hascrcard=0)),
    )
    assert collect_sorted_rows(table.read().select("update_id", "alert")) == [
        (4, "card_dropped")
    ]


def test_alerts_for_skewed_account_match_reference_sql(spark, awkward_dir, warehouse):
    table = warehouse.table("alerts")
    query = start_attrition_alerts(
        feeds.replay(spark, UPDATES, awkward_dir), table, heavy_rows=50
    )
    query.awaitTermination()
    assert len(query.recentProgress) >= feeds.REPLAY_BATCHES
    assert_matches_sql(table.read(), streams.ATTRITION_ALERTS_SQL, awkward_dir)
