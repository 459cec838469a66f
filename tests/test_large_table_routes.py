"""Test that large-table code paths (no broadcast joins, many tasks, many files) give the same results."""

from pathlib import Path

import pytest

from ledgerlight.plans import control_totals, gold, layers
from ledgerlight.queries import changes, quality, reports
from ledgerlight.queries.layers import PUBLISHED_GOLD_SQL
from ledgerlight.session import clone_session
from ledgerlight.sources import scratch
from ledgerlight.sources.datasets import CSV_LINES, CUSTOMERS, NEXT_CUSTOMERS, UPDATES
from tests import made_up
from tests.comparing import assert_matches_sql

NUM_FILES = 4
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory):
    """Write the edge-case tables with duplicates and ties spread across multiple files."""
    data_dir = str(tmp_path_factory.mktemp("split"))
    for unused_dataset in (CSV_LINES, NEXT_CUSTOMERS):
        made_up.write_parquet(
            Path(unused_dataset.path(data_dir)), [], unused_dataset.columns
        )
    for dataset, rows in (
        (CUSTOMERS, made_up.make_edge_case_customers()),
        (UPDATES, made_up.make_edge_case_updates()),
    ):
        for part in range(NUM_FILES):
            made_up.write_parquet(
                Path(dataset.path(data_dir), f"{part}.parquet"),
                rows[part::NUM_FILES],
                dataset.columns,
            )
    return data_dir


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            reports.above_peer_average, reports.ABOVE_PEER_AVERAGE_SQL, id="above peers"
        ),
        pytest.param(
            reports.peer_group_score_extremes,
            reports.PEER_GROUP_SCORE_EXTREMES_SQL,
            id="peer extremes",
        ),
        pytest.param(
            reports.largest_balances_per_country,
            reports.LARGEST_BALANCES_PER_COUNTRY_SQL,
            id="largest",
        ),
        pytest.param(
            quality.duplicate_customers,
            quality.DUPLICATE_CUSTOMERS_SQL,
            id="duplicates",
        ),
        pytest.param(quality.surname_repair, quality.SURNAME_REPAIR_SQL, id="repair"),
        pytest.param(
            changes.customer_change_report,
            changes.CUSTOMER_CHANGE_REPORT_SQL,
            id="change report",
        ),
        pytest.param(
            changes.refreshed_age_groups, changes.REFRESHED_AGE_GROUPS_SQL, id="refresh"
        ),
    ],
)
def test_queries_match_sql_without_broadcast_joins(
    spark, split_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(scratch, "scanned_bytes", lambda _: 2**40)
    assert_matches_sql(
        query(clone_session(spark, LARGE_TABLE_CONFIG), split_dir), sql, split_dir
    )


def test_gold_totals_match_sql_when_lists_span_multiple_files(spark, split_dir, reopen):
    warehouse = reopen(target_file_bytes=5000)
    warehouse.bronze.overwrite(CUSTOMERS.read(spark, split_dir))
    layers.build_silver(warehouse)
    assert max(report.files_after for report in gold.publish_gold(warehouse)) > 1
    assert_matches_sql(
        control_totals.gold_totals(warehouse), PUBLISHED_GOLD_SQL, split_dir
    )
