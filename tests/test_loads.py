"""Test incremental loads with replayed batches, late-arriving updates and crashes."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ledgerlight.operators.changes import customer_history
from ledgerlight.plans.age_group_refresh import AgeGroupRefresh
from ledgerlight.plans.customer_table import CustomerTable, split_by_load_month
from ledgerlight.plans.latest_records import LatestRecords
from ledgerlight.queries.changes import MERGED_SILVER_SQL, REFRESHED_AGE_GROUPS_SQL
from ledgerlight.sources import increments
from ledgerlight.sources.datasets import CUSTOMERS, UPDATES
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import customers, create_extract_df, update, create_updates_df
from tests.stopping import inject_task_failure, stopped_at


def get_balances_by_customer(table: CustomerTable) -> dict:
    return dict(table.read().select("customerid", "balance").collect())


def test_batches_are_split_at_utc_month_boundaries(spark):
    expected_months = {
        "1969-12-31 23:59:59.5": date(1969, 12, 1),
        "2024-01-31 23:59:59.999999": date(2024, 1, 1),
        "2024-02-01": date(2024, 2, 1),
        "9999-12-31": date(9999, 12, 1),
    }
    rows = [
        update(update_id, 1, "2024-01-01", received_at)
        for update_id, received_at in enumerate(expected_months)
    ]
    batches = [
        (month, collect_sorted_rows(batch.select("update_id")))
        for month, batch in split_by_load_month(create_updates_df(spark, rows))
    ]
    assert batches == [
        (month, [(update_id,)])
        for update_id, month in enumerate(expected_months.values())
    ]


@pytest.mark.parametrize(
    "fold_share", [0, 1000], ids=["always folding", "never folding"]
)
def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, warehouse, fold_share
):
    extract = CUSTOMERS.read(spark, awkward_dir)
    table = CustomerTable.start(
        extract, warehouse.table("current"), buckets=3, fold_share=fold_share
    )
    january, february, march = (
        batch for _, batch in split_by_load_month(UPDATES.read(spark, awkward_dir))
    )
    for batch in (march, january, february, january):
        table.merge(batch)
    assert_matches_sql(table.read(), MERGED_SILVER_SQL, awkward_dir)


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, reopen):
    table = CustomerTable.start(
        create_extract_df(spark, customers({}, {})), reopen().table("current")
    )
    batch = create_updates_df(
        spark,
        [
            update(1, 1, "2024-03-01", is_deleted=True),
            update(2, 3, "2024-03-01", balance=7.0),
        ],
    )
    with pytest.raises(PySparkException):
        table.merge(inject_task_failure(batch, col("update_id") == 2))
    assert get_balances_by_customer(table) == {1: 100.0, 2: 100.0}

    with stopped_at(increments, "relocate"):
        table.merge(batch)
    assert get_balances_by_customer(table) == {2: 100.0, 3: 7.0}

    reopened_table = CustomerTable(reopen().table("current"))
    reopened_table.merge(
        batch.union(create_updates_df(spark, [update(9, 1, "2024-02-01", balance=5.0)]))
    )
    assert get_balances_by_customer(reopened_table) == {2: 100.0, 3: 7.0}


def test_opening_uninitialized_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        CustomerTable(warehouse.table("current"))


def test_each_month_is_published_exactly_once_despite_crashes_and_replays(
    spark, awkward_dir, reopen
):
    extract = CUSTOMERS.read(spark, awkward_dir)
    batches = list(split_by_load_month(UPDATES.read(spark, awkward_dir)))
    job = AgeGroupRefresh(extract, reopen().table("age_groups"))
    job.refresh(*batches[0])
    with stopped_at(increments.AppendTable, "append", once_done=True):
        job.refresh(*batches[1])

    restarted_job = AgeGroupRefresh(extract, reopen().table("age_groups"))
    for month, batch in [*batches, batches[-1]]:
        restarted_job.refresh(month, batch)
    assert_matches_sql(
        restarted_job.table.read(), REFRESHED_AGE_GROUPS_SQL, awkward_dir
    )


def test_late_updates_for_published_month_apply_from_next_month(spark, reopen):
    extract = create_extract_df(spark, customers({}))
    updates = [
        update(1, 2, "2024-01-05"),
        update(2, 3, "2024-01-25"),
        update(3, 4, "2024-02-05"),
    ]
    for num_received in (1, 2, 3):
        job = AgeGroupRefresh(extract, reopen().table("age_groups"))
        job.catch_up(create_updates_df(spark, updates[num_received - 1 : num_received]))
    assert collect_sorted_rows(job.table.read().select("load_month", "customers")) == [
        (date(2024, 1, 1), 2),
        (date(2024, 2, 1), 4),
    ]


def test_multi_month_catch_up_looks_up_customers_once(spark, awkward_dir, warehouse):
    job = AgeGroupRefresh(
        CUSTOMERS.read(spark, awkward_dir), warehouse.table("age_groups")
    )
    original_lookup = LatestRecords.stored_records
    with patch.object(
        LatestRecords, "stored_records", autospec=True, side_effect=original_lookup
    ) as lookup_spy:
        job.catch_up(UPDATES.read(spark, awkward_dir))
    assert (
        lookup_spy.call_count,
        job.table.read().select("load_month").distinct().count(),
    ) == (1, 3)


def test_history_skips_noop_updates_and_leaves_gap_after_deletion(spark):
    updates = [
        update(1, 1, "2024-01-01", surname="As?h"),
        update(2, 1, "2024-02-01", balance=1.0),
        update(3, 1, "2024-02-01", balance=2.0),
        update(4, 1, "2024-03-01", is_deleted=True),
        update(5, 1, "2024-04-01", balance=2.0),
        update(6, 2, "2024-04-01", is_deleted=True),
    ]
    history = customer_history(
        create_extract_df(spark, customers({})), create_updates_df(spark, updates)
    )
    assert collect_sorted_rows(
        history.select("version", "valid_from", "valid_to", "balance")
    ) == [
        (1, None, datetime(2024, 2, 1), 100.0),
        (2, datetime(2024, 2, 1), datetime(2024, 3, 1), 2.0),
        (3, datetime(2024, 4, 1), None, 2.0),
    ]
