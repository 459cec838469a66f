"""Tests for comparing, reconciling, archiving, and erasing stored data."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ledgerlight.operators.changes import customers_as_of
from ledgerlight.plans import erasure, gold, layers
from ledgerlight.plans.control_totals import layer_totals
from ledgerlight.plans.customer_table import split_by_load_month
from ledgerlight.plans.erasure import ErasureIncomplete, erase_customers
from ledgerlight.plans.gold_changes import ChangeThresholds, gold_changes
from ledgerlight.plans.reconciliation import reconcile
from ledgerlight.plans.update_archive import UpdateArchive
from ledgerlight.queries.changes import ARCHIVED_UPDATES_SQL, MERGED_SILVER_SQL
from ledgerlight.session import clone_session
from ledgerlight.sources import folders, retention
from ledgerlight.sources.datasets import CUSTOMERS, UPDATES
from ledgerlight.sources.scratch import BROADCAST_SETTING
from ledgerlight.sources.tables import Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_dataframes_equal,
    column,
    collect_sorted_rows,
)
from tests.made_up import make_customers, create_extract_df, update, create_updates_df
from tests.stopping import stopped_at


def test_compare_gold_flags_count_changes_above_both_thresholds_and_missing_means(
    spark, warehouse, tmp_path
):
    baseline = Warehouse(
        spark, str(tmp_path / "earlier"), folders.unique_name("test")
    ).create()
    for target, ages in (
        (baseline, [25] * 30 + [35, 45] * 5 + [55]),
        (warehouse, [25] * 33 + [35] * 7 + [45] * 8),
    ):
        target.bronze.overwrite(create_extract_df(spark, make_customers(age=ages)))
        layers.build_silver(target)
        gold.publish_gold(target, [8, 20, 23])
    changes_df = gold_changes(
        baseline, warehouse, ChangeThresholds(share=0.1, count=2), [8, 20, 23]
    )
    assert collect_sorted_rows(changes_df.where("jump OR kpi = 8")) == [
        (8, "row_count", None, 0.0, 0.0, False),
        (8, "total_balance", None, 0.0, 0.0, False),
        (20, "count", "40s", 5.0, 8.0, True),
        (23, "average_tenure", "50s", 3.0, None, True),
    ]


def test_reconciliation_breaks_report_extract_lag_in_updates(spark, warehouse):
    updates = [
        *[
            update(1, 1, "2024-01-01", balance=1.0),
            update(2, 1, "2024-01-02", balance=2.0),
        ]
        * 2,
        update(3, 2, "2024-01-01", is_deleted=True),
        update(4, 9, "2024-01-01"),
    ]
    next_extract = make_customers(
        customerid=[1, 2, 3, 4, None], balance=[100.0, 100.0, 100.0, 100.01, 5.0]
    )
    extract_df = create_extract_df(spark, make_customers(surname=["As?h"] * 4))
    breaks = warehouse.table("breaks")
    assert reconcile(
        extract_df,
        create_updates_df(spark, updates),
        create_extract_df(spark, next_extract),
        breaks,
    ) == (1, 4, 1)
    assert collect_sorted_rows(breaks.read()) == [
        (1, "differs", "balance", 98.0, 2),
        (2, "only_extract", None, 100.0, 1),
        (4, "differs", "balance", 0.01, None),
        (9, "only_merged", None, -100.0, 1),
    ]


def test_actual_and_known_bases_match_merged_table_after_last_update_arrives(
    spark, awkward_dir
):
    extract_df = CUSTOMERS.read(spark, awkward_dir)
    updates_df = UPDATES.read(spark, awkward_dir)
    as_of_df = customers_as_of(
        extract_df, updates_df, datetime(2030, 1, 1), heavy_rows=60
    ).drop("update_id")
    assert_matches_sql(
        as_of_df,
        f"SELECT unnest(['actual', 'known']) AS basis, * FROM ({MERGED_SILVER_SQL})",
        awkward_dir,
    )


def test_known_basis_includes_update_received_at_as_of_time(spark):
    updates = [
        update(n, 1, f"2024-0{n}-01", f"2024-02-0{n}", balance=float(n)) for n in (1, 2)
    ]
    as_of_df = customers_as_of(
        create_extract_df(spark, []),
        create_updates_df(spark, updates),
        datetime(2024, 2, 1),
    )
    assert collect_sorted_rows(as_of_df.select("basis", "balance")) == [
        ("actual", 2.0),
        ("known", 1.0),
    ]


def test_archive_append_is_idempotent_across_crashes_and_compaction(
    spark, awkward_dir, reopen
):
    def open_archive():
        return UpdateArchive(reopen().table("archive"))

    first_load, second_load, third_load = (
        (str(month), df)
        for month, df in split_by_load_month(UPDATES.read(spark, awkward_dir))
    )
    open_archive().append(*first_load)
    with stopped_at(folders, "move", once_done=True, passing=1):
        open_archive().append(*second_load)
    open_archive().append(*second_load)
    with stopped_at(folders, "move", once_done=True, passing=1):
        open_archive().compact()
    assert {
        files_after for _, files_after in open_archive().compact().partitions.values()
    } == {1}

    archive = open_archive()
    for load in (third_load, first_load):
        archive.append(*load)
    catalog_df = archive.table.read()
    path_df = spark.read.parquet(archive.table.folder)
    assert_matches_sql(catalog_df, ARCHIVED_UPDATES_SQL, awkward_dir)
    assert sorted(catalog_df.inputFiles()) == sorted(path_df.inputFiles())
    assert len(path_df.inputFiles()) == len(
        list(Path(archive.table.folder).rglob("*.parquet"))
    )


def test_erasure_resumes_after_crash_and_reports_unowned_files(
    spark, warehouse, reopen, tmp_path, monkeypatch
):
    extract_df = create_extract_df(
        spark, make_customers(creditscore=[900, 700, 600, 500])
    )
    export_dir = str(tmp_path / "export")
    warehouse.bronze.overwrite(extract_df)
    monkeypatch.setattr(retention, "_own_files", set())
    layers.build_silver(warehouse)
    gold.publish_gold(warehouse)
    erasure_ids_df = spark.sql("SELECT 1L AS customerid")
    with stopped_at(erasure, "publish_gold"):
        erase_customers(erasure_ids_df, warehouse, export_dir)
    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_customers(erasure_ids_df, reopen(retention_seconds=3600), export_dir)

    (old_bronze_dir,) = exc_info.value.places
    assert column(
        spark.read.parquet(old_bronze_dir).where("customerid = 1"), "creditscore"
    ) == [900]
    assert sorted(column(spark.read.parquet(f"{export_dir}/kpi1"), "creditscore")) == [
        500,
        700,
    ]
    other_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != folders.name_of(old_bronze_dir)
    ]
    assert not [
        path
        for path in other_files
        if 1 in pq.read_table(path).to_pydict().get("customerid", [])
    ]


@pytest.mark.parametrize(("broadcast_bytes", "read_again"), [(10**6, 1), (1, 19)])
def test_erasure_totals_and_verification_share_one_scan_when_ids_fit_broadcast(
    spark, warehouse, tmp_path, broadcast_bytes, read_again
):
    spark = clone_session(spark, {BROADCAST_SETTING: str(broadcast_bytes)})
    export_dir = str(tmp_path / "export")
    warehouse = replace(warehouse, spark=spark)
    customers = (
        make_customers(
            customerid=[1, 1, 2, None, 3], balance=[1.0, 2.0, 4.0, 8.0, None]
        )
        * 2
    )
    warehouse.bronze.overwrite(create_extract_df(spark, customers))
    layers.build_silver(warehouse)
    gold.publish_gold(warehouse)
    warehouse.gold(2).read().write.parquet(f"{export_dir}/kpi2")

    erasure_ids_df = spark.sql("SELECT explode(array(1L, 1L, 99L, NULL)) AS customerid")
    totals = warehouse.table("totals")
    # With the re-export skipped, the stale export still contains the erased rows and verification must detect it.
    with patch.object(erasure, "export_gold"), patch.object(
        erasure, "_rows_of", wraps=erasure._rows_of
    ) as search_spy:
        with pytest.raises(ErasureIncomplete) as exc_info:
            erase_customers(erasure_ids_df, warehouse, export_dir, totals=totals)
    assert exc_info.value.places == ["export 2"]
    assert (
        sum("customerid" in df.columns for df in search_spy.call_args.args[1].values())
        == read_again
    )
    assert collect_sorted_rows(totals.read().where("kpi = 2")) == [
        ("export", 2, 10, 30.0),
        ("gold", 2, 6, 24.0),
    ]
    assert_dataframes_equal(totals.read(), layer_totals(warehouse, export_dir))
