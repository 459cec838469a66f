"""Tests for table storage, file sizing, and scratch directories."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from ledgerlight.session import run_concurrently, clone_session
from ledgerlight.sources import commits, folders, increments, retention, scratch
from ledgerlight.sources.compaction import compact_table
from ledgerlight.sources.file_sizes import repartition_for_write, target_file_count
from ledgerlight.sources.increments import AppendTable, SnapshotTable
from ledgerlight.sources.scans import scanned_bytes
from ledgerlight.sources.tables import Warehouse
from tests.comparing import assert_dataframes_equal, column, collect_sorted_rows
from tests.made_up import make_edge_case_customers, create_extract_df
from tests.stopping import SimulatedCrash, inject_task_failure, stopped_at


@pytest.fixture
def scattered(spark, warehouse):
    table = warehouse.table("scattered")
    table.overwrite(
        spark.range(0, 64_000, numPartitions=32).select(xxhash64("id").alias("id"))
    )
    return table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_replaces_existing_rows_and_round_trips(spark, reopen, file_format):
    df = create_extract_df(spark, make_edge_case_customers())
    table = reopen(file_format=file_format).bronze
    table.overwrite(spark.range(3))
    table.overwrite(df)
    assert_dataframes_equal(table.read(), df)
    assert_dataframes_equal(reopen(file_format=file_format).bronze.attach().read(), df)


def test_table_path_supports_spaces_and_quotes(spark, tmp_path):
    table = (
        Warehouse(spark, str(tmp_path / "Ann's tables"), folders.unique_name("test"))
        .create()
        .silver
    )
    table.overwrite(spark.range(0, 8, numPartitions=8))
    assert compact_table(spark, table.sql_name).files_after == 1
    assert table.read().count() == 8


def test_failed_initial_write_does_not_expose_partial_table(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.silver.overwrite(
            inject_task_failure(spark.range(100), col("id") == 99)
        )
    assert not warehouse.silver.is_registered()
    with pytest.raises(FileNotFoundError):
        warehouse.silver.attach()


def test_failed_overwrite_keeps_existing_rows_readable(spark, warehouse, reopen):
    table = warehouse.silver
    table.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(inject_task_failure(spark.range(100), col("id") == 99))
    for df in (
        table.read(),
        spark.read.parquet(table.folder),
        reopen().silver.attach().read(),
    ):
        assert collect_sorted_rows(df) == [(0,), (1,)]
    table.overwrite(table.read().withColumn("id", col("id") + 10))
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_overwrite_interrupted_between_renames_recovers_complete_table(
    spark, reopen, renames
):
    reopen().silver.overwrite(spark.range(2))
    with stopped_at(folders, "move", passing=renames):
        reopen().silver.overwrite(spark.range(5, 6))
    assert collect_sorted_rows(reopen().silver.attach().read()) == (
        [(5,)] if renames == 2 else [(0,), (1,)]
    )


def test_cleanup_deletes_only_application_owned_files_after_retention(
    spark, reopen, monkeypatch
):
    def get_leftover_row_counts():
        return sorted(
            spark.read.parquet(folder).count()
            for folder in commits.list_leftover_folders(spark, table.folder)
        )

    table = reopen(retention_seconds=60).silver
    spark.range(1).write.parquet(table.folder)
    for row_count in (2, 3):
        table.overwrite(spark.range(row_count))
    assert get_leftover_row_counts() == [1, 2]
    monkeypatch.setattr(
        retention, "time", SimpleNamespace(monotonic=lambda: time.monotonic() + 61)
    )
    table.attach()
    assert get_leftover_row_counts() == [1]


def test_target_file_size_and_count_scale_with_table_size():
    sizes = [0, 2**20, 100 * 2**20, 2**30, 2**40]
    assert [target_file_count(size) for size in sizes] == [1, 1, 10, 32, 8192]


def test_repartition_preserves_scan_parallelism_for_small_output(spark):
    df = spark.range(0, 1000, numPartitions=32).select(
        spark_partition_id().alias("task")
    )
    repartitioned_df = repartition_for_write(df, input_bytes=2**30, output_bytes=1000)
    assert (
        repartitioned_df.rdd.getNumPartitions(),
        len(set(column(repartitioned_df, "task"))),
    ) == (1, 32)


def test_compaction_respects_target_size_and_is_idempotent(spark, scattered):
    expected_rows = collect_sorted_rows(scattered.read())
    target_bytes = scanned_bytes(scattered.read()) // 4 + 1
    first_run, second_run = (
        compact_table(spark, scattered.sql_name, target_bytes) for _ in range(2)
    )
    assert (first_run.files_before, first_run.files_after, second_run.files_after) == (
        32,
        4,
        4,
    )
    assert (
        collect_sorted_rows(scattered.read())
        == collect_sorted_rows(spark.read.parquet(scattered.folder))
        == expected_rows
    )


def test_compaction_rebalances_skewed_files(spark, warehouse):
    table = warehouse.table("uneven")
    table.overwrite(
        spark.range(0, 80_000, 1, 4)
        .union(spark.range(0, 60, 1, 60))
        .select(xxhash64("id").alias("id"))
    )
    compact_table(spark, table.sql_name, target_file_bytes=170_000)
    rows_per_file = column(table.read().groupBy("_metadata.file_name").count(), "count")
    assert (
        sum(rows_per_file) == 80_060
        and len(rows_per_file) <= 5
        and max(rows_per_file) < 21_000
    )


def test_compaction_merges_small_files_and_skips_large_files(spark, warehouse):
    table = warehouse.table("mixed")
    table.overwrite(
        spark.range(0, 120_000, 1, 6)
        .union(spark.range(0, 8, 1, 8))
        .select(xxhash64("id").alias("id"))
    )
    large_files = {
        path
        for path, size in folders.list_data_files(spark, table.folder).items()
        if size >= 150_000
    }
    assert (
        len(large_files),
        compact_table(spark, table.sql_name, 150_000).files_after,
    ) == (6, 7)
    assert large_files < folders.list_data_files(spark, table.folder).keys()


def test_compaction_and_later_inserts_persist_across_catalog_reset(
    spark, scattered, reopen
):
    compact_table(spark, scattered.sql_name)
    spark.range(0, 10, 1, 1).write.insertInto(scattered.sql_name)
    for df in (
        reopen().table("scattered").attach().read(),
        spark.read.parquet(scattered.folder),
    ):
        assert (len(df.inputFiles()), df.count()) == (2, 64_010)


def test_partitions_are_compacted_independently(spark, warehouse):
    table_name = warehouse.table("by_kind").sql_name
    df = spark.range(0, 90, 1, 5).selectExpr(
        "id", "array('a b', 'x/[y]', NULL)[int(id % 3)] AS kind"
    )
    df.write.partitionBy("kind").saveAsTable(table_name)
    assert list(compact_table(spark, table_name).partitions.values()) == [(5, 1)] * 3
    assert_dataframes_equal(spark.table(table_name), df)


@pytest.mark.parametrize("renames", [0, 1, 2, 9])
def test_interrupted_compaction_preserves_all_rows(spark, scattered, renames):
    expected_rows = collect_sorted_rows(scattered.read())
    with stopped_at(folders, "move", passing=renames):
        compact_table(spark, scattered.sql_name)
    assert collect_sorted_rows(scattered.attach().read()) == expected_rows
    assert compact_table(spark, scattered.sql_name).files_after == 1
    assert collect_sorted_rows(scattered.read()) == expected_rows


def test_append_is_idempotent_and_atomic_per_step(spark, reopen):
    table = AppendTable(reopen().table("log"), spark.range(0).schema)
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    with pytest.raises(PySparkException):
        table.append(1, inject_task_failure(spark.range(100), col("id") == 99))
    assert collect_sorted_rows(table.table.read()) == [(0, 0), (1, 0)]

    reopened_table = AppendTable(reopen().table("log"), table.columns)
    reopened_table.append(1, spark.range(7, 8))
    assert collect_sorted_rows(reopened_table.table.read()) == [(0, 0), (1, 0), (7, 1)]


def test_snapshot_can_be_derived_from_previous_snapshot(spark, reopen):
    table = SnapshotTable(reopen().table("latest"), spark.range(0).schema)
    assert collect_sorted_rows(table.table.read()) == []
    table.publish(0, spark.range(2))
    table.publish(1, table.table.read().withColumn("id", col("id") + 10))
    assert collect_sorted_rows(
        SnapshotTable(reopen().table("latest"), table.columns).table.read()
    ) == [(10,), (11,)]


def test_superseded_snapshot_is_deleted_only_after_reader_grace_period(
    spark, warehouse, monkeypatch
):
    table = SnapshotTable(warehouse.table("latest"), spark.range(0).schema)
    for step in (0, 1):
        table.publish(step, spark.range(step + 1))
    assert spark.read.parquet(table.folder_of(0)).count() == 1
    monkeypatch.setattr(increments, "READING_SECONDS", 0)
    table.publish(2, spark.range(3))
    assert (
        not folders.exists(spark, table.folder_of(1))
        and table.table.read().count() == 3
    )


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    scratch_dir = scratch.scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folders.contains(spark, checkpoint_dir, scratch_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_short_lived_scratch_deletes_only_folders_created_in_scope(spark):
    existing_dir = scratch.scratch_folder(spark, "test")
    with scratch.short_lived_scratch(spark):
        scoped_dir = scratch.scratch_folder(spark, "test")
    assert folders.exists(spark, existing_dir) and not folders.exists(spark, scoped_dir)


def test_contains_normalizes_paths_and_excludes_siblings_with_same_prefix(
    spark, tmp_path: Path
):
    assert folders.contains(spark, str(tmp_path), f"file:{tmp_path}/gold/../silver")
    assert not folders.contains(
        spark, str(tmp_path / "gold"), str(tmp_path / "gold_export")
    )


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    spark.conf.set("ledgerlight.test.inherited", "yes")
    # A second builder adds options to the session config that cannot be set on any session at runtime.
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "77"})
    assert session.conf.get("ledgerlight.test.inherited") == "yes"
    assert (
        session.conf.get("spark.sql.shuffle.partitions")
        == "77"
        != spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert (
        SparkSession.builder.getOrCreate().conf.get("spark.sql.shuffle.partitions")
        != "77"
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 2, 11]
    ) == [30, 2, 11]

    def fail(_):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, range(20))
