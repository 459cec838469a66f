"""Test each CLI command with an empty catalog to simulate a new Spark application."""

import pytest

from ledgerlight import schema
from ledgerlight.cli import main
from ledgerlight.sources import folders
from tests.comparing import column, collect_sorted_rows
from tests.made_up import (
    make_csv_line,
    make_customers,
    update,
    write_csv,
    write_parquet,
)


@pytest.fixture
def command(spark, tmp_path):
    def run(*args, output=False):
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "store"),
            "--database",
            folders.unique_name("test"),
        ]
        output_dir = str(tmp_path / folders.unique_name("output"))
        main(
            [
                *map(str, args),
                *warehouse_args,
                *(["--output", output_dir] if output else []),
            ]
        )
        return spark.read.parquet(output_dir) if output else None

    return run


@pytest.fixture
def extract(tmp_path):
    return write_parquet(
        tmp_path / "extract.parquet",
        make_customers(age=[25, 45], exited=[0, 1]),
        schema.EXTRACT,
    )


def test_kpi_reflects_full_run_and_erasure(command, tmp_path, capsys):
    csv_path = write_csv(
        tmp_path / "extract.csv", [make_csv_line(), make_csv_line(), "end of file"]
    )
    command(
        "run", "--csv", csv_path, "--export", tmp_path / "export", "--mode", "strict"
    )
    assert "run succeeded" in capsys.readouterr().out
    assert collect_sorted_rows(command("kpi", 5, output=True)) == [("France", 2)]

    updates_path = write_parquet(
        tmp_path / "load.parquet",
        [update(1, 1, "2024-01-01", is_deleted=True)],
        schema.UPDATES,
    )
    command("erase", "--updates", updates_path, "--export", tmp_path / "export")
    assert collect_sorted_rows(command("kpi", 5, output=True)) == []


def test_stream_continues_from_merged_table(command, extract, tmp_path):
    updates_path = write_parquet(
        tmp_path / "load.parquet",
        [update(1, 1, "2024-01-01", is_deleted=True)],
        schema.UPDATES,
    )
    write_parquet(
        tmp_path / "inbox" / "next.parquet",
        [update(2, 3, "2024-01-02")],
        schema.UPDATES,
    )
    command("merge", "--extract", extract, "--updates", updates_path)
    current = command(
        "stream", "current_customers", "--source", tmp_path / "inbox", output=True
    )
    assert sorted(column(current, "customerid")) == [2, 3]


def test_refresh_updates_age_groups(command, extract, tmp_path):
    updates_path = write_parquet(
        tmp_path / "load.parquet", [update(1, 1, "2024-01-01", age=41)], schema.UPDATES
    )
    metrics = command(
        "refresh", "--extract", extract, "--updates", updates_path, output=True
    )
    assert collect_sorted_rows(metrics.select("age_group", "customers")) == [("40s", 2)]


def test_reconcile_reports_update_missing_from_extract(command, extract, tmp_path):
    updates_path = write_parquet(
        tmp_path / "load.parquet", [update(1, 1, "2024-01-01", age=26)], schema.UPDATES
    )
    mismatches = command(
        "reconcile",
        "--extract",
        extract,
        "--updates",
        updates_path,
        "--next-extract",
        extract,
        output=True,
    )
    assert collect_sorted_rows(mismatches) == [(1, "differs", "age", 0.0, 1)]


def test_archive_is_idempotent_per_batch_name(spark, command, tmp_path):
    updates_path = write_parquet(
        tmp_path / "load.parquet", [update(1, 1, "2024-01-01")], schema.UPDATES
    )
    for batch_name in ("monday", "tuesday", "monday"):
        command("archive", batch_name, "--updates", updates_path)
    archived = spark.read.parquet(str(tmp_path / "store" / "update_archive"))
    assert (archived.count(), len(archived.inputFiles())) == (2, 1)


def test_lists_superseded_files_from_external_writer(spark, command, warehouse, capsys):
    spark.range(7).write.parquet(warehouse.silver.folder)
    warehouse.silver.overwrite(spark.range(1))
    command("leftovers")
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 7


def test_kpi_reflects_streamed_csv_files(command, tmp_path):
    write_csv(tmp_path / "inbox" / "first.csv", [make_csv_line(surname="A?h")])
    command("stream-csv", "--source", tmp_path / "inbox")
    assert collect_sorted_rows(command("kpi", 4, output=True)) == [("Ah", 1)]


def test_training_and_scoring(command, extract):
    command("train", "exit_risk", "--extract", extract)
    assert column(
        command("score", "exit_risk", "--extract", extract, output=True), "exit_risk"
    ) == [0.5, 0.5]


def test_compaction_reports_file_counts(spark, warehouse, capsys):
    warehouse.bronze.overwrite(spark.range(0, 8, numPartitions=8))
    main(["compact", warehouse.bronze.sql_name])
    assert "files_before=8, files_after=1" in capsys.readouterr().out


def test_predefined_query_prints_results(spark, awkward_dir, capsys):
    main(["query", "reports.country_report", "--data", awkward_dir])
    assert "France" in capsys.readouterr().out
