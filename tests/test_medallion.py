"""Tests for the batch medallion pipeline, from CSV ingestion to export."""

from pathlib import Path

import pytest

from ledgerlight.plans import control_totals, gold, layers
from ledgerlight.plans.export import export_gold
from ledgerlight.plans.medallion import run_medallion
from ledgerlight.queries.kpis import SQL_BY_NUMBER
from ledgerlight.queries.layers import FULL_RUN_SQL, build_gold_warehouse
from tests.comparing import assert_matches_sql, assert_dataframes_equal, column
from tests.made_up import (
    CSV_HEADER,
    make_edge_case_lines,
    make_csv_line,
    write_csv,
    write_tables,
)
from tests.stopping import stopped_at


def test_restart_cleans_up_interrupted_run_and_previous_export(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "export"
    for stale_file in ("kpi1/old.csv", "archive/last_year/old.csv"):
        write_csv(export_dir / stale_file, [])
    with stopped_at(gold, "store", once_done=True):
        run_medallion(
            write_csv(tmp_path / "first.csv", [make_csv_line()] * 9),
            warehouse,
            str(export_dir),
        )
    assert warehouse.gold(1).read().count() == 18
    assert sorted(path.name for path in export_dir.iterdir()) == ["archive", "kpi1"]

    second_csv = write_csv(tmp_path / "second.csv", make_edge_case_lines())
    backup_dir = tmp_path / "shelf"
    report = run_medallion(
        second_csv, warehouse, str(export_dir), set_aside_folder=str(backup_dir)
    )
    assert str(report) == "run succeeded: 36 tables stored, 34 exported"
    totals_df = control_totals.layer_totals(warehouse, str(export_dir))
    assert_matches_sql(
        totals_df,
        FULL_RUN_SQL,
        write_tables(tmp_path / "second", lines=make_edge_case_lines()),
    )
    assert_dataframes_equal(
        spark.read.parquet(report.export.folders[1]), warehouse.gold(1).read()
    )
    assert {path.name for path in export_dir.iterdir()} == {
        f"kpi{number}" for number in range(1, 35)
    }
    assert list(tmp_path.rglob("old.csv")) == [
        Path(report.export.set_aside, "archive/last_year/old.csv")
    ]
    assert Path(report.export.set_aside).parent == backup_dir


@pytest.fixture(scope="module")
def published(spark, awkward_dir):
    return build_gold_warehouse(spark, awkward_dir)


def test_gold_tables_match_kpi_reference_sql(published, awkward_dir):
    for number, sql in SQL_BY_NUMBER.items():
        assert_matches_sql(published.gold(number).read(), sql, awkward_dir)


def test_export_rejects_unmanaged_files_without_moving_them(spark, published, tmp_path):
    unmanaged_file = write_csv(tmp_path / "export" / "notes.csv", [])
    with pytest.raises(FileExistsError, match="notes.csv"):
        export_gold(spark, published.gold_folder, str(tmp_path / "export"))
    assert [str(path) for path in tmp_path.rglob("*.*")] == [unmanaged_file]


def test_large_kpi_change_blocks_export(spark, published, warehouse, tmp_path):
    path = write_csv(tmp_path / "tiny.csv", [make_csv_line()])
    with pytest.raises(RuntimeError, match="figures jumped"):
        run_medallion(path, warehouse, str(tmp_path / "export"), earlier=published)
    assert not (tmp_path / "export").exists()
    assert column(
        warehouse.table("gold_changes")
        .read()
        .where("kpi = 2 AND measure = 'row_count'"),
        "jump",
    ) == [True]


@pytest.mark.parametrize(
    ("mode", "surnames"), [("lenient", ["Ah", "Birch"]), ("strict", ["Ah"])]
)
def test_csv_mode_controls_invalid_line_handling(warehouse, tmp_path, mode, surnames):
    path = write_csv(
        tmp_path / "extract.csv",
        [make_csv_line(surname="A?h"), make_csv_line(surname="Birch", age="")],
    )
    layers.ingest_bronze(path, warehouse, layers.CsvMode(mode))
    layers.build_silver(warehouse)
    assert sorted(column(warehouse.silver.read(), "surname")) == surnames


def test_extra_column_propagates_to_row_level_gold_tables(reopen, tmp_path):
    warehouse = reopen(file_format="orc")
    path = tmp_path / "extract.csv"
    path.write_text(f"Branch,{CSV_HEADER}\nnorth,{make_csv_line()}\n")
    layers.ingest_bronze(str(path), warehouse, layers.CsvMode.INFERRED)
    layers.build_silver(warehouse)
    gold.publish_gold(warehouse, [2, 8])
    assert column(warehouse.gold(2).read(), "branch") == ["north"]
    assert column(warehouse.gold(8).read(), "branch") == []


def test_incomplete_gold_is_not_exported(spark, warehouse, tmp_path):
    warehouse.gold(1).overwrite(spark.range(1))
    with pytest.raises(FileNotFoundError, match="kpi2"):
        export_gold(spark, warehouse.gold_folder, str(tmp_path / "export"))
    assert not (tmp_path / "export").exists()


@pytest.mark.parametrize(
    ("csv", "export"),
    [
        ("in/a.csv", "store"),
        ("in/a.csv", "in"),
        ("store/silver/a.csv", "out"),
        ("a.csv", "store/gold/x"),
    ],
)
def test_overlapping_paths_are_rejected(warehouse, tmp_path, csv, export):
    path = write_csv(tmp_path / csv, [make_csv_line()])
    with pytest.raises(ValueError, match="must not contain each other"):
        run_medallion(path, warehouse, str(tmp_path / export))
    assert Path(path).exists()
