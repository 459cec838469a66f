"""The end-to-end batch pipeline: CSV files to bronze, silver, the gold KPI tables and their export."""

import logging
from dataclasses import dataclass

from ledgerlight.plans import gold, layers
from ledgerlight.plans.export import ExportResult, export_gold
from ledgerlight.plans.gold_changes import ChangeThresholds, gold_changes
from ledgerlight.sources import folders
from ledgerlight.sources.compaction import CompactionResult
from ledgerlight.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The outputs of a successful run. A failed run raises an exception instead."""

    tables: list[CompactionResult]
    export: ExportResult

    def __str__(self) -> str:
        return f"run succeeded: {len(self.tables)} tables stored, {len(self.export.folders)} exported"


def run_medallion(
    csv_path: str,
    warehouse: Warehouse,
    export_folder: str,
    mode: layers.CsvMode = layers.CsvMode.LENIENT,
    set_aside_folder: str | None = None,
    earlier: Warehouse | None = None,
    thresholds: ChangeThresholds = ChangeThresholds(),
) -> RunReport:
    """Rebuild every layer from the CSV files, then export gold.

    Every table is fully overwritten, so the job is safe to rerun after an interruption at any point.
    The export starts only once all gold tables are complete. Unrelated content in the export folder is
    moved to ``set_aside_folder``. If the warehouse of an ``earlier`` run is given, a comparison of the two
    gold layers is first written to ``gold_changes``, and nothing is exported if any metric is flagged.
    """
    spark = warehouse.spark
    folders.require_disjoint_paths(spark, csv_path, export_folder)
    for layer_folder in (
        warehouse.bronze.folder,
        warehouse.silver.folder,
        warehouse.gold_folder,
    ):
        folders.require_disjoint_paths(spark, layer_folder, csv_path)
        folders.require_disjoint_paths(spark, layer_folder, export_folder)

    write_results = [
        layers.ingest_bronze(csv_path, warehouse.create(), mode),
        layers.build_silver(warehouse),
        *gold.publish_gold(warehouse),
    ]
    if earlier is not None:
        _check_change_thresholds(earlier, warehouse, thresholds)
    write_options = warehouse.file_format, warehouse.target_file_bytes
    export_result = export_gold(
        spark, warehouse.gold_folder, export_folder, *write_options, set_aside_folder
    )
    report = RunReport(write_results, export_result)
    log.info("%s", report)
    return report


def _check_change_thresholds(
    earlier: Warehouse, warehouse: Warehouse, thresholds: ChangeThresholds
) -> None:
    changes_table = warehouse.table("gold_changes")
    changes_table.overwrite(gold_changes(earlier.attach(), warehouse, thresholds))
    if anomaly_count := changes_table.read().where("jump").count():
        raise RuntimeError(
            f"gold was not exported: {anomaly_count} figures jumped, as {changes_table.folder} shows"
        )
