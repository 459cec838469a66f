"""Export the gold tables to external storage."""

import logging
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import SparkSession

from ledgerlight.operators.kpis import KPI_NUMBERS
from ledgerlight.session import run_concurrently
from ledgerlight.sources import commits, folders
from ledgerlight.sources.file_sizes import repartition_for_write
from ledgerlight.sources.scans import scanned_bytes
from ledgerlight.sources.tables import kpi_folder_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The export folder of each KPI, and the backup folder for unrelated content, if any was moved."""

    folders: dict[int, str]
    set_aside: str | None


def export_gold(
    spark: SparkSession,
    gold_folder: str,
    export_folder: str,
    file_format: str = "parquet",
    target_file_bytes: int | None = None,
    set_aside_folder: str | None = None,
) -> ExportResult:
    """Sync the export folder so it contains exactly one copy of each gold table and nothing else.

    Previous exports are overwritten. Unrelated content is not owned by this job and is never deleted:
    it is moved to ``set_aside_folder``, which must be on the same file system, and the export fails
    if that folder is not given. Nothing is modified unless every gold table is complete. The copy
    runs on the executors.
    """
    for first, second in combinations(
        filter(None, (gold_folder, export_folder, set_aside_folder)), 2
    ):
        folders.require_disjoint_paths(spark, first, second)
    names = [kpi_folder_name(kpi) for kpi in KPI_NUMBERS]
    for name in names:
        commits.complete_pending_commits(spark, folders.join(gold_folder, name))
    incomplete_tables = [
        name
        for name in names
        if not folders.is_write_complete(spark, folders.join(gold_folder, name))
    ]
    if incomplete_tables:
        raise FileNotFoundError(
            f"{gold_folder} lacks complete tables: {', '.join(incomplete_tables)}"
        )
    unrelated_entries = [
        name
        for name in folders.list_children(spark, export_folder)
        if name not in names
    ]
    if unrelated_entries and set_aside_folder is None:
        raise FileExistsError(
            f"{export_folder} also holds {', '.join(unrelated_entries)}; name a folder to set that aside in"
        )
    backup_path = (
        _move_to_backup(spark, export_folder, unrelated_entries, set_aside_folder)
        if unrelated_entries
        else None
    )

    def export_table(name: str) -> str:
        df = spark.read.format(file_format).load(folders.join(gold_folder, name))
        input_bytes = scanned_bytes(df)
        df = repartition_for_write(df, input_bytes, input_bytes, target_file_bytes)
        target_path = folders.join(export_folder, name)
        df.write.format(file_format).mode("overwrite").save(target_path)
        return target_path

    return ExportResult(
        dict(zip(KPI_NUMBERS, run_concurrently(spark, export_table, names))),
        backup_path,
    )


def _move_to_backup(
    spark: SparkSession, folder: str, names: list[str], backup_root: str
) -> str:
    backup_path = folders.join(backup_root, folders.unique_name("export"))
    folders.mkdirs(spark, backup_path)
    for name in names:
        folders.move(spark, folders.join(folder, name), folders.join(backup_path, name))
    log.warning(
        "moved %d entries that are not gold tables from %s to %s",
        len(names),
        folder,
        backup_path,
    )
    return backup_path
