"""Compaction of a table's small files into fewer, larger files."""

import logging
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlight.session import run_concurrently, clone_session
from ledgerlight.sources import commits, folders
from ledgerlight.sources.file_sizes import resolve_target_file_bytes
from ledgerlight.sources.tables import FILE_FORMATS, Table, describe_table

log = logging.getLogger(__name__)

# A file is a compaction candidate if it is smaller than the target size divided by this factor.
SMALL_FILE_FACTOR = 4


@dataclass(frozen=True)
class CompactionResult:
    """Total and per-partition file counts before and after compaction. Unpartitioned tables use the key ``''``."""

    table: str
    files_before: int
    files_after: int
    partitions: dict[str, tuple[int, int]] = field(repr=False)


def store(df: DataFrame, table: Table) -> CompactionResult:
    """Overwrite the table with ``df``, register it in the catalog and compact it."""
    table.overwrite(df)
    return _compact(table, table.sql_name, df.schema)


def compact_table(
    spark: SparkSession,
    table_name: str,
    target_file_bytes: int | None = None,
    retention_seconds: float = 0,
) -> CompactionResult:
    """Compact the files that are far below the target size in each partition of a registered table.

    The default target is derived from the table size. Other files are neither read nor moved.
    Compacted files replace the small files in the table's own folder, so reads by name and by path
    stay consistent, in this application and in later ones. An interrupted run loses no data.
    """
    metadata = describe_table(spark, table_name)
    if metadata.get("provider") not in FILE_FORMATS or "num_buckets" in metadata:
        raise ValueError(
            f"{table_name} is not a table of Parquet or ORC files without buckets"
        )
    folders.require_no_stream_metadata(spark, metadata["location"])
    data_schema = (
        spark.table(table_name).drop(*metadata.get("partition_columns", [])).schema
    )
    table_args = (
        metadata["namespace"][-1],
        metadata["table_name"],
        metadata["location"],
        metadata["provider"],
    )
    return _compact(
        Table(spark, *table_args, target_file_bytes, retention_seconds),
        table_name,
        data_schema,
    )


def files_per_partition(table: Table) -> Counter[str]:
    return Counter(
        map(_partition_of, folders.list_data_files(table.spark, table.folder))
    )


def _compact(
    table: Table, table_name: str, data_schema: StructType
) -> CompactionResult:
    spark = table.spark
    commits.complete_pending_commits(spark, table.folder, table.retention_seconds)
    file_sizes = folders.list_data_files(spark, table.folder)
    target_bytes = resolve_target_file_bytes(
        sum(file_sizes.values()), table.target_file_bytes
    )
    small_files = defaultdict(list)
    for path, size in file_sizes.items():
        if size * SMALL_FILE_FACTOR < target_bytes:
            small_files[_partition_of(path)].append(path)
    files_to_compact = {
        partition: paths for partition, paths in small_files.items() if len(paths) > 1
    }

    def write_compacted_files(staging_dir: str) -> None:
        session = _bin_packing_session(spark, target_bytes)

        def compact_partition(partition: str) -> None:
            paths = [
                folders.escape_glob(folders.join(table.folder, path))
                for path in files_to_compact[partition]
            ]
            df = session.read.load(paths, table.file_format, data_schema)
            df.write.format(table.file_format).save(
                folders.join(staging_dir, partition)
            )

        run_concurrently(spark, compact_partition, files_to_compact)

    counts_before = counts_after = Counter(map(_partition_of, file_sizes))
    if files_to_compact:
        replaced_files = [path for paths in files_to_compact.values() for path in paths]
        change_id = folders.unique_name("compaction")
        commits.add_files(
            spark,
            table.folder,
            change_id,
            write_compacted_files,
            table.retention_seconds,
            replaced_files,
        )
        counts_after = files_per_partition(table)
        log.info(
            "compacted %s from %d to %d files",
            table_name,
            counts_before.total(),
            counts_after.total(),
        )
    spark.catalog.refreshTable(table_name)
    return CompactionResult(
        table_name,
        counts_before.total(),
        counts_after.total(),
        {p: (counts_before[p], counts_after[p]) for p in counts_before},
    )


def _partition_of(path: str) -> str:
    return path.rpartition("/")[0]


def _bin_packing_session(spark: SparkSession, bytes_per_task: int) -> SparkSession:
    """Return a session that bin-packs input files into evenly sized scan tasks, regardless of file size skew.

    Each task then writes one file of the target size, without a shuffle.
    """
    scan_conf = {
        "maxPartitionBytes": bytes_per_task,
        "openCostInBytes": 0,
        "minPartitionNum": 1,
    }
    return clone_session(
        spark,
        {f"spark.sql.files.{key}": str(value) for key, value in scan_conf.items()},
    )
