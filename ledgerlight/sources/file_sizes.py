"""Target file sizes and counts for a table, and write-time partitioning to match them."""

import math

from pyspark.sql import DataFrame

from ledgerlight.sources.scans import UNKNOWN_BYTES, scanned_bytes

MAX_FILE_BYTES = 128 * 2**20
ONE_FILE_TABLE_BYTES = 2**20
# A task that writes one output file may scan up to this many files' worth of input.
SCAN_FACTOR = 4
# Spark's default maximum number of buckets.
MAX_FIXED_PARTITIONS = 100_000


def resolve_target_file_bytes(
    table_bytes: float, target_file_bytes: int | None = None
) -> int:
    """Return ``target_file_bytes`` if set, otherwise a size that scales with the square root of the table size.

    A 100 MB table gets 10 files and a 1 GB table gets 32, so neither is written or read by a
    single task. From 16 GB upwards, the size is capped at ``MAX_FILE_BYTES``.
    """
    scaled_bytes = math.sqrt(
        max(table_bytes, ONE_FILE_TABLE_BYTES) * ONE_FILE_TABLE_BYTES
    )
    return target_file_bytes or min(math.ceil(scaled_bytes), MAX_FILE_BYTES)


def target_file_count(table_bytes: float, target_file_bytes: int | None = None) -> int:
    return max(
        1,
        math.ceil(
            table_bytes / resolve_target_file_bytes(table_bytes, target_file_bytes)
        ),
    )


def fixed_partition_count(scan_df: DataFrame) -> int:
    """Choose a bucket or state partition count from the scan size, since Spark cannot adjust these later."""
    input_bytes = scanned_bytes(scan_df)
    if input_bytes >= UNKNOWN_BYTES:
        raise ValueError(
            "the size of the rows is unknown, so the number of partitions has to be stated"
        )
    min_partitions = min(
        scan_df.sparkSession.sparkContext.defaultParallelism,
        target_file_count(input_bytes),
    )
    return min(
        max(
            min_partitions, target_file_count(input_bytes, SCAN_FACTOR * MAX_FILE_BYTES)
        ),
        MAX_FIXED_PARTITIONS,
    )


def repartition_for_write(
    df: DataFrame,
    input_bytes: int,
    output_bytes: float,
    target_file_bytes: int | None = None,
) -> DataFrame:
    """Coalesce or repartition a shuffle-free plan so its output files need no later compaction.

    The plan scans ``input_bytes`` and is expected to write ``output_bytes``. It is coalesced if the
    input per task stays moderate. A highly selective plan is repartitioned instead, which preserves
    scan parallelism and shuffles only the few remaining rows.
    """
    num_files = target_file_count(output_bytes, target_file_bytes)
    if target_file_count(input_bytes, target_file_bytes) <= SCAN_FACTOR * num_files:
        return df.coalesce(num_files)
    return df.repartition(num_files)
