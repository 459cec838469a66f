"""Size statistics for plain file scans, taken from Spark's cached file listing without triggering a job."""

from pyspark.sql import DataFrame

# When a size is unknown, Spark falls back to an estimate far above this threshold.
UNKNOWN_BYTES = 2**56


def scanned_bytes(scan_df: DataFrame) -> int:
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_count(scan_df: DataFrame) -> int:
    """Count input files in the JVM, since ``DataFrame.inputFiles`` makes one Py4J call per file name."""
    return len(scan_df._jdf.inputFiles())
