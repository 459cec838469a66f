"""Streaming file sources, and replays of stored tables for backfills."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ledgerlight.sources import folders
from ledgerlight.sources.csv_files import LINE_SCHEMA
from ledgerlight.sources.datasets import CSV_LINES, Dataset
from ledgerlight.sources.scans import file_count
from ledgerlight.sources.scratch import scratch_folder

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
# By default, Spark silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "100000d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they land in a folder."""
    return _file_reader(spark, files_per_batch).schema(columns).parquet(folder)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream raw lines from CSV files as they land in a folder."""
    return _file_reader(spark, files_per_batch).schema(LINE_SCHEMA).text(folder)


def replay(
    spark: SparkSession,
    dataset: Dataset,
    data_dir: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay a stored table as a multi-batch stream, copying the selected columns only if it has too few files."""
    df = dataset.read(spark, data_dir).selectExpr(*columns)
    folder = dataset.path(data_dir)
    if file_count(df) < REPLAY_BATCHES:
        folder = _write_replay_files(df, "parquet")
    return read_parquet_stream(
        spark,
        folder,
        df.schema,
        _files_per_batch(spark.read.schema(df.schema).parquet(folder)),
    )


def replay_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV lines as a multi-batch stream of text files."""
    folder = _write_replay_files(
        CSV_LINES.read(spark, data_dir).select("line_text"), "text"
    )
    return read_line_stream(spark, folder, _files_per_batch(spark.read.text(folder)))


def _file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )


def _write_replay_files(rows: DataFrame, file_format: str) -> str:
    folder = folders.join(scratch_folder(rows.sparkSession, "replay"), "files")
    rows_per_file = math.ceil(rows.count() / REPLAY_BATCHES)
    rows.write.format(file_format).option("maxRecordsPerFile", rows_per_file).save(
        folder
    )
    return folder


def _files_per_batch(df: DataFrame) -> int:
    return max(1, round(file_count(df) / REPLAY_BATCHES))
