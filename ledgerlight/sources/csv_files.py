"""I/O for customer extracts delivered as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.sources import folders
from ledgerlight.sources.scratch import scratch_folder

LINE_SCHEMA = "line_text string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob pattern as one row per line, with ``file_name`` and ``line_text``.

    Reading raw lines instead of parsed records lets headers be detected at any position and preserves
    the text of malformed lines for quarantine. Multiline fields are not supported.
    """
    return (
        spark.read.schema(LINE_SCHEMA)
        .text(path)
        .select("_metadata.file_name", "line_text")
    )


def restore_files(lines_df: DataFrame) -> str:
    """Write archived lines back out as CSV files in a scratch folder, and return its path.

    Each task writes its own partition. Parsing does not depend on which file a line is in, so a
    large source file needs neither a shuffle nor a dedicated task.
    """
    folder = folders.join(scratch_folder(lines_df.sparkSession, "delivery"), "csv")
    lines_df.select("line_text").write.text(folder)
    return folder
