"""An archive of the change feed, partitioned by the month in which each update took effect."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerlight import schema
from ledgerlight.functions.dates import utc_month
from ledgerlight.sources.compaction import CompactionResult, compact_table
from ledgerlight.sources.tables import Table

PARTITION_COLUMN = "change_month"


class UpdateArchive:
    """Stores every update as received, including duplicates and deletes."""

    def __init__(self, table: Table) -> None:
        """Open the archive in the table's folder, with or without a catalog entry, or create an empty one."""
        self.table = table.attach_or_create(
            StructType([*schema.UPDATES]).add(PARTITION_COLUMN, "date"),
            [PARTITION_COLUMN],
        )

    def append(self, load_id: str, updates_df: DataFrame) -> None:
        """Append a load idempotently. Late-arriving updates add a small file to each older partition they touch."""
        self.table.append(
            load_id,
            updates_df.withColumn(PARTITION_COLUMN, utc_month("changed_at")).hint(
                "rebalance", PARTITION_COLUMN
            ),
        )

    def compact(self) -> CompactionResult:
        """Compact each partition's small files towards the target size, and release them after the retention period."""
        table = self.table
        return compact_table(
            table.spark,
            table.sql_name,
            table.target_file_bytes,
            table.retention_seconds,
        )
