"""Incremental tables updated in numbered steps, such as monthly loads or streaming micro-batches.

Each step is written to its own folder and registered in the catalog only after the write completes.
An interrupted job therefore leaves the last complete state readable, and rerunning a completed step
is a no-op. The folders are the source of truth: opening a table restores its catalog entry from
them. Concurrent writers are not supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerlight.sources import folders, retention
from ledgerlight.sources.tables import Table, relocate

STEP_COLUMN = "step"
# Minimum retention for a superseded step, so in-flight reads can finish.
READING_SECONDS = 600


class _IncrementalTable:
    def __init__(self, table: Table, schema: StructType) -> None:
        self.table = table
        self.columns = schema.toNullable()
        names = folders.list_children(table.spark, table.folder)
        started_steps = (
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{STEP_COLUMN}=")
        )
        self.steps = {
            step
            for step in started_steps
            if folders.is_write_complete(table.spark, self.folder_of(step))
        }

    @property
    def last_step(self) -> int | None:
        return max(self.steps, default=None)

    def folder_of(self, step: int) -> str:
        return folders.join(self.table.folder, f"{STEP_COLUMN}={step}")

    def bytes_of(self, step: int) -> int:
        return folders.total_bytes(
            self.table.spark, folders.escape_glob(self.folder_of(step))
        )

    def _retire(self, steps: set[int]) -> None:
        for step in steps:
            retention.mark_superseded(
                self.table.spark,
                self.folder_of(step),
                max(self.table.retention_seconds, READING_SECONDS),
            )
        self.steps -= steps


class AppendTable(_IncrementalTable):
    """Append-only table containing the rows of all steps, partitioned by the ``step`` column."""

    def __init__(self, table: Table, schema: StructType, first_step: int = 0) -> None:
        super().__init__(table, schema)
        if not table.is_registered():
            folders.mkdirs(table.spark, table.folder)
            table.register(schema, layout=f"PARTITIONED BY ({STEP_COLUMN} bigint)")
        self.retire_before(first_step)
        self._show(self.steps)

    def append(self, step: int, rows: DataFrame) -> None:
        if step not in self.steps:
            self.table.writer(rows.to(self.columns)).save(self.folder_of(step))
            retention.mark_owned(self.table.spark, self.folder_of(step))
            self._show({step})
            self.steps.add(step)

    def read_step(self, step: int) -> DataFrame:
        return self.table.read().where(col(STEP_COLUMN) == step)

    def retire_before(self, first_step: int) -> None:
        """Drop the partitions before ``first_step`` and mark their folders as superseded."""
        steps_to_drop = {step for step in self.steps if step < first_step}
        if steps_to_drop:
            partition_specs = ", ".join(
                f"PARTITION ({STEP_COLUMN}={step})" for step in steps_to_drop
            )
            self.table.spark.sql(
                f"ALTER TABLE {self.table.sql_name} DROP IF EXISTS {partition_specs}"
            )
            self._retire(steps_to_drop)

    def _show(self, steps: set[int]) -> None:
        if steps:
            partition_specs = " ".join(
                f"PARTITION ({STEP_COLUMN}={step})" for step in steps
            )
            self.table.spark.sql(
                f"ALTER TABLE {self.table.sql_name} ADD IF NOT EXISTS {partition_specs}"
            )


class SnapshotTable(_IncrementalTable):
    """Table containing only the rows of the latest step, optionally bucketed by one column."""

    def __init__(
        self, table: Table, schema: StructType, buckets: tuple[int, str] | None = None
    ) -> None:
        super().__init__(table, schema)
        self._buckets = buckets
        snapshot_dir = (
            folders.join(table.folder, "empty")
            if self.last_step is None
            else self.folder_of(self.last_step)
        )
        if table.is_registered():
            relocate(table.spark, table.sql_name, snapshot_dir)
        else:
            folders.mkdirs(table.spark, snapshot_dir)
            bucket_clause = (
                "CLUSTERED BY ({1}) INTO {0} BUCKETS".format(*buckets)
                if buckets
                else ""
            )
            table.register(schema, snapshot_dir, bucket_clause)

    def publish(self, step: int, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        if step in self.steps:
            return
        writer = self.table.writer(rows.to(self.columns))
        if self._buckets is None:
            writer.save(self.folder_of(step))
        else:
            # Spark only supports bucketed writes through a catalog table.
            staging_table = self.table.part("draft")
            location = folders.qualify_path(self.table.spark, self.folder_of(step))
            writer.bucketBy(*self._buckets).saveAsTable(
                staging_table.sql_name, path=location
            )
            staging_table.unregister()
        retention.mark_owned(self.table.spark, self.folder_of(step))
        relocate(self.table.spark, self.table.sql_name, self.folder_of(step))
        self.steps.add(step)
        self._retire(self.steps - {step})
