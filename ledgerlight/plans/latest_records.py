"""Merge-on-read storage of each customer's latest record, so a load's cost is roughly proportional to its size.

The base table holds one record per customer, bucketed by ``customerid``. Each load appends to a changes
table, and the more recent record takes precedence. Bucketing avoids shuffling the base in joins.
Once the pending changes grow large, they are compacted into a new base.

Both tables retain tombstones and each record's ``changed_at`` and ``update_id``. Loads can therefore be
replayed or arrive out of order, and a late-arriving update cannot restore a deleted customer.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerlight.sources import folders
from ledgerlight.sources.increments import STEP_COLUMN, AppendTable, SnapshotTable
from ledgerlight.sources.tables import Table

# Pending changes are compacted into the base once they exceed this fraction of its size.
COMPACTION_RATIO = 0.3
BASE_PREFIX = "base_"
# Compares a customer's base record (b) and change record (c). Records from the extract have a null changed_at.
CHANGE_IS_LATEST = "(b.changed_at IS NULL OR (c.changed_at, c.update_id) >= (b.changed_at, b.update_id))"


class LatestRecords:
    def __init__(
        self,
        table: Table,
        schema: StructType,
        fold_share: float = COMPACTION_RATIO,
        buckets: int | None = None,
        build_initial_records: Callable[[int], DataFrame] | None = None,
    ) -> None:
        """Open the table, or create it with the given bucket count from ``build_initial_records(buckets)``."""
        self._fold_share = fold_share
        # The bucket count is encoded in the base folder's name because it cannot be inferred from the files.
        base_folders = [
            name
            for name in folders.list_children(table.spark, table.folder)
            if name.startswith(BASE_PREFIX)
        ]
        self._buckets = (
            int(base_folders[0].removeprefix(BASE_PREFIX)) if base_folders else buckets
        )
        if self._buckets:
            base_table = table.part(f"{BASE_PREFIX}{self._buckets}")
            self.base = SnapshotTable(base_table, schema, (self._buckets, "customerid"))
            if self.base.last_step is None and build_initial_records:
                self.base.publish(0, build_initial_records(self._buckets))
        if not self._buckets or self.base.last_step is None:
            raise FileNotFoundError(f"{table.folder} holds no customer table")
        self.changes = AppendTable(
            table.part("changes"), self.base.columns, first_step=self.base.last_step + 1
        )
        self._base_bytes = self.base.bytes_of(self.base.last_step)
        self._pending_bytes = sum(map(self.changes.bytes_of, self.changes.steps))

    @property
    def last_step(self) -> int:
        """The number of loads ingested so far."""
        return self.changes.last_step or self.base.last_step

    def append(self, records_df: DataFrame) -> None:
        """Append a load, which should contain only a few records per customer."""
        step = self.last_step + 1
        self.changes.append(step, records_df)
        self._pending_bytes += self.changes.bytes_of(step)

    def fold_if_due(self) -> None:
        if self._pending_bytes <= self._fold_share * self._base_bytes:
            return
        step = self.last_step
        upsert_condition = f"c.customerid IS NOT NULL AND {CHANGE_IS_LATEST}"
        select_list = ", ".join(
            f"if({upsert_condition}, c.{name}, b.{name}) AS {name}"
            for name in self.base.columns.names
        )
        join_sql = f"{self.base.table.sql_name} b FULL JOIN {self._last_changes_sql()} c ON b.customerid = c.customerid"
        self.base.publish(
            step, self.base.table.spark.sql(f"SELECT {select_list} FROM {join_sql}")
        )
        self.changes.retire_before(step + 1)
        self._base_bytes, self._pending_bytes = self.base.bytes_of(step), 0

    def stored_records(self, customers_df: DataFrame) -> DataFrame:
        """Return the given customers' base and pending records, with their ``step``. Scans the base once."""
        base_df = self.base.table.read().withColumn(
            STEP_COLUMN, lit(self.base.last_step)
        )
        base_df, pending_df = (
            df.join(customers_df, "customerid", "semi")
            for df in (base_df, self.changes.table.read())
        )
        return base_df.unionByName(pending_df)

    def latest_sql(self) -> str:
        """Return SQL for each customer's latest record, as a union of two scans so filters push down to both."""
        select_list = ", ".join(self.base.columns.names)
        base_name = self.base.table.sql_name
        return f"""
            SELECT {select_list} FROM {base_name} b
            ANTI JOIN {self.changes.table.sql_name} c ON b.customerid = c.customerid AND {CHANGE_IS_LATEST}
            UNION ALL
            SELECT {select_list} FROM {self._last_changes_sql()} c
            ANTI JOIN {base_name} b ON b.customerid = c.customerid AND NOT {CHANGE_IS_LATEST}
        """

    def _last_changes_sql(self) -> str:
        return f"""(
            SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY customerid ORDER BY changed_at DESC, update_id DESC) AS place
                FROM (SELECT /*+ REPARTITION({self._buckets}, customerid) */ * FROM {self.changes.table.sql_name})
            ) WHERE place = 1
        )"""
