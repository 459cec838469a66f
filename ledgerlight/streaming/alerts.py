"""Customer attrition alerts, corrected when late updates arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    inline,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructType

from ledgerlight import schema
from ledgerlight.operators.changes import UPDATE_ORDER, deciding_records
from ledgerlight.operators.skew import HOT_KEY_ROWS, SkewSplitRows
from ledgerlight.operators.windows import Lag
from ledgerlight.plans.latest_records import LatestRecords
from ledgerlight.sources.figures import create_literal_df
from ledgerlight.sources.increments import STEP_COLUMN, AppendTable
from ledgerlight.sources.scratch import (
    hint_broadcast_if_small,
    pin,
    short_lived_scratch,
)
from ledgerlight.sources.tables import Table
from ledgerlight.streaming import running

KEY_COLUMNS = ("update_id", "customerid", "changed_at")
MONITORED_COLUMNS = ("is_deleted", "exited", "isactivemember", "hascrcard", "balance")
INPUT_COLUMNS = KEY_COLUMNS + MONITORED_COLUMNS
UPDATE_SCHEMA = StructType([schema.UPDATES[name] for name in INPUT_COLUMNS])
HISTORY_SCHEMA = (
    StructType([*UPDATE_SCHEMA])
    .add("previous", UPDATE_SCHEMA)
    .add("alerts", ArrayType(StringType()))
)
# Lookups read both pending and base records, so compaction can wait until the pending-to-base ratio reaches this.
COMPACTION_RATIO = 2.0


def alerts_between(before: Column, after: Column) -> Column:
    """Return the names of the alerts raised by two consecutive updates; empty if either is a deletion."""
    rules = {
        "exited": (before["exited"] == 0) & (after["exited"] == 1),
        "inactive": (before["isactivemember"] == 1) & (after["isactivemember"] == 0),
        "card_dropped": (before["hascrcard"] == 1) & (after["hascrcard"] == 0),
        "balance_emptied": (before["balance"] > 0) & (after["balance"] == 0),
    }
    neither_deleted = ~before["is_deleted"] & ~after["is_deleted"]
    return array_compact(
        array(
            *(
                when(neither_deleted & condition, name)
                for name, condition in rules.items()
            )
        )
    )


def start_attrition_alerts(
    updates: DataFrame,
    table: Table,
    interval: str | None = None,
    heavy_rows: int = HOT_KEY_ROWS,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``table`` as a view with one row per update and alert.

    The number of customer ``buckets`` is fixed on the first run and defaults to the shuffle partition count.
    """
    alerts = AttritionAlerts(table, heavy_rows, buckets)
    return running.start(
        updates.writeStream.foreachBatch(alerts.take_in), table, interval
    )


class AttritionAlerts:
    """Alert storage for :func:`start_attrition_alerts`.

    In-order updates only need each customer's latest stored update. A late update can fall between any
    two earlier ones, so every update is also stored with its predecessor in a narrow history table. A
    batch scans that history only if it has late updates, and only back to the earliest of them.

    Each batch appends its new updates to the history and re-appends those whose predecessor changed. The
    view exposes the latest ``alerts`` for each update, so an empty array retracts earlier alerts.
    """

    def __init__(
        self, table: Table, heavy_rows: int = HOT_KEY_ROWS, buckets: int | None = None
    ) -> None:
        spark, self._heavy_rows = table.spark, heavy_rows
        buckets = buckets or int(spark.conf.get(running.STATE_PARTITIONS_KEY))
        empty_df = create_literal_df(spark, [], UPDATE_SCHEMA.toDDL())
        self._latest = LatestRecords(
            table.part("latest"),
            UPDATE_SCHEMA,
            COMPACTION_RATIO,
            buckets,
            lambda _: empty_df,
        )
        self._history = AppendTable(table.part("history"), HISTORY_SCHEMA)
        # Maximum changed_at of each stored batch, in epoch microseconds.
        self._reach = (
            self._last_changes(self._history.table.read())
            if self._history.steps
            else {}
        )
        table.register_view(f"""
            SELECT update_id, explode(alerts) AS alert, customerid, changed_at
            FROM (
                SELECT update_id, customerid, changed_at, max_by(alerts, {STEP_COLUMN}) AS alerts
                FROM {self._history.table.sql_name} WHERE alerts IS NOT NULL
                GROUP BY update_id, customerid, changed_at
            )
        """)

    def take_in(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id not in self._history.steps:
            with short_lived_scratch(updates.sparkSession):
                self._history.append(
                    batch_id, self._compared(updates.select(*INPUT_COLUMNS))
                )
        stored_batch_df = self._history.read_step(batch_id)
        self._reach |= self._last_changes(stored_batch_df)
        self._latest.append(deciding_records(stored_batch_df))
        self._latest.fold_if_due()

    def _compared(self, updates: DataFrame) -> DataFrame:
        """Return the new updates and their successors, each with its predecessor and any alerts or retractions."""

        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*INPUT_COLUMNS).agg(bool_and("is_new").alias("is_new"))

        existing_df = self._neighbours(updates).withColumn("is_new", lit(False))
        combined_df = pin(
            existing_df.unionByName(updates.withColumn("is_new", lit(True)))
        )
        current = struct(*INPUT_COLUMNS, "is_new")
        previous = col("previous")
        alerts = alerts_between(previous, current)
        return (
            SkewSplitRows.split(combined_df, "customerid", self._heavy_rows)
            .aggregate(deduplicate)
            .ordered_by(*UPDATE_ORDER)
            .with_windows(previous=Lag(current))
            .rows()
            .where("is_new OR previous.is_new")
            .withColumn("alerts", when(~col("is_new") | (size(alerts) > 0), alerts))
        )

    def _neighbours(self, updates: DataFrame) -> DataFrame:
        """Return each customer's stored updates since their earliest change in the batch, plus the preceding one."""
        since_df = updates.groupBy("customerid").agg(F.min("changed_at").alias("since"))
        latest_df = pin(
            deciding_records(self._latest.stored_records(since_df)).join(
                since_df, "customerid"
            )
        )
        late_df = latest_df.where("since <= changed_at").select("customerid", "since")
        min_late_micros = late_df.agg(unix_micros(F.min("since"))).first()[0]
        if min_late_micros is None:
            return latest_df.select(*INPUT_COLUMNS)
        batch_ids = [
            batch_id
            for batch_id, max_micros in self._reach.items()
            if max_micros >= min_late_micros
        ]
        is_recent = col(STEP_COLUMN).isin(batch_ids) & (
            col("changed_at") >= timestamp_micros(lit(min_late_micros))
        )
        history_df = (
            self._history.table.read()
            .where(is_recent)
            .join(hint_broadcast_if_small(late_df), "customerid")
        )
        current_and_previous = inline(
            array_compact(array(struct(*INPUT_COLUMNS), "previous"))
        )
        return latest_df.select(*INPUT_COLUMNS).union(
            history_df.where("changed_at >= since").select(current_and_previous)
        )

    @staticmethod
    def _last_changes(history_df: DataFrame) -> dict[int, int]:
        return dict(
            history_df.groupBy(STEP_COLUMN)
            .agg(unix_micros(F.max("changed_at")))
            .collect()
        )
