"""Monitor the change feed by day and country."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.functions import customers
from ledgerlight.functions.dates import utc_day
from ledgerlight.operators.reports import sum_aggs
from ledgerlight.sources.increments import SnapshotTable
from ledgerlight.sources.tables import Table
from ledgerlight.streaming import running

INPUTS = (
    "update_id",
    "changed_at",
    "received_at",
    "is_deleted",
    "geography",
    "balance",
    "exited",
)
GROUP_KEYS = ("change_date", "geography")
COUNT_COLUMNS = (
    "updates",
    "deletions",
    "exited_updates",
    "zero_balance_updates",
    "late_updates",
)


def start_daily_counts(
    updates: DataFrame,
    table: Table,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain counts of updates, deletions, exits, zero balances and late arrivals per UTC day and country.

    Each update is counted once, however late its duplicates arrive, and a late update corrects the counts
    for its event date. This rules out a watermark, so the deduplication state is kept on disk.
    ``state_partitions`` is fixed on the first run and defaults to the shuffle partition count.
    """
    flagged_df = _flag_updates(
        running.with_state_store_config(updates, state_partitions, on_disk=True)
    )
    snapshot_table = SnapshotTable(table, _aggregate_counts(flagged_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            table.read()
            .unionByName(_aggregate_counts(batch_df))
            .groupBy(*GROUP_KEYS)
            .agg(*sum_aggs(*COUNT_COLUMNS))
        )
        running.publish_stateful_batch(snapshot_table, batch_id, totals_df)

    return running.start(
        deduplicate_stream(flagged_df, "update_id").writeStream.foreachBatch(
            process_batch
        ),
        table,
        interval,
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears.

    Rows are first deduplicated per input partition, so that a heavily duplicated key does
    not send all of its rows to a single task.
    """
    salted_df = stream_df.withColumn("_reader", spark_partition_id()).dropDuplicates(
        [key, "_reader"]
    )
    return salted_df.dropDuplicates([key]).drop("_reader")


def _flag_updates(updates: DataFrame) -> DataFrame:
    """Return each update's day, country and a flag per count. Customer attributes are ignored for deletions."""
    not_deleted = ~col("is_deleted")
    return updates.select(
        "update_id",
        utc_day("changed_at").alias("change_date"),
        when(not_deleted, col("geography")).alias("geography"),
        col("is_deleted").alias("deletions"),
        (not_deleted & customers.has_exited()).alias("exited_updates"),
        (not_deleted & customers.has_zero_balance()).alias("zero_balance_updates"),
        (utc_day("received_at") > utc_day("changed_at")).alias("late_updates"),
    )


def _aggregate_counts(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.groupBy(*GROUP_KEYS).agg(
        count("*").alias("updates"),
        *(count_if(name).alias(name) for name in COUNT_COLUMNS[1:])
    )
