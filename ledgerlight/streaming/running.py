"""Helpers for starting streaming queries and configuring their state stores."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlight.session import clone_session
from ledgerlight.sources import folders
from ledgerlight.sources.increments import SnapshotTable
from ledgerlight.sources.tables import Table

STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# For state that grows with the data: keep it on disk and checkpoint only each batch's changes.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_state_store_config(
    stream_df: DataFrame, partitions: int | None = None, on_disk: bool = False
) -> DataFrame:
    """Return the stream in a cloned session with these state store settings, so other jobs do not inherit them."""
    spark = stream_df.sparkSession
    view_name = folders.unique_name("stream")
    settings = (ROCKSDB_STATE_STORE_CONFIG if on_disk else {}) | (
        {STATE_PARTITIONS_KEY: str(partitions)} if partitions else {}
    )
    stream_df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start(
    writer: DataStreamWriter, table: Table, interval: str | None
) -> StreamingQuery:
    """Start the streaming query that writes to a table, or resume it from its checkpoint.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; without one it processes the
    available data and stops. The checkpoint is stored in the table's folder, because batch IDs are
    only meaningful together with the rows written under them.
    """
    writer = writer.option(
        "checkpointLocation", folders.join(table.folder, "_checkpoint")
    )
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    return writer.start()


def publish_stateful_batch(table: SnapshotTable, batch_id: int, df: DataFrame) -> None:
    """Publish the result of a batch that updates streaming state.

    A batch that was already published before a restart is not written again. It still has to be
    evaluated, because Spark commits the state as it processes the batch.
    """
    if batch_id in table.steps:
        df.write.format("noop").mode("append").save()
    else:
        table.publish(batch_id, df)
