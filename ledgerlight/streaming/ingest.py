"""Streaming ingestion of CSV lines into the bronze and silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.operators.deliveries import to_bronze
from ledgerlight.operators.silver import to_silver
from ledgerlight.sources.scratch import pin, short_lived_scratch
from ledgerlight.sources.tables import Table
from ledgerlight.streaming import running


def start_ingest(
    lines_df: DataFrame, bronze: Table, silver: Table, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of CSV lines, appending typed rows to bronze and cleaned rows to silver. Existing rows are kept.

    Each batch has a load ID, which makes the appends idempotent. Bronze is written last, so that silver
    stays correct even if it is rebuilt from bronze while the stream is stopped.
    """
    parsed_df = to_bronze(lines_df)
    bronze.attach_or_create(parsed_df.schema)
    silver.attach_or_create(to_silver(parsed_df).schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not bronze.has_load(load_id := f"batch_{batch_id}"):
            with short_lived_scratch(bronze.spark):
                materialized_df = pin(batch_df)
                silver.append(load_id, to_silver(materialized_df))
                bronze.append(load_id, materialized_df)

    return running.start(
        parsed_df.writeStream.foreachBatch(append_batch), bronze, interval
    )


def catch_up(lines_df: DataFrame, bronze: Table, silver: Table) -> None:
    """Ingest all currently available lines into both tables, blocking until done."""
    start_ingest(lines_df, bronze, silver).awaitTermination()
