"""Apply a stream of customer upserts and deletions to the stored customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.plans.customer_table import CustomerTable
from ledgerlight.sources.tables import Table
from ledgerlight.streaming import running


def start_upserts(
    updates: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch into the table initialized by :meth:`CustomerTable.start`.

    The table tracks the latest update applied to each customer, so the stream needs no state or
    watermark: updates can arrive arbitrarily late, and reprocessing a batch is idempotent.
    """
    customer_table = CustomerTable(table)
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _: customer_table.merge(batch_df)
    )
    return running.start(writer, table, interval)
