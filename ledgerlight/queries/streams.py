"""Streaming queries that replay the stored tables in micro-batches and run to completion."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.queries.changes import MERGED_SILVER_SQL, create_initial_table
from ledgerlight.queries.deliveries import BRONZE_FROM_CSV_SQL
from ledgerlight.queries.inputs import with_silver_cte, silver_sql
from ledgerlight.queries.reports import AGE_GROUP_REPORT_SQL
from ledgerlight.sources.datasets import CUSTOMERS, UPDATES
from ledgerlight.sources.file_sizes import fixed_partition_count
from ledgerlight.sources.tables import Warehouse
from ledgerlight.streaming import (
    alerts,
    daily_counts,
    feeds,
    ingest,
    live_kpis,
    upserts,
)

_DISTINCT_UPDATES_SQL = """
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(changed_at)) AS changed_at, make_timestamp(epoch_us(received_at)) AS received_at
    ) FROM customer_updates
"""


def csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV lines into bronze and silver exactly once, and return the silver table."""
    warehouse = Warehouse.scratch(spark)
    ingest.catch_up(
        feeds.replay_csv_lines(spark, data_dir), warehouse.bronze, warehouse.silver
    )
    return warehouse.silver.read()


CSV_TO_SILVER_SQL = silver_sql(f"({BRONZE_FROM_CSV_SQL})")


def live_age_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age-group report, updated incrementally from a stream of customer records."""
    table = Warehouse.scratch(spark).table("age_group_report")
    bronze_stream = feeds.replay(
        spark, CUSTOMERS, data_dir, live_kpis.REPORT_INPUT_COLUMNS
    )
    live_kpis.start_age_group_report(bronze_stream, table).awaitTermination()
    return table.read()


LIVE_AGE_GROUP_REPORT_SQL = AGE_GROUP_REPORT_SQL


def live_score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with a stream's highest and lowest credit scores, excluding superseded extremes."""
    table = Warehouse.scratch(spark).table("score_extremes")
    bronze_stream = feeds.replay(
        spark, CUSTOMERS, data_dir, live_kpis.EXTREMES_INPUT_COLUMNS
    )
    live_kpis.start_score_extremes(bronze_stream, table).awaitTermination()
    return table.read()


LIVE_SCORE_EXTREMES_SQL = with_silver_cte(" UNION ALL ".join(f"""
        SELECT '{side}' AS side, rownumber, customerid, surname, creditscore FROM silver
        WHERE creditscore = (SELECT {side}(creditscore) FROM silver)
        """ for side in ("max", "min")))


def upserted_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table after streaming upserts and deletes, including late and duplicate events."""
    customers = create_initial_table(spark, data_dir)
    upserts.start_upserts(
        feeds.replay(spark, UPDATES, data_dir), customers.table
    ).awaitTermination()
    return customers.read()


UPSERTED_SILVER_SQL = MERGED_SILVER_SQL


def daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed's updates, deletions, exits, zero balances and late arrivals by day and country."""
    table = Warehouse.scratch(spark).table("daily_update_counts")
    num_partitions = fixed_partition_count(UPDATES.read(spark, data_dir))
    updates_stream = feeds.replay(spark, UPDATES, data_dir, daily_counts.INPUTS)
    daily_counts.start_daily_counts(
        updates_stream, table, state_partitions=num_partitions
    ).awaitTermination()
    return table.read()


DAILY_UPDATE_COUNTS_SQL = f"""
    SELECT CAST(changed_at AS DATE) AS change_date, CASE WHEN NOT is_deleted THEN geography END AS geography,
           count(*) AS updates, count(*) FILTER (is_deleted) AS deletions,
           count(*) FILTER (NOT is_deleted AND exited = 1) AS exited_updates,
           count(*) FILTER (NOT is_deleted AND balance = 0) AS zero_balance_updates,
           count(*) FILTER (CAST(received_at AS DATE) > CAST(changed_at AS DATE)) AS late_updates
    FROM ({_DISTINCT_UPDATES_SQL}) GROUP BY 1, 2
"""


def attrition_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert each time a customer exits, becomes inactive, cancels their card or empties their account."""
    table = Warehouse.scratch(spark).table("attrition_alerts")
    updates_stream = feeds.replay(spark, UPDATES, data_dir, alerts.INPUT_COLUMNS)
    num_buckets = fixed_partition_count(UPDATES.read(spark, data_dir))
    alerts.start_attrition_alerts(
        updates_stream, table, buckets=num_buckets
    ).awaitTermination()
    return table.read()


ATTRITION_ALERTS_SQL = f"""
    WITH pairs AS (
        SELECT *, lag(struct_pack(is_deleted, exited, isactivemember, hascrcard, balance))
                  OVER (PARTITION BY customerid ORDER BY changed_at, update_id) AS before
        FROM ({_DISTINCT_UPDATES_SQL})
    )
    FROM (
        SELECT update_id, unnest([
            CASE WHEN before.exited = 0 AND exited = 1 THEN 'exited' END,
            CASE WHEN before.isactivemember = 1 AND isactivemember = 0 THEN 'inactive' END,
            CASE WHEN before.hascrcard = 1 AND hascrcard = 0 THEN 'card_dropped' END,
            CASE WHEN before.balance > 0 AND balance = 0 THEN 'balance_emptied' END
        ]) AS alert, customerid, changed_at
        FROM pairs WHERE NOT is_deleted AND NOT before.is_deleted
    ) WHERE alert IS NOT NULL
"""
