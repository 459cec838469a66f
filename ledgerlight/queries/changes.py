"""Change data capture (CDC) queries over the customer extract and its change feed."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import changes
from ledgerlight.plans.age_group_refresh import AgeGroupRefresh
from ledgerlight.plans.customer_table import CustomerTable, split_by_load_month
from ledgerlight.plans.reconciliation import reconcile
from ledgerlight.plans.update_archive import UpdateArchive
from ledgerlight.queries.inputs import (
    ATTRIBUTE_LIST,
    RECORDS_SQL,
    cents_sql,
    rounded_mean_sql,
    silver_sql,
)
from ledgerlight.schema import ATTRIBUTES
from ledgerlight.sources.compaction import files_per_partition
from ledgerlight.sources.datasets import CUSTOMERS, NEXT_CUSTOMERS, UPDATES
from ledgerlight.sources.tables import Warehouse

log = logging.getLogger(__name__)

END_OF_FIRST_QUARTER = datetime(2024, 4, 1, tzinfo=UTC)

_ORDER_BY_LATEST = "ORDER BY changed_at DESC, update_id DESC"
_STATES_SQL = f"SELECT *, CASE WHEN NOT is_deleted THEN struct_pack({ATTRIBUTE_LIST}) END AS state FROM ({RECORDS_SQL})"


def _month_ends_sql(timestamp_column: str) -> str:
    """Build SQL for a month-end customer snapshot for each month in ``timestamp_column``."""
    return f"""
        WITH records AS ({RECORDS_SQL})
        SELECT * FROM (SELECT DISTINCT CAST(date_trunc('month', {timestamp_column}) AS DATE) AS month FROM records
                       WHERE isfinite({timestamp_column}))
        JOIN records ON {timestamp_column} < month + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY month, customerid {_ORDER_BY_LATEST}) = 1 AND NOT is_deleted
    """


def create_initial_table(spark: SparkSession, data_dir: str) -> CustomerTable:
    """Create a customer table from the extract in a scratch warehouse, with no updates applied."""
    table = Warehouse.scratch(spark).table("current_customers")
    return CustomerTable.start(CUSTOMERS.read(spark, data_dir), table)


def merged_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into the customer table in monthly batches and return the result."""
    customer_table = create_initial_table(spark, data_dir)
    for _, batch_df in split_by_load_month(UPDATES.read(spark, data_dir)):
        customer_table.merge(batch_df)
    return customer_table.read()


MERGED_SILVER_SQL = f"""
    SELECT customerid, {ATTRIBUTE_LIST}, age_group, CASE WHEN isfinite(changed_at) THEN changed_at END AS changed_at
    FROM (FROM ({RECORDS_SQL}) QUALIFY row_number() OVER (PARTITION BY customerid {_ORDER_BY_LATEST}) = 1)
    WHERE NOT is_deleted
"""


def refreshed_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age-group metrics published after each monthly batch of updates."""
    job = AgeGroupRefresh(
        CUSTOMERS.read(spark, data_dir), Warehouse.scratch(spark).table("age_groups")
    )
    job.catch_up(UPDATES.read(spark, data_dir))
    return job.table.read()


REFRESHED_AGE_GROUPS_SQL = f"""
    SELECT month AS load_month, age_group, count(*) AS customers, count(*) FILTER (hascrcard = 1) AS card_holders,
           count(*) FILTER (isactivemember = 1) AS active_members, {rounded_mean_sql("balance")} AS average_balance
    FROM ({_month_ends_sql("received_at")}) GROUP BY month, age_group
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: each customer version with its validity period."""
    table = Warehouse.scratch(spark).table("customer_history")
    table.overwrite(
        changes.customer_history(
            CUSTOMERS.read(spark, data_dir), UPDATES.read(spark, data_dir)
        )
    )
    return table.read()


CUSTOMER_HISTORY_SQL = f"""
    WITH instants AS (
        FROM ({_STATES_SQL}) QUALIFY row_number() OVER (PARTITION BY customerid, changed_at {_ORDER_BY_LATEST}) = 1
    ), turns AS (
        FROM instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customerid ORDER BY changed_at)
    ), periods AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY customerid ORDER BY changed_at) AS valid_to FROM turns
    )
    SELECT customerid, row_number() OVER (PARTITION BY customerid ORDER BY changed_at) AS version,
           CASE WHEN isfinite(changed_at) THEN changed_at END AS valid_from, valid_to, {ATTRIBUTE_LIST}
    FROM periods WHERE NOT is_deleted
"""


def month_end_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end KPIs per country by event time, including late-arriving updates."""
    return changes.month_end_country_trend(
        CUSTOMERS.read(spark, data_dir), UPDATES.read(spark, data_dir)
    )


MONTH_END_COUNTRY_TREND_SQL = f"""
    SELECT month AS month_start, geography, count(*) AS customers, count(*) FILTER (tenure > 5) AS long_tenure,
           count(*) FILTER (balance = 0) AS zero_balance, count(*) FILTER (exited = 1) AS exited_customers,
           coalesce(sum({cents_sql("balance")}), 0) / 100 AS total_balance
    FROM ({_month_ends_sql("changed_at")}) GROUP BY month, geography
"""


def customer_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers added, removed or changed since the extract, with the changed columns."""
    return changes.customer_change_report(
        CUSTOMERS.read(spark, data_dir), UPDATES.read(spark, data_dir)
    )


_BEFORE_AND_AFTER_SQL = f"""
    SELECT customerid, first(state) FILTER (NOT isfinite(changed_at)) AS before, first(state {_ORDER_BY_LATEST}) AS after
    FROM ({_STATES_SQL}) GROUP BY customerid
"""
_CHANGED_ATTRIBUTES_SQL = ", ".join(
    f"CASE WHEN before.{name} IS DISTINCT FROM after.{name} THEN '{name}' END"
    for name in sorted(ATTRIBUTES)
)
CUSTOMER_CHANGE_REPORT_SQL = f"""
    SELECT customerid,
           CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_ATTRIBUTES_SQL}) END AS changed_columns,
           round(coalesce(after.balance, 0) - coalesce(before.balance, 0), 2) AS balance_change
    FROM ({_BEFORE_AND_AFTER_SQL}) WHERE before IS DISTINCT FROM after
"""


def monthly_balance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge each month's opening and closing balance by new customers, removals, inflow and outflow."""
    return changes.monthly_balance_bridge(
        CUSTOMERS.read(spark, data_dir), UPDATES.read(spark, data_dir)
    )


MONTHLY_BALANCE_BRIDGE_SQL = f"""
    WITH records AS (
        SELECT *, CASE WHEN NOT is_deleted THEN coalesce({cents_sql("balance")}, 0) END AS held FROM ({RECORDS_SQL})
    ), months AS (
        SELECT DISTINCT CAST(date_trunc('month', changed_at) AS DATE) AS month_start
        FROM records WHERE isfinite(changed_at)
    ), moves AS (
        SELECT month_start, first(held {_ORDER_BY_LATEST}) AS after,
               first(held {_ORDER_BY_LATEST}) FILTER (changed_at < month_start) AS before
        FROM months JOIN records ON changed_at < month_start + INTERVAL 1 MONTH
        GROUP BY month_start, customerid
    )
    SELECT month_start, coalesce(sum(before), 0) / 100 AS opening_balance,
           coalesce(sum(after) FILTER (before IS NULL), 0) / 100 AS joined,
           coalesce(sum(-before) FILTER (after IS NULL), 0) / 100 AS removed,
           coalesce(sum(after - before) FILTER (after > before), 0) / 100 AS inflow,
           coalesce(sum(after - before) FILTER (after < before), 0) / 100 AS outflow,
           coalesce(sum(after), 0) / 100 AS closing_balance
    FROM moves GROUP BY month_start
"""


def customers_at_quarter_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bitemporal customer snapshots as of the end of Q1: the actual state and the state known then."""
    return changes.customers_as_of(
        CUSTOMERS.read(spark, data_dir),
        UPDATES.read(spark, data_dir),
        END_OF_FIRST_QUARTER,
    )


CUSTOMERS_AT_QUARTER_END_SQL = f"""
    SELECT basis, customerid, {ATTRIBUTE_LIST}, age_group,
           CASE WHEN isfinite(changed_at) THEN update_id END AS update_id,
           CASE WHEN isfinite(changed_at) THEN changed_at END AS changed_at
    FROM (
        FROM (SELECT unnest(['actual', 'known']) AS basis, * FROM ({RECORDS_SQL}))
        WHERE changed_at <= TIMESTAMP '2024-04-01' AND (basis = 'actual' OR received_at <= TIMESTAMP '2024-04-01')
        QUALIFY row_number() OVER (PARTITION BY basis, customerid {_ORDER_BY_LATEST}) = 1
    ) WHERE NOT is_deleted
"""


def reconciliation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that differ between the merged table and the next extract, with the extract's update lag."""
    breaks_table = Warehouse.scratch(spark).table("reconciliation_breaks")
    reconcile(
        *(
            dataset.read(spark, data_dir)
            for dataset in (CUSTOMERS, UPDATES, NEXT_CUSTOMERS)
        ),
        breaks_table,
    )
    return breaks_table.read()


RECONCILIATION_BREAKS_SQL = f"""
    WITH extracted AS (
        SELECT customerid, struct_pack({ATTRIBUTE_LIST}) AS after FROM ({silver_sql("bank_customers_next")})
        WHERE customerid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY rownumber DESC) = 1
    ), states AS (
        SELECT customerid, state, changed_at, row_number() OVER (PARTITION BY customerid {_ORDER_BY_LATEST}) - 1 AS later
        FROM ({_STATES_SQL})
    ), compared AS (
        SELECT customerid, first(state ORDER BY later) AS before, first(after) AS after,
               coalesce(min(later) FILTER (state IS NOT DISTINCT FROM after),
                        CASE WHEN count(after) = 0 AND bool_and(isfinite(changed_at)) THEN count(*) END) AS behind
        FROM states FULL JOIN extracted USING (customerid) GROUP BY customerid
    )
    SELECT customerid,
           CASE WHEN before IS NULL THEN 'only_extract' WHEN after IS NULL THEN 'only_merged' ELSE 'differs' END
               AS break_type,
           CASE WHEN break_type = 'differs' THEN concat_ws(',', {_CHANGED_ATTRIBUTES_SQL}) END AS differing_columns,
           round(coalesce(after.balance, 0) - coalesce(before.balance, 0), 2) AS balance_gap, behind AS updates_behind
    FROM compared WHERE before IS DISTINCT FROM after
"""


def archived_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the updates in monthly batches and return the archived rows.

    The archive is compacted before the last batch, and reopened from storage before and after that batch.
    """
    table = Warehouse.scratch(spark).table("update_archive")
    batches = list(split_by_load_month(UPDATES.read(spark, data_dir)))

    def reopen_archive() -> UpdateArchive:
        table.unregister()
        return UpdateArchive(table)

    archive = reopen_archive()
    for month, batch_df in batches[:-1]:
        archive.append(f"received_{month}", batch_df)
    compaction = archive.compact()
    for month, batch_df in batches[-1:]:
        reopen_archive().append(f"received_{month}", batch_df)
    archived_df = reopen_archive().table.read()
    for partition, files_after in sorted(files_per_partition(table).items()):
        files_before, _ = compaction.partitions.get(partition, (0, 0))
        log.info(
            "%s: %d files before compaction, %d after reopening",
            partition,
            files_before,
            files_after,
        )
    return archived_df


ARCHIVED_UPDATES_SQL = """
    SELECT *, CAST(date_trunc('month', changed_at) AS DATE) AS change_month
    FROM (
        SELECT * REPLACE (
            make_timestamp(epoch_us(changed_at)) AS changed_at, make_timestamp(epoch_us(received_at)) AS received_at
        ) FROM customer_updates
    )
"""
