"""Age-group metrics, refreshed incrementally after each load and stored as immutable snapshots."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, struct, when
from pyspark.sql.types import StructType

from ledgerlight.functions.dates import utc_month
from ledgerlight.functions.money import AmountAggregates
from ledgerlight.operators.changes import UPDATE_ORDER
from ledgerlight.operators.reports import customer_count_aggs
from ledgerlight.plans.customer_table import CustomerTable
from ledgerlight.sources.increments import STEP_COLUMN, AppendTable
from ledgerlight.sources.tables import Table

COUNT_COLUMNS = ("customers", "card_holders", "active_members")
INPUT_COLUMNS = ("age_group", "hascrcard", "isactivemember", "balance")
PUBLISHED_COLUMNS = ("load_month", "age_group", *COUNT_COLUMNS, "average_balance")
STORED_SCHEMA = f"""
    load_month date, age_group string, customers bigint, card_holders bigint, active_members bigint,
    average_balance double, balances {AmountAggregates.PACKED_TYPE}
"""


class AgeGroupRefresh:
    """Publishes one metrics snapshot per monthly load, exposed as a view under the table's name.

    Only the first load aggregates all customers. Later loads start from the previous snapshot,
    subtract the updated customers' old contributions and add their new ones.
    Balances are summed in whole cents, so the result never drifts from a full recomputation.
    """

    def __init__(
        self, extract: DataFrame, table: Table, buckets: int | None = None
    ) -> None:
        """Initialize from the extract, or resume from a previous run on this table."""
        self.table = table
        self._customers = CustomerTable.start(
            extract, table.part("customers"), buckets, INPUT_COLUMNS
        )
        self._figures = AppendTable(
            table.part("figures"), StructType.fromDDL(STORED_SCHEMA)
        )
        table.register_view(
            f"SELECT {', '.join(PUBLISHED_COLUMNS)} FROM {self._figures.table.sql_name} WHERE customers > 0"
        )
        self._last_month = None
        if self._figures.steps:
            self._last_month = (
                self._figures.table.read().agg(F.max("load_month")).first()[0]
            )

    def refresh(self, load_month: date, updates: DataFrame) -> None:
        """Ingest a load and publish its metrics.

        Published snapshots are immutable. Late updates for a published month are still ingested
        and take effect from the next snapshot. If a run is interrupted between ingesting and
        publishing, the next call publishes the pending load.
        """
        self._customers.append(updates, lit(load_month))
        self._publish()

    def catch_up(self, updates: DataFrame) -> None:
        """Backfill each UTC month of ``received_at`` as :meth:`refresh` would, with a single customer lookup."""
        self._customers.append(updates, utc_month("received_at"))
        self._publish()

    def _publish(self) -> None:
        records = self._customers.records
        published_step = self._figures.last_step or 0
        pending = records.changes.table.read().where(col(STEP_COLUMN) > published_step)
        months = sorted(
            month for (month,) in pending.select("load_month").distinct().collect()
        )
        months = [
            month
            for month in months
            if self._last_month is None or month > self._last_month
        ]
        if not months:
            return
        baseline = self._opening_figures(published_step).withColumn(
            "since", lit(months[0])
        )
        deltas = self._moves(
            records.stored_records(pending.select("customerid")),
            published_step,
            months[0],
        )
        metrics = (
            deltas.groupBy("age_group", "sign", "since")
            .agg(*self._partial_figures)
            .unionByName(baseline)
            .withColumn("load_month", explode(lit(months)))
            .where("load_month >= since")
            .groupBy("load_month", "age_group")
            .agg(*self._signed_sums)
        )
        self._figures.append(records.last_step, metrics)
        self._last_month = months[-1]
        records.fold_if_due()

    def _opening_figures(self, published_step: int) -> DataFrame:
        if published_step:
            metrics = self._figures.read_step(published_step).where(
                col("load_month") == self._last_month
            )
        else:
            metrics = (
                self._customers.records.base.table.read()
                .groupBy("age_group")
                .agg(*self._partial_figures)
            )
        return metrics.selectExpr("age_group", "1 AS sign", *COUNT_COLUMNS, "balances")

    @staticmethod
    def _moves(records: DataFrame, published_step: int, first_month: date) -> DataFrame:
        """Return the before image (``sign`` -1) and after image (``sign`` 1) for each updated customer and month."""
        effective_month = when(
            col(STEP_COLUMN) > published_step, greatest("load_month", lit(first_month))
        ).alias("since")
        record = struct(
            *UPDATE_ORDER,
            when(~col("is_deleted"), struct(*INPUT_COLUMNS)).alias("state"),
        )
        window = Window.partitionBy("customerid").orderBy("since")
        before, after = (
            F.max(record).over(window.rowsBetween(Window.unboundedPreceding, end))
            for end in (-1, 0)
        )
        return (
            records.select("*", effective_month)
            .select("since", before.alias("before"), after.alias("after"))
            .selectExpr(
                "since", "stack(2, -1, before.state, 1, after.state) AS (sign, state)"
            )
            .where("since IS NOT NULL AND state IS NOT NULL")
            .select("since", "sign", "state.*")
        )

    @cached_property
    def _partial_figures(self) -> list[Column]:
        return [
            *customer_count_aggs(*COUNT_COLUMNS),
            AmountAggregates.of("balance").pack().alias("balances"),
        ]

    @cached_property
    def _signed_sums(self) -> list[Column]:
        sign = col("sign")
        balances = AmountAggregates.merge("balances", sign)
        return [
            *(F.sum(col(name) * sign).alias(name) for name in COUNT_COLUMNS),
            balances.rounded_mean().alias("average_balance"),
            balances.pack().alias("balances"),
        ]
