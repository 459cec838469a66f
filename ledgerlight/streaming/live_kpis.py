"""KPI tables updated incrementally from a stream of bronze customer rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlight.functions.customers import age_group, clean_surname
from ledgerlight.operators.peers import filter_score_extremes
from ledgerlight.operators.reports import age_group_report
from ledgerlight.schema import FLAG_COLUMNS
from ledgerlight.sources.increments import AppendTable, SnapshotTable
from ledgerlight.sources.tables import Table
from ledgerlight.streaming import running

REPORT_INPUT_COLUMNS = (
    "age",
    "creditscore",
    "balance",
    "tenure",
    "estimatedsalary",
    *FLAG_COLUMNS,
)
EXTREMES_INPUT_COLUMNS = ("rownumber", "customerid", "surname", "creditscore")
EXTREME_COLUMNS = (
    "side string, rownumber bigint, customerid bigint, surname string, creditscore int"
)


def start_age_group_report(
    bronze: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Refresh the stored age-group report after each batch."""
    # One state partition is enough: rows are pre-aggregated map-side, and the state is one row per group (11 in all).
    report_df = age_group_report(
        running.with_state_store_config(bronze, partitions=1).withColumn(
            "age_group", age_group()
        )
    )
    snapshot_table = SnapshotTable(table, report_df.schema)
    writer = report_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, batch_id: running.publish_stateful_batch(
            snapshot_table, batch_id, batch_df
        )
    )
    return running.start(writer, table, interval)


def start_score_extremes(
    bronze: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain a view of the customers with the highest and lowest credit scores seen so far."""
    cleaned_df = bronze.withColumn("surname", clean_surname())
    return running.start(
        cleaned_df.writeStream.foreachBatch(ScoreExtremesStore(table).take_in),
        table,
        interval,
    )


class ScoreExtremesStore:
    """Result storage for :func:`start_score_extremes`.

    Ties may be a large share of all customers, so they are neither held in streaming state nor
    rewritten. Each batch appends only its rows that match the running minimum or maximum, and the
    view filters the stored rows down to the current minimum and maximum.
    """

    def __init__(self, table: Table) -> None:
        self._contenders = AppendTable(
            table.part("contenders"), StructType.fromDDL(EXTREME_COLUMNS)
        )
        candidates_table = self._contenders.table
        self._ends = (
            _get_min_max_scores(candidates_table.read())
            if self._contenders.steps
            else []
        )
        table.register_view(f"""
            SELECT {", ".join(self._contenders.columns.names)} FROM {candidates_table.sql_name}
            WHERE side = 'max' AND creditscore = (SELECT max(creditscore) FROM {candidates_table.sql_name})
               OR side = 'min' AND creditscore = (SELECT min(creditscore) FROM {candidates_table.sql_name})
        """)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = self._ends + _get_min_max_scores(batch_df)
        if scores:
            self._ends = [min(scores), max(scores)]
            candidates_df = filter_score_extremes(batch_df, *map(lit, self._ends))
            self._contenders.append(batch_id, candidates_df.hint("rebalance"))


def _get_min_max_scores(df: DataFrame) -> list[int]:
    """Return the minimum and maximum credit score, or an empty list if no row has a score."""
    return [
        score
        for score in df.agg(F.min("creditscore"), F.max("creditscore")).first()
        if score is not None
    ]
