"""Reconcile the merged customers against the next full extract and write the reconciliation breaks."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from ledgerlight.operators.reconciliation import compare_with_extract, explain_breaks
from ledgerlight.sources.scratch import pin, short_lived_scratch
from ledgerlight.sources.tables import Table

log = logging.getLogger(__name__)


class ReconciliationResult(NamedTuple):
    customers_agreeing: int
    breaks: int
    extract_rows_without_customer: int


def reconcile(
    extract_df: DataFrame,
    updates_df: DataFrame,
    next_extract_df: DataFrame,
    breaks_table: Table,
) -> ReconciliationResult:
    """Overwrite ``breaks_table`` with the customers that differ between the updated extract and the next one."""
    with short_lived_scratch(breaks_table.spark):
        comparison_df = pin(
            compare_with_extract(extract_df, updates_df, next_extract_df)
        )
        breaks_table.overwrite(explain_breaks(comparison_df, updates_df))
        counts = comparison_df.agg(
            count_if(isnull("break_type")), count("break_type")
        ).first()
    report = ReconciliationResult(
        *counts, next_extract_df.where("customerid IS NULL").count()
    )
    log.info("%s", report)
    return report
