"""Strict ingestion: valid CSV lines go to bronze, and invalid ones to a quarantine table with a rejection reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerlight import schema
from ledgerlight.operators.deliveries import judge_lines
from ledgerlight.sources.scratch import pin, short_lived_scratch
from ledgerlight.sources.tables import Table, Warehouse, sql_identifier


@dataclass(frozen=True)
class ValidatedLoad:
    bronze: Table
    quarantine: Table


def load_with_quarantine(lines_df: DataFrame, warehouse: Warehouse) -> ValidatedLoad:
    """Overwrite the bronze table with the accepted rows, and the quarantine table with the rejected lines.

    The quarantine table keeps every column of ``lines_df``, including any source metadata.
    Each line is parsed once, and only the values its target table needs are materialized for the two writes.
    """
    tables = {
        "rejected": warehouse.table("quarantined_lines"),
        "accepted": warehouse.bronze,
    }
    columns = {
        "rejected": [*lines_df.columns, "reason"],
        "accepted": schema.EXTRACT.names,
    }
    masked_exprs = (
        f"if(verdict = '{verdict}', {name}, NULL) AS {name}"
        for verdict, names in columns.items()
        for name in map(sql_identifier, names)
    )
    with short_lived_scratch(warehouse.spark):
        validated_df = pin(judge_lines(lines_df).selectExpr("verdict", *masked_exprs))
        for verdict, table in tables.items():
            table.overwrite(
                validated_df.where(validated_df.verdict == verdict).select(
                    *map(sql_identifier, columns[verdict])
                )
            )
    return ValidatedLoad(tables["accepted"], tables["rejected"])
