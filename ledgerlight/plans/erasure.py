"""Erase customers from every stored copy and recompute the KPIs without them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlight.plans.control_totals import layer_tables, layer_totals, union_all
from ledgerlight.plans.export import export_gold
from ledgerlight.plans.gold import publish_gold
from ledgerlight.session import run_concurrently
from ledgerlight.sources import commits, retention
from ledgerlight.sources.compaction import store
from ledgerlight.sources.scratch import (
    broadcast_if_small,
    fits_broadcast_limit,
    pin,
    short_lived_scratch,
)
from ledgerlight.sources.tables import Table, Warehouse


class ErasureIncomplete(RuntimeError):
    """The tables or folders in ``places`` still contain an erased customer or cannot be verified."""

    def __init__(self, places: list[str]) -> None:
        super().__init__(f"erased customers remain in {', '.join(places)}")
        self.places = places


def erase_customers(
    customers: DataFrame,
    warehouse: Warehouse,
    export_folder: str,
    set_aside_folder: str | None = None,
    totals: Table | None = None,
) -> dict[str, int]:
    """Delete all rows for the given ``customerid`` values from bronze and silver, then rebuild and export gold.

    Returns the number of matching rows each table had, keyed by ``layer_tables`` label. Safe to rerun
    after an interruption. Superseded files written by this Spark application are released immediately,
    regardless of retention. Files from earlier applications are not deleted here: if any contains an erased
    customer, ``ErasureIncomplete`` lists the folders, and a rerun confirms the erasure once they are removed.

    If ``totals`` is given, it is overwritten with the post-erasure ``layer_totals`` from the verification scan.
    """
    spark = warehouse.spark
    tables = warehouse.attach().layers()
    with short_lived_scratch(spark):
        erased = broadcast_if_small(customers.select("customerid").distinct())
        match_counts = _rows_of(erased, layer_tables(warehouse, export_folder))
        layers = {"bronze 0": warehouse.bronze, "silver 0": warehouse.silver}
        affected_tables = [
            table for label, table in layers.items() if label in match_counts
        ]
        run_concurrently(
            spark,
            lambda table: store(_exclude_customers(erased, table.read()), table),
            affected_tables,
        )
        publish_gold(warehouse)
        write_options = warehouse.file_format, warehouse.target_file_bytes
        export_gold(
            spark,
            warehouse.gold_folder,
            export_folder,
            *write_options,
            set_aside_folder,
        )

        leftover_folders = [
            folder for table in tables for folder in _list_leftover_folders(table)
        ]
        to_verify = {
            folder: spark.read.load(folder, warehouse.file_format, "customerid bigint")
            for folder in leftover_folders
        }
        uncommitted_folders = {
            folder
            for folder in leftover_folders
            if commits.has_uncommitted_output(spark, folder)
        }
        verified_labels = (
            set()
            if totals is None
            else _store_totals(erased, warehouse, export_folder, totals)
        )
        to_verify |= {
            label: df
            for label, df in layer_tables(warehouse, export_folder).items()
            if label not in verified_labels
        }
        if failed_locations := uncommitted_folders | _rows_of(erased, to_verify).keys():
            raise ErasureIncomplete(sorted(failed_locations))
    return match_counts


def _exclude_customers(erased: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(erased, rows.customerid == erased.customerid, "anti")


def _rows_of(erased: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count erased customers' rows per table, omitting tables with no matches. Reads only ``customerid``."""
    id_dfs = [
        df.select("customerid", lit(label))
        for label, df in tables.items()
        if "customerid" in df.columns
    ]
    if not id_dfs:
        return {}
    matched_df = (
        union_all(id_dfs).toDF("customerid", "label").join(erased, "customerid", "semi")
    )
    return dict(matched_df.groupBy("label").count().collect())


def _store_totals(
    erased: DataFrame, warehouse: Warehouse, export_folder: str, totals: Table
) -> set[str]:
    """Write the layer totals and return the labels of tables in which that scan found no erased customers.

    The check is skipped if ``erased`` is too large to broadcast, since the join would shuffle every balance.
    """
    if not fits_broadcast_limit(erased):
        totals.overwrite(layer_totals(warehouse, export_folder))
        return set()
    totals_df = pin(layer_totals(warehouse, export_folder, sought=erased))
    totals.overwrite(totals_df.drop("sought_rows"))
    return {
        f"{row.layer} {row.kpi}" for row in totals_df.where("sought_rows = 0").collect()
    }


def _list_leftover_folders(table: Table) -> list[str]:
    for folder in commits.list_leftover_folders(table.spark, table.folder):
        retention.mark_superseded(table.spark, folder, 0)
    return commits.list_leftover_folders(table.spark, table.folder)
