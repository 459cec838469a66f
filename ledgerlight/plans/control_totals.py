"""Row counts and control totals of stored tables, for reconciliation between layers or copies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, split
from pyspark.sql.types import NumericType

from ledgerlight.functions.money import AmountAggregates
from ledgerlight.operators.kpis import KPI_NUMBERS
from ledgerlight.session import run_concurrently
from ledgerlight.sources import folders
from ledgerlight.sources.figures import create_literal_df
from ledgerlight.sources.tables import (
    Warehouse,
    kpi_folder_name,
    sql_identifier,
    sql_string_literal,
)


def control_totals(
    tables: Mapping[str, DataFrame], sought: DataFrame | None = None
) -> DataFrame:
    """Return ``label``, ``row_count`` and ``control_total`` for each table, including empty tables.

    The control total sums ``balance`` for customer-level tables, and all numeric columns otherwise.
    If ``sought`` provides distinct ``customerid`` values, the same scan counts matches as ``sought_rows``.
    """
    if not tables:
        raise ValueError("there are no tables to measure")
    amounts_df = union_all(
        [
            _select_amounts(label, df, with_customer=sought is not None)
            for label, df in tables.items()
        ]
    )
    labels_df = create_literal_df(
        amounts_df.sparkSession, [[label] for label in tables], "label string"
    )
    amount_aggs = AmountAggregates.of("amount")
    agg_exprs = [
        amount_aggs.count.alias("row_count"),
        amount_aggs.total().alias("control_total"),
    ]
    if sought is not None:
        amounts_df = amounts_df.join(
            sought.select("customerid", lit(True).alias("is_sought")),
            "customerid",
            "left",
        )
        agg_exprs.append(count("is_sought").alias("sought_rows"))
    return (
        amounts_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy("label")
        .agg(*agg_exprs)
    )


def gold_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals by ``kpi`` for the gold tables, read through the catalog."""
    totals_df = control_totals(
        {str(kpi): warehouse.gold(kpi).read() for kpi in KPI_NUMBERS}
    )
    return totals_df.select(
        col("label").cast("int").alias("kpi"), "row_count", "control_total"
    )


def folder_totals(
    spark: SparkSession, parent: str, file_format: str = "parquet"
) -> DataFrame:
    """Return control totals by ``folder`` name for the tables directly under ``parent``."""
    names = folders.list_children(spark, parent)
    tables = run_concurrently(
        spark,
        lambda name: spark.read.load(folders.join(parent, name), file_format),
        names,
    )
    return control_totals(dict(zip(names, tables))).withColumnRenamed("label", "folder")


def layer_tables(warehouse: Warehouse, export_folder: str) -> dict[str, DataFrame]:
    """Return every table of a full run, labelled by layer and KPI. Bronze and silver use KPI 0."""
    tables = {"bronze 0": warehouse.bronze.read(), "silver 0": warehouse.silver.read()}
    exported_names = folders.list_children(warehouse.spark, export_folder)
    for kpi in KPI_NUMBERS:
        gold_df = tables[f"gold {kpi}"] = warehouse.gold(kpi).read()
        if kpi_folder_name(kpi) in exported_names:
            export_path = folders.join(export_folder, kpi_folder_name(kpi))
            tables[f"export {kpi}"] = warehouse.spark.read.load(
                export_path, warehouse.file_format, gold_df.schema
            )
    return tables


def layer_totals(
    warehouse: Warehouse, export_folder: str, sought: DataFrame | None = None
) -> DataFrame:
    """Return control totals for :func:`layer_tables`, by ``layer`` and ``kpi``."""
    label_parts = split("label", " ")
    totals_df = control_totals(layer_tables(warehouse, export_folder), sought)
    return totals_df.select(
        label_parts[0].alias("layer"), label_parts[1].cast("int").alias("kpi"), "*"
    ).drop("label")


def _select_amounts(label: str, df: DataFrame, with_customer: bool) -> DataFrame:
    customer_id_expr = (
        "customerid"
        if with_customer and "customerid" in df.columns
        else "NULL AS customerid"
    )
    return df.selectExpr(
        f"{sql_string_literal(label)} AS label", customer_id_expr, _amount_sql(df)
    )


def _amount_sql(df: DataFrame) -> str:
    if {"rownumber", "balance"} <= set(df.columns):
        sum_columns = ["balance"]
    else:
        sum_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    return (
        " + ".join(
            ["0D", *(f"coalesce({sql_identifier(name)}, 0D)" for name in sum_columns)]
        )
        + " AS amount"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since a linear chain would be re-analysed at every union."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).union(union_all(dfs[middle:]))
