"""Queries that build the medallion layers and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, create_map, lit, zeroifnull

from ledgerlight.operators.changes import deciding_records
from ledgerlight.operators.kpis import SUMMARIES
from ledgerlight.plans import control_totals, gold, layers
from ledgerlight.plans.erasure import erase_customers
from ledgerlight.plans.export import export_gold
from ledgerlight.plans.gold_changes import gold_changes
from ledgerlight.plans.medallion import run_medallion
from ledgerlight.queries.deliveries import BRONZE_FROM_CSV_SQL
from ledgerlight.queries.inputs import silver_sql, create_warehouse_from_extract
from ledgerlight.queries.kpis import SQL_BY_NUMBER
from ledgerlight.session import run_concurrently
from ledgerlight.sources import folders
from ledgerlight.sources.csv_files import restore_files
from ledgerlight.sources.datasets import (
    CSV_LINES,
    CUSTOMERS,
    NEXT_CUSTOMERS,
    UPDATES,
    Dataset,
)
from ledgerlight.sources.tables import Warehouse


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table, with cleaned surnames and age groups, using the extract as bronze."""
    warehouse = create_warehouse_from_extract(spark, data_dir)
    layers.build_silver(warehouse)
    return warehouse.silver.read()


STORED_SILVER_SQL = silver_sql("bank_customers")


def build_gold_warehouse(
    spark: SparkSession, data_dir: str, extract: Dataset = CUSTOMERS
) -> Warehouse:
    """Create a scratch warehouse and build its silver and gold layers from an extract."""
    warehouse = create_warehouse_from_extract(spark, data_dir, extract)
    layers.build_silver(warehouse)
    gold.publish_gold(warehouse)
    return warehouse


def published_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 34 gold tables and return the row count and control total of each."""
    return control_totals.gold_totals(build_gold_warehouse(spark, data_dir))


_NUMERIC_SUM_SQL = """
    list_sum([*COLUMNS(lambda name: name NOT IN ('gender', 'surname', 'geography', 'age_group'))]::DOUBLE[])
"""
PUBLISHED_GOLD_SQL = " UNION ALL ".join(f"""
    SELECT {kpi_number} AS kpi, count(*) AS row_count,
           coalesce(fsum({_NUMERIC_SUM_SQL if kpi_number in SUMMARIES else "balance"}), 0) AS control_total
    FROM ({sql})
    """ for kpi_number, sql in SQL_BY_NUMBER.items())


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV ingestion to export and return each table's row count and control total."""
    warehouse = Warehouse.scratch(spark)
    export_folder = folders.join(warehouse.folder, "export")
    run_medallion(
        restore_files(CSV_LINES.read(spark, data_dir)), warehouse, export_folder
    )
    return control_totals.layer_totals(warehouse, export_folder)


_LAYER_TOTALS_SQL = f"""
    SELECT unnest(['bronze', 'silver']) AS layer, 0 AS kpi, count(*) AS row_count,
           coalesce(fsum(balance), 0) AS control_total
    FROM bank_customers
    UNION ALL
    SELECT unnest(['gold', 'export']), * FROM ({PUBLISHED_GOLD_SQL})
"""
FULL_RUN_SQL = (
    f"WITH bank_customers AS MATERIALIZED ({BRONZE_FROM_CSV_SQL}) {_LAYER_TOTALS_SQL}"
)


def gold_changes_to_next_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all gold metrics between two consecutive extracts and flag large changes."""
    extracts = CUSTOMERS, NEXT_CUSTOMERS
    return gold_changes(
        *run_concurrently(
            spark, lambda ds: build_gold_warehouse(spark, data_dir, ds), extracts
        )
    )


_TEXT_COLUMNS_SQL = "('gender', 'surname', 'geography', 'age_group', 'no_text')"
_COUNT_COLUMNS_SQL = """(
    'row_count', 'count', 'number_of_fm_cust', 'no_of_cust_same_surname', 'number_of_customers',
    'count_having_bal_gt_2k', 'number_of_custs_with_bal_0'
)"""
_LIST_METRICS_SQL = "count(*) AS row_count, coalesce(fsum(balance), 0) AS total_balance"
_FIGURES_SQL = " UNION ALL ".join(f"""
    SELECT {kpi_number} AS kpi, measure, group_value, cell[1] AS value
    FROM (
        UNPIVOT (
            SELECT coalesce(*COLUMNS(lambda name: name IN {_TEXT_COLUMNS_SQL})) AS group_value,
                   [COLUMNS(lambda name: name NOT IN {_TEXT_COLUMNS_SQL})::DOUBLE]
            FROM (SELECT {"*" if kpi_number in SUMMARIES else _LIST_METRICS_SQL}, NULL::VARCHAR AS no_text FROM ({sql}))
        ) ON COLUMNS(* EXCLUDE group_value) INTO NAME measure VALUE cell
    )
    """ for kpi_number, sql in SQL_BY_NUMBER.items())
GOLD_CHANGES_TO_NEXT_EXTRACT_SQL = f"""
    SELECT kpi, measure, group_value, value_before, value_after,
           coalesce(round(abs(value_after - value_before) - 0.1 * abs(value_before), 9) > 0
                    AND (NOT counts OR abs(value_after - value_before) > 20),
                    (value_before IS NULL) <> (value_after IS NULL)) AS jump
    FROM (
        SELECT kpi, measure, group_value, measure IN {_COUNT_COLUMNS_SQL} AS counts,
               coalesce(max(value) FILTER (NOT is_after), CASE WHEN counts THEN 0 END) AS value_before,
               coalesce(max(value) FILTER (is_after), CASE WHEN counts THEN 0 END) AS value_after
        FROM (
            SELECT false AS is_after, * FROM ({_FIGURES_SQL})
            UNION ALL
            SELECT true, * FROM ({_FIGURES_SQL.replace("bank_customers", "bank_customers_next")})
        ) GROUP BY kpi, measure, group_value
    )
"""


def erased_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers whose latest update is a delete and return each table's erased row count and new totals."""
    warehouse = Warehouse.scratch(spark)
    export_folder = folders.join(warehouse.folder, "export")
    warehouse.bronze.overwrite(CUSTOMERS.read(spark, data_dir))
    layers.build_silver(warehouse)
    gold.publish_gold(warehouse)
    export_gold(spark, warehouse.gold_folder, export_folder)

    deleted_df = deciding_records(UPDATES.read(spark, data_dir)).where("is_deleted")
    totals_table = warehouse.table("erasure_totals")
    erased_counts = erase_customers(
        deleted_df, warehouse, export_folder, totals=totals_table
    )
    count_map = create_map(
        *(lit(x) for entry in erased_counts.items() for x in entry)
    ).cast("map<string, long>")
    rows_erased = zeroifnull(count_map[concat_ws(" ", "layer", "kpi")]).alias(
        "rows_erased"
    )
    return totals_table.read().select(
        "layer", "kpi", rows_erased, "row_count", "control_total"
    )


_ERASED_PER_LIST_SQL = " UNION ALL ".join(
    f"SELECT {kpi_number} AS kpi, count(*) AS rows_erased FROM ({sql}) SEMI JOIN deleted USING (customerid)"
    for kpi_number, sql in {0: "FROM bank_customers", **SQL_BY_NUMBER}.items()
    if kpi_number not in SUMMARIES
)
ERASED_LAYERS_SQL = f"""
    WITH deleted AS (
        SELECT customerid FROM customer_updates
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY changed_at DESC, update_id DESC) = 1 AND is_deleted
    ), remaining AS MATERIALIZED (FROM bank_customers ANTI JOIN deleted USING (customerid))
    SELECT layer, kpi, coalesce(rows_erased, 0) AS rows_erased, row_count, control_total
    FROM ({_LAYER_TOTALS_SQL.replace("bank_customers", "remaining")}) LEFT JOIN ({_ERASED_PER_LIST_SQL}) USING (kpi)
"""
