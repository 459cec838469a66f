"""Shared query inputs and their equivalent SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators.silver import to_silver
from ledgerlight.schema import ATTRIBUTES
from ledgerlight.sources.datasets import CUSTOMERS, Dataset
from ledgerlight.sources.tables import Warehouse


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer extract and apply the silver transformations."""
    return to_silver(CUSTOMERS.read(spark, data_dir))


def create_warehouse_from_extract(
    spark: SparkSession, data_dir: str, extract: Dataset = CUSTOMERS
) -> Warehouse:
    """Create a scratch warehouse and register the extract in place, with all its columns, as the bronze table."""
    warehouse = Warehouse.scratch(spark)
    path = extract.path(data_dir)
    warehouse.bronze.register(spark.read.parquet(path).schema, path)
    return warehouse


def silver_sql(bronze_relation: str) -> str:
    return f"""
        SELECT * REPLACE (replace(surname, '?', '') AS surname),
               CASE WHEN age IS NULL THEN '' WHEN age < 20 THEN '10s' WHEN age >= 100 THEN '100+'
                    ELSE CAST(age - age % 10 AS VARCHAR) || 's' END AS age_group
        FROM {bronze_relation}
    """


def with_silver_cte(query: str) -> str:
    """Prefix the query with a ``silver`` CTE over the customer extract."""
    return f"WITH silver AS ({silver_sql('bank_customers')}) {query}"


def cents_sql(column: str) -> str:
    return f"CAST(round({column} * 100.0) AS HUGEINT)"


def rounded_mean_sql(column: str) -> str:
    """Build SQL for the exact mean, rounded half away from zero to two decimal places."""
    total = f"sum({cents_sql(column)})"
    count = f"count({column})"
    return f"CAST(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})) AS DOUBLE) / 100"


def above_mean_sql(column: str, window: str = "()") -> str:
    """Build a SQL predicate that checks whether the value exceeds the exact mean over the window."""
    return f"{cents_sql(column)} * count({column}) OVER {window} > sum({cents_sql(column)}) OVER {window}"


ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)

# Union the extract's last row per customer with the updates. Extract rows are dated -infinity so they sort first.
RECORDS_SQL = silver_sql(f"""(
    SELECT customerid, TIMESTAMP '-infinity' AS changed_at, 0 AS update_id,
           TIMESTAMP '-infinity' AS received_at, false AS is_deleted, {ATTRIBUTE_LIST}
    FROM bank_customers WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY rownumber DESC) = 1
    UNION ALL
    SELECT DISTINCT customerid, make_timestamp(epoch_us(changed_at)), update_id,
           make_timestamp(epoch_us(received_at)), is_deleted, {ATTRIBUTE_LIST}
    FROM customer_updates
)""")
