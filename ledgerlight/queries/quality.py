"""Data quality queries over the customer extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from ledgerlight import schema
from ledgerlight.operators import quality, surnames
from ledgerlight.queries.inputs import ATTRIBUTE_LIST, with_silver_cte, read_silver
from ledgerlight.sources.datasets import CUSTOMERS


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null count, distinct count and range before cleaning."""
    return quality.profile_columns(CUSTOMERS.read(spark, data_dir))


_RANGE_EXPRESSIONS = {
    field.name: (
        f"length({field.name})" if field.dataType == StringType() else field.name
    )
    for field in schema.EXTRACT
}
BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           CAST(min({range_expr}) AS DOUBLE) AS min_value, CAST(max({range_expr}) AS DOUBLE) AS max_value
    FROM bank_customers
    """ for name, range_expr in _RANGE_EXPRESSIONS.items())


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers the KPIs count more than once, distinguishing exact duplicates from conflicting records."""
    return quality.duplicate_customers(read_silver(spark, data_dir))


DUPLICATE_CUSTOMERS_SQL = with_silver_cte(f"""
    SELECT customerid, count(*) AS row_count, count(DISTINCT rownumber) AS record_count,
           count(DISTINCT row({ATTRIBUTE_LIST})) AS version_count, max(rownumber) AS latest_rownumber
    FROM silver WHERE customerid IS NOT NULL GROUP BY customerid HAVING count(*) > 1
""")


def surname_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the surnames changed by cleaning and how many raw spellings map to each."""
    return surnames.surname_cleaning_audit(CUSTOMERS.read(spark, data_dir))


SURNAME_CLEANING_AUDIT_SQL = """
    SELECT surname, count(*) FILTER (raw <> surname) AS changed_rows, count(*) FILTER (raw = surname) AS intact_rows,
           count(DISTINCT raw) AS raw_spellings, CAST(sum(length(raw) - length(surname)) AS BIGINT) AS marks_removed
    FROM (SELECT surname AS raw, replace(surname, '?', '') AS surname FROM bank_customers)
    GROUP BY surname HAVING changed_rows > 0
"""


def surname_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely original spelling of each surname with characters corrupted to ``?``."""
    return surnames.surname_repair(CUSTOMERS.read(spark, data_dir))


SURNAME_REPAIR_SQL = r"""
    WITH names AS (SELECT surname, count(*) AS row_count FROM bank_customers GROUP BY surname),
    damaged AS (
        SELECT *, replace(regexp_replace(surname, '[%_!]', '!\0', 'g'), '?', '_') AS pattern
        FROM names WHERE contains(surname, '?')
    )
    SELECT d.surname, d.row_count, count(i.surname) AS candidates,
           first(i.surname ORDER BY i.row_count DESC, i.surname) AS repaired
    FROM damaged d LEFT JOIN (FROM names WHERE NOT contains(surname, '?')) i
      ON length(i.surname) = length(d.surname) AND replace(d.surname, '?', '') <> ''
     AND i.surname LIKE d.pattern ESCAPE '!'
    GROUP BY d.surname, d.row_count
"""
