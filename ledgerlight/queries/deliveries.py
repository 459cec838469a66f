"""Ingestion and validation queries for CSV deliveries of the customer extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField

from ledgerlight import schema
from ledgerlight.operators import deliveries, drift
from ledgerlight.operators.silver import to_silver
from ledgerlight.plans.layers import CsvMode, ingest_bronze
from ledgerlight.plans.quarantine import load_with_quarantine
from ledgerlight.queries.inputs import read_silver, silver_sql
from ledgerlight.sources.csv_files import restore_files
from ledgerlight.sources.datasets import CSV_LINES
from ledgerlight.sources.tables import Warehouse

_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Split each line into a list of fields. The list is null for blank and header lines.
_SPLIT_LINES_SQL = """
    SELECT *, CASE WHEN NOT regexp_matches(line_text, '^( *$|rownumber,)', 'i') THEN [
        nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] END AS fields
    FROM customer_csv_lines
"""


def _cast_field_sql(expr: str, field: StructField) -> str:
    cast = f"TRY_CAST({expr} AS {field.dataType.simpleString()})"
    if field.dataType == StringType():
        return expr
    if field.dataType == DoubleType():
        return f"CASE WHEN regexp_full_match({expr}, {_DECIMAL_PATTERN}) AND isfinite({cast}) THEN {cast} END"
    bool_cases = (
        f"WHEN lower({expr}) = 'true' THEN 1 WHEN lower({expr}) = 'false' THEN 0"
    )
    return f"CASE WHEN regexp_full_match({expr}, {_INTEGER_PATTERN}) THEN {cast} {bool_cases * (field.name in schema.FLAG_COLUMNS)} END"


_FIELDS = {
    f"fields[{position}]": field for position, field in enumerate(schema.EXTRACT, 1)
}
_TYPED_COLUMNS_SQL = ", ".join(
    f"{_cast_field_sql(expr, field)} AS {field.name}" for expr, field in _FIELDS.items()
)


def bronze_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files and return the bronze table, with all records typed but not cleaned."""
    warehouse = Warehouse.scratch(spark)
    ingest_bronze(restore_files(CSV_LINES.read(spark, data_dir)), warehouse)
    return warehouse.bronze.read()


BRONZE_FROM_CSV_SQL = (
    f"SELECT {_TYPED_COLUMNS_SQL} FROM ({_SPLIT_LINES_SQL}) WHERE fields IS NOT NULL"
)


def bronze_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files using their headers and schema inference, and return the bronze table."""
    warehouse = Warehouse.scratch(spark)
    ingest_bronze(
        restore_files(CSV_LINES.read(spark, data_dir)), warehouse, CsvMode.INFERRED
    )
    return warehouse.bronze.read()


BRONZE_BY_HEADER_SQL = BRONZE_FROM_CSV_SQL


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by a strict load, with their source and rejection reason."""
    return load_with_quarantine(
        CSV_LINES.read(spark, data_dir), Warehouse.scratch(spark)
    ).quarantine.read()


_CAST_FAILED_SQL = " OR ".join(
    f"({expr} IS NOT NULL AND {field.name} IS NULL)" for expr, field in _FIELDS.items()
)
_JUDGED_LINES_SQL = f"""
    SELECT *, CASE WHEN fields IS NULL THEN NULL
                   WHEN len(fields) <> 14 THEN 'field_count'
                   WHEN {_CAST_FAILED_SQL} THEN 'unreadable_value'
                   WHEN rownumber IS NULL THEN 'missing_rownumber'
                   WHEN age IS NULL THEN 'missing_age'
                   WHEN hascrcard NOT IN (0, 1) OR isactivemember NOT IN (0, 1) OR exited NOT IN (0, 1) THEN 'bad_flag'
                   WHEN estimatedsalary = 0 THEN 'zero_salary' END AS reason
    FROM (SELECT *, {_TYPED_COLUMNS_SQL} FROM ({_SPLIT_LINES_SQL}))
"""
QUARANTINED_LINES_SQL = f"""
    SELECT line_id, file_name, line_no, line_text, reason FROM ({_JUDGED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, accepted and rejected lines per file, so errors can be reported to the sender."""
    return deliveries.delivery_summary(CSV_LINES.read(spark, data_dir))


DELIVERY_SUMMARY_SQL = f"""
    SELECT file_name, count(*) AS lines, count(*) - count(fields) AS skipped,
           count(fields) - count(reason) AS accepted, count(reason) AS rejected,
           {", ".join(f"count(*) FILTER (reason = '{reason}') AS {reason}" for reason in deliveries.REJECTION_REASONS)}
    FROM ({_JUDGED_LINES_SQL}) GROUP BY file_name
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per attribute between the stored extract and the CSV delivery."""
    delivery_df = to_silver(deliveries.to_bronze(CSV_LINES.read(spark, data_dir)))
    return drift.attribute_drift(read_silver(spark, data_dir), delivery_df)


_BIN_EXPRESSIONS = {
    **{name: name for name in drift.CATEGORICAL_ATTRIBUTES},
    "creditscore": "floor(creditscore / 50)::INT",
    **{
        name: f"floor(2 * sign({name}) * ln(1 + abs({name})))::INT"
        for name in ("balance", "estimatedsalary")
    },
}
_BOTH_EXTRACTS_SQL = silver_sql(
    f"(SELECT *, false AS is_new FROM bank_customers UNION ALL SELECT *, true FROM ({BRONZE_FROM_CSV_SQL}))"
)
DELIVERY_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT is_new, unnest({list(_BIN_EXPRESSIONS)}) AS attribute,
               unnest([{", ".join(f"{bin_expr}::VARCHAR" for bin_expr in _BIN_EXPRESSIONS.values())}]) AS band
        FROM ({_BOTH_EXTRACTS_SQL})
    ), shares AS (
        SELECT attribute, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
               (old_rows + 0.5) / sum(old_rows + 0.5) OVER (PARTITION BY attribute) AS old_share,
               (new_rows + 0.5) / sum(new_rows + 0.5) OVER (PARTITION BY attribute) AS new_share
        FROM cells GROUP BY attribute, band
    )
    SELECT attribute, sum(old_rows)::BIGINT AS baseline_rows, sum(new_rows)::BIGINT AS delivery_rows,
           count(*) FILTER (old_rows = 0) AS new_bands,
           CASE WHEN baseline_rows > 0 AND delivery_rows > 0
                THEN sum((new_share - old_share) * ln(new_share / old_share)) END AS stability_index,
           CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'watch'
                WHEN stability_index >= 0.25 THEN 'shifted' END AS verdict
    FROM shares GROUP BY attribute
"""


def inferred_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the raw text, per file and overall, to detect schema drift."""
    return deliveries.infer_column_types(CSV_LINES.read(spark, data_dir))


INFERRED_COLUMN_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_name, unnest({schema.EXTRACT.names}) AS column_name, unnest(fields[:14]) AS text
        FROM ({_SPLIT_LINES_SQL})
    ), scopes AS (
        FROM cells
        UNION ALL SELECT NULL, column_name, text FROM cells
        UNION ALL SELECT NULL, unnest({schema.EXTRACT.names}), NULL
    )
    SELECT file_name, column_name,
           CASE WHEN bool_and(regexp_full_match(text, {_INTEGER_PATTERN})) AND count(TRY_CAST(text AS BIGINT)) = count(text)
                THEN if(count(TRY_CAST(text AS INT)) = count(text), 'int', 'bigint')
                WHEN bool_and(regexp_full_match(text, {_DECIMAL_PATTERN}) OR text = 'NaN') THEN 'double'
                WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type,
           count(text) AS value_count
    FROM scopes GROUP BY file_name, column_name
"""
