"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlight.sources import datasets


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for dataset in (
        datasets.CUSTOMERS,
        datasets.NEXT_CUSTOMERS,
        datasets.CSV_LINES,
        datasets.UPDATES,
    ):
        path = Path(dataset.path(data_dir))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {dataset.name} AS FROM '{file_pattern}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the DuckDB result have the same column names, types and rows, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        assert_arrow_tables_equal(df.toArrow(), pa.table(connection.sql(sql)))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_arrow_tables_equal(actual.toArrow(), expected.toArrow())


def assert_arrow_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps converted to naive UTC."""
    return _to_sorted_rows(df.toArrow())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (map(_to_naive_utc, values.to_pylist()) for values in table.columns)
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs
