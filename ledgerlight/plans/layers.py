"""The bronze (raw) and silver (cleaned) layers. Each run overwrites the previous output."""

from enum import StrEnum

from ledgerlight.operators.deliveries import to_bronze, to_bronze_by_header
from ledgerlight.operators.silver import to_silver
from ledgerlight.plans.quarantine import load_with_quarantine
from ledgerlight.sources import csv_files, folders
from ledgerlight.sources.compaction import CompactionResult, compact_table, store
from ledgerlight.sources.file_sizes import repartition_for_write
from ledgerlight.sources.scans import file_count, scanned_bytes
from ledgerlight.sources.tables import Warehouse

# Approximate size of customer records in a columnar format, relative to CSV.
COLUMNAR_TO_CSV_RATIO = 0.4
# When planning tasks, Spark counts opening a file as reading this many bytes, which matters for small files.
FILE_OPEN_COST_BYTES = 4 * 2**20


class CsvMode(StrEnum):
    """CSV parsing mode.

    ``LENIENT`` keeps every line and sets unparseable values to null. ``STRICT`` routes invalid lines
    to a quarantine table. ``INFERRED`` is lenient, and infers the columns from the header.
    """

    LENIENT = "lenient"
    STRICT = "strict"
    INFERRED = "inferred"


def ingest_bronze(
    csv_path: str, warehouse: Warehouse, mode: CsvMode = CsvMode.LENIENT
) -> CompactionResult:
    """Load the CSV records into the bronze table, typed but not cleaned."""
    spark, bronze = warehouse.spark, warehouse.bronze
    folders.require_disjoint_paths(spark, csv_path, bronze.folder)
    lines_df = csv_files.read_lines(spark, csv_path)
    if mode == CsvMode.STRICT:
        load_with_quarantine(lines_df, warehouse)
        return compact_table(
            spark, bronze.sql_name, bronze.target_file_bytes, bronze.retention_seconds
        )
    parsed_df = (
        to_bronze_by_header(lines_df)
        if mode == CsvMode.INFERRED
        else to_bronze(lines_df)
    )
    csv_bytes = folders.total_bytes(spark, csv_path)
    scan_cost_bytes = csv_bytes + FILE_OPEN_COST_BYTES * file_count(parsed_df)
    return store(
        repartition_for_write(
            parsed_df,
            scan_cost_bytes,
            csv_bytes * COLUMNAR_TO_CSV_RATIO,
            bronze.target_file_bytes,
        ),
        bronze,
    )


def build_silver(warehouse: Warehouse) -> CompactionResult:
    """Build the silver table from bronze by cleaning surnames and adding age groups."""
    bronze_df = warehouse.bronze.attach().read()
    input_bytes = scanned_bytes(bronze_df)
    return store(
        repartition_for_write(
            to_silver(bronze_df), input_bytes, input_bytes, warehouse.target_file_bytes
        ),
        warehouse.silver,
    )
