"""External tables registered in the catalog, and the warehouse that defines their folder layout."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledgerlight.session import run_concurrently
from ledgerlight.sources import commits, folders
from ledgerlight.sources.figures import create_literal_df
from ledgerlight.sources.scratch import scratch_folder

FILE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class Table:
    """An external table. Dropping or replacing its catalog entry never touches its files.

    The folder holds plain data files and can also be read by path. Files that this application wrote and
    later superseded are deleted after ``retention_seconds``.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    file_format: str = "parquet"
    target_file_bytes: int | None = None
    retention_seconds: float = 0

    @property
    def sql_name(self) -> str:
        return f"{sql_identifier(self.database)}.{sql_identifier(self.name)}"

    def part(self, suffix: str) -> Table:
        """Return an auxiliary table stored in a subfolder of this table."""
        return replace(
            self, name=f"{self.name}_{suffix}", folder=folders.join(self.folder, suffix)
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.sql_name)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites its target folder and writes a success marker on completion."""
        return (
            df.write.format(self.file_format)
            .mode("overwrite")
            .options(**folders.SUCCESS_MARKER_OPTIONS)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. Old rows stay readable until the write completes, so ``df`` may depend on them."""
        commits.replace_folder(
            self.spark, self.folder, self.writer(df).save, self.retention_seconds
        )
        if (
            self.is_registered()
            and self.read().dtypes == df.dtypes
            and not self._partition_columns()
        ):
            self.spark.catalog.refreshTable(self.sql_name)
        else:
            self.register(df.schema)

    def append(self, load_id: str, df: DataFrame) -> None:
        """Atomically append rows to the registered table. An already committed ``load_id`` adds no rows."""
        folders.require_no_stream_metadata(self.spark, self.folder)
        partition_columns = self._partition_columns()
        writer = self.writer(df.to(self.read().schema)).partitionBy(*partition_columns)
        commits.add_files(
            self.spark, self.folder, load_id, writer.save, self.retention_seconds
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(self.sql_name)
        self.spark.catalog.refreshTable(self.sql_name)

    def has_load(self, load_id: str) -> bool:
        return commits.is_committed(self.spark, self.folder, load_id)

    def register(
        self, schema: StructType, location: str | None = None, layout: str = ""
    ) -> None:
        """Register the table in the catalog, replacing any existing entry.

        ``layout`` takes clauses such as ``PARTITIONED BY``.
        """
        columns_ddl = ", ".join(
            f"{sql_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        path_sql = sql_string_literal(
            folders.qualify_path(self.spark, location or self.folder)
        )
        self.unregister()
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({columns_ddl}) USING {self.file_format} {layout} LOCATION {path_sql}"
        )

    def attach(self) -> Table:
        """Open a table written by an earlier application, registering it if it is missing from the catalog."""
        commits.complete_pending_commits(
            self.spark, self.folder, self.retention_seconds
        )
        if not self.spark.catalog.tableExists(self.sql_name):
            sample_file = next(
                iter(folders.list_data_files(self.spark, self.folder)), None
            )
            if sample_file is None or not folders.is_write_complete(
                self.spark, self.folder
            ):
                raise FileNotFoundError(f"{self.folder} holds no complete table")
            partition_columns = [
                segment.partition("=")[0] for segment in sample_file.split("/")[:-1]
            ]
            self.register(
                self.spark.read.load(self.folder, self.file_format).schema,
                layout=_partitioned_by_clause(partition_columns),
            )
        if self._partition_columns():
            self.spark.catalog.recoverPartitions(self.sql_name)
        self.spark.catalog.refreshTable(self.sql_name)
        return self

    def attach_or_create(
        self, schema: StructType, partition_columns: Sequence[str] = ()
    ) -> Table:
        """Like :meth:`attach`, but create an empty table if none exists."""
        try:
            return self.attach()
        except FileNotFoundError:
            if folders.list_data_files(self.spark, self.folder):
                raise
        folders.mkdirs(self.spark, self.folder)
        self.register(schema, layout=_partitioned_by_clause(partition_columns))
        self.append(
            "empty", create_literal_df(self.spark, [], schema.toNullable().toDDL())
        )
        return self

    def register_view(self, query: str) -> None:
        """Register this table's name as a view over its auxiliary tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")

    def unregister(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def is_registered(self) -> bool:
        """Return whether the table is in the catalog with a location at or under its folder."""
        if not self.spark.catalog.tableExists(self.sql_name):
            return False
        location = describe_table(self.spark, self.sql_name).get("location")
        return location is not None and folders.contains(
            self.spark, self.folder, location
        )

    def _partition_columns(self) -> list[str]:
        return describe_table(self.spark, self.sql_name).get("partition_columns", [])


@dataclass(frozen=True)
class Warehouse:
    """A working folder and the database in which its tables are registered.

    If ``target_file_bytes`` is not set, the file size is chosen per table.
    """

    spark: SparkSession
    folder: str
    database: str = "default"
    file_format: str = "parquet"
    target_file_bytes: int | None = None
    retention_seconds: float = 0

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(f"file_format must be one of {FILE_FORMATS}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary warehouse with its own database. Its files are deleted when the application exits."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), folders.unique_name("scratch")
        ).create()

    def create(self) -> Warehouse:
        """Create the database if it does not exist."""
        path_sql = sql_string_literal(
            folders.qualify_path(self.spark, folders.join(self.folder, "managed"))
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_identifier(self.database)} LOCATION {path_sql}"
        )
        return self

    def attach(self) -> Warehouse:
        """Open the bronze, silver and gold tables written by an earlier application."""
        run_concurrently(self.spark, Table.attach, self.create().layers())
        return self

    def table(self, name: str, subfolder: str | None = None) -> Table:
        folder = folders.join(self.folder, subfolder or name)
        file_options = self.file_format, self.target_file_bytes, self.retention_seconds
        return Table(self.spark, self.database, name, folder, *file_options)

    @property
    def bronze(self) -> Table:
        return self.table("bronze_customers", "bronze")

    @property
    def silver(self) -> Table:
        return self.table("silver_customers", "silver")

    @property
    def gold_folder(self) -> str:
        return folders.join(self.folder, "gold")

    def gold(self, kpi_number: int) -> Table:
        return self.table(
            f"gold_kpi_{kpi_number}", folders.join("gold", kpi_folder_name(kpi_number))
        )

    def layers(self) -> list[Table]:
        """Return the bronze and silver tables, plus every gold table whose folder exists."""
        kpi_dirs = (
            name
            for name in folders.list_children(self.spark, self.gold_folder)
            if not folders.is_hidden(name)
        )
        return [
            self.bronze,
            self.silver,
            *(self.gold(int(name.removeprefix("kpi"))) for name in kpi_dirs),
        ]


def kpi_folder_name(kpi_number: int) -> str:
    return f"kpi{kpi_number}"


def describe_table(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return a table's catalog metadata."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def relocate(spark: SparkSession, name: str, folder: str) -> None:
    """Atomically change a table's location: readers see either all old rows or all new ones."""
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {sql_string_literal(folders.qualify_path(spark, folder))}"
    )


def sql_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partitioned_by_clause(columns: Sequence[str]) -> str:
    return (
        f"PARTITIONED BY ({', '.join(map(sql_identifier, columns))})" if columns else ""
    )
