"""Input datasets, each stored as ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlight import schema
from ledgerlight.sources import folders


@dataclass(frozen=True)
class Dataset:
    name: str
    columns: StructType

    def path(self, data_dir: str) -> str:
        return folders.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset with an explicit schema to avoid a schema inference job."""
        return spark.read.schema(self.columns).parquet(self.path(data_dir))


CUSTOMERS = Dataset("bank_customers", schema.EXTRACT)
NEXT_CUSTOMERS = Dataset("bank_customers_next", schema.EXTRACT)
CSV_LINES = Dataset("customer_csv_lines", schema.CSV_LINES)
UPDATES = Dataset("customer_updates", schema.UPDATES)
