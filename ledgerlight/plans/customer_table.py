"""A silver table with one row per customer, maintained by incremental loads."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerlight import schema
from ledgerlight.functions.customers import age_group
from ledgerlight.functions.dates import in_utc_month, utc_month
from ledgerlight.operators import changes
from ledgerlight.operators.skew import SkewSplitRows
from ledgerlight.plans.latest_records import COMPACTION_RATIO, LatestRecords
from ledgerlight.sources.file_sizes import fixed_partition_count
from ledgerlight.sources.tables import Table

SILVER_COLUMNS = (*schema.ATTRIBUTES, "age_group")
METADATA_COLUMNS = ("customerid", *changes.UPDATE_ORDER, "is_deleted", "load_month")


def split_by_load_month(updates_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each UTC month of ``received_at`` with its updates, oldest first."""
    for (month,) in sorted(
        updates_df.select(utc_month("received_at")).distinct().collect()
    ):
        yield month, updates_df.where(in_utc_month("received_at", month))


class CustomerTable:
    """A catalog view of current customers. ``records`` holds the underlying data, including tombstones."""

    def __init__(
        self,
        table: Table,
        columns: Sequence[str] = SILVER_COLUMNS,
        fold_share: float = COMPACTION_RATIO,
        buckets: int | None = None,
        build_initial_records: Callable[[int], DataFrame] | None = None,
    ) -> None:
        """Open a table created by :meth:`start` with the same columns."""
        full_schema = (
            StructType([*schema.UPDATES])
            .add("age_group", "string")
            .add("load_month", "date")
        )
        table_schema = StructType(
            [full_schema[name] for name in (*METADATA_COLUMNS, *columns)]
        )
        self.table = table
        self.records = LatestRecords(
            table, table_schema, fold_share, buckets, build_initial_records
        )
        select_list = ", ".join(["customerid", *columns, "changed_at"])
        table.register_view(
            f"SELECT {select_list} FROM ({self.records.latest_sql()}) WHERE NOT is_deleted"
        )

    @classmethod
    def start(
        cls,
        extract_df: DataFrame,
        table: Table,
        buckets: int | None = None,
        columns: Sequence[str] = SILVER_COLUMNS,
        fold_share: float = COMPACTION_RATIO,
    ) -> "CustomerTable":
        """Create the table from each customer's last row in the extract, or open it if it already exists.

        Bucketing and deduplication share a single shuffle. The bucket count is derived from the size
        of the extract, so ``buckets`` is only required if the extract is not file-backed.
        """

        def deduplicate_extract(num_buckets: int) -> DataFrame:
            skew_split = SkewSplitRows.split(
                changes.extract_to_change_records(extract_df), "customerid"
            )
            bucketed_df = skew_split.thin_heavy(changes.deciding_records).repartition(
                num_buckets, "customerid"
            )
            return changes.deciding_records(bucketed_df).withColumn(
                "age_group", age_group()
            )

        return cls(
            table,
            columns,
            fold_share,
            buckets or fixed_partition_count(extract_df),
            deduplicate_extract,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, updates_df: DataFrame) -> None:
        """Apply a load's inserts, updates and deletes."""
        self.append(updates_df)
        self.records.fold_if_due()

    def append(self, updates_df: DataFrame, load_month: Column | None = None) -> None:
        """Apply updates without compacting. The latest record per customer and ``load_month`` is kept until compaction."""
        with_month_df = updates_df.withColumn(
            "load_month", lit(load_month).cast("date")
        )
        latest_df = changes.deciding_records(
            changes.updates_to_change_records(with_month_df, "load_month"), "load_month"
        )
        self.records.append(latest_df.withColumn("age_group", age_group()))
