"""Document DataFrame transformations shared by several operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlight.llm.arrays import balanced_slices
from ledgerlight.operators.sparse_joins import sparse_join
from ledgerlight.sources.scans import file_count, scanned_bytes
from ledgerlight.sources.scratch import pin

BATCH_BYTES = 2**20
# Arrow batch size, unless the session sets one. By default Spark would send 64 MB at a time, in several buffers.
TRANSPORT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSPORT_BYTES = 8_000_000
# Size bounds for repartitioning a scan: (minimum bytes per task, maximum bytes per core).
REPARTITION_BYTES = 2**19, 2**24

Arrays = Sequence[np.ndarray | pa.Array | list]


class TextColumns(NamedTuple):
    """Columns with one value per text: their DDL schema and the function that computes them for a batch."""

    declared: str
    compute: Callable[[pa.Array], Arrays]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Arrays]],
    output_schema: str | StructType,
    text_columns: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain arrays, balancing batches by bytes in ``text_columns``."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)
    if df.sparkSession.conf.get(TRANSPORT_SETTING, None) is None:
        df.sparkSession.conf.set(TRANSPORT_SETTING, TRANSPORT_BYTES)

    def split_batch(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        if not text_columns:
            return [batch]
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in text_columns
        )
        return (batch[row_slice] for row_slice in balanced_slices(sizes, batch_bytes))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks. A shared allocator lets Arrow and NumPy reuse and release each other's memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            for chunk in filter(len, split_batch(batch)):
                for arrays in func(chunk):
                    yield pa.record_batch(list(arrays), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame,
    *specs: TextColumns,
    keep: Sequence[str | Column] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, followed by those computed from its text."""
    projected = repartition_small_input(docs).select(*keep, sanitized_text())
    computed_schema = StructType.fromDDL(", ".join(spec.declared for spec in specs))

    def compute_columns(batch: pa.RecordBatch) -> Iterator[Arrays]:
        yield [
            *batch.columns[:-1],
            *(array for spec in specs for array in spec.compute(batch["text"])),
        ]

    schema = StructType(
        projected.schema.toNullable().fields[:-1] + computed_schema.fields
    )
    return map_batches(projected, compute_columns, schema, ["text"], batch_bytes)


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a small table with few files to use idle cores. Larger tables are returned unchanged."""
    input_bytes = scanned_bytes(docs)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, input_bytes // REPARTITION_BYTES[0])
    should_repartition = (
        input_bytes < cores * REPARTITION_BYTES[1]
        and 0 < 2 * file_count(docs) <= n_partitions
    )
    return docs.repartition(n_partitions) if should_repartition else docs


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_column`` value for each id. Rows with a null id are all kept.

    If there are no duplicate ids, only the id column is read and shuffled.
    """
    keyed_rows = df.where(col(id_column).isNotNull())
    if keyed_rows.groupBy(id_column).count().where("count > 1").isEmpty():
        return df
    sort_key = struct(col(order_column).isNotNull(), order_column)
    deduplicated = (
        keyed_rows.groupBy(id_column)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
    return deduplicated.union(df.where(col(id_column).isNull()))


def with_label(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to ``labels`` (doc_id, label), keeping those labelled 0 or 1. Conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    return sparse_join(
        docs,
        pin(valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))),
        "doc_id",
    )


def sum_vectors_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``vector`` arrays element-wise by key, with map-side partial aggregation."""
    return df.groupBy(*keys).agg(
        Summarizer.sum(array_to_vector(col("vector"))).alias("vector")
    )
