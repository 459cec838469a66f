"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ledgerlight.sources import folders
from ledgerlight.sources.scans import scanned_bytes

# Config key and default for the maximum decoded size of the broadcast side of a join.
BROADCAST_SETTING = "spark.ledgerlight.broadcastBytes"
BROADCAST_BYTES = 16 * 2**20
FIELD_BYTES = 8

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders_made_in_block")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder below ``spark.checkpoint.dir`` that goes when the application ends."""
    folder = folders.join(_get_checkpoint_dir(spark), folders.unique_name(label))
    folders.mkdirs(spark, folder)
    fs, path = folders.get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folders.qualify_path(spark, folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits. Intended for long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = folders.get_fs_and_path(spark, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def pin(frame: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet in ``scratch`` (a new scratch folder by default) and read it back."""
    spark = frame.sparkSession
    folder = folders.join(scratch or scratch_folder(spark, "pinned"), "rows")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if its measured size is within the limit.

    Spark cannot estimate the size of an aggregate and would shuffle the large side before learning
    it. Above the limit, both sides are shuffled directly from their file scans, which is the plan
    shape that adaptive query execution needs to split skewed keys.
    """
    return hint_broadcast_if_small(pin(frame))


def hint_broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but for a DataFrame that is already materialized.

    Spark estimates size from the files, so small files that decode to more than the limit get a merge join hint.
    """
    if scanned_bytes(materialized_df) > broadcast_limit(materialized_df.sparkSession):
        return materialized_df
    return (
        broadcast(materialized_df)
        if fits_broadcast_limit(materialized_df)
        else materialized_df.hint("merge")
    )


def fits_broadcast_limit(materialized_df: DataFrame) -> bool:
    """Return whether the decoded rows fit the broadcast limit. Their size on disk can be 100x smaller."""
    limit_bytes = broadcast_limit(materialized_df.sparkSession)
    if scanned_bytes(materialized_df) > limit_bytes:
        return False
    total_bytes = materialized_df.agg(
        F.sum(_decoded_bytes(struct("*"), materialized_df.schema))
    ).first()[0]
    return (total_bytes or 0) <= limit_bytes


def _decoded_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            sizes = [octet_length(value)]
        case StructType():
            sizes = [
                _decoded_bytes(value[field.name], field.dataType) for field in kind
            ]
        case ArrayType():
            element_sizes = transform(
                value, lambda element: _decoded_bytes(element, kind.elementType)
            )
            sizes = [
                aggregate(
                    element_sizes, lit(0).cast("long"), lambda acc, size: acc + size
                )
            ]
        case MapType():
            keys_and_values = (map_keys(value), kind.keyType), (
                map_values(value),
                kind.valueType,
            )
            sizes = [
                _decoded_bytes(array, ArrayType(element_type))
                for array, element_type in keys_and_values
            ]
        case _:
            sizes = []
    return sum(
        (coalesce(size, lit(0)) for size in sizes), lit(FIELD_BYTES).cast("long")
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlight_"))
    return spark.sparkContext.getCheckpointDir()
