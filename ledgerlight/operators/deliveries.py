"""Parsing, validation and profiling of delivered CSV files.

The input has one row per line, with the raw text in ``line_text``. Apart from the summaries, these
are row-level transformations, so they need no shuffle and also work on streaming DataFrames.
"""

import csv
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructField

from ledgerlight import schema
from ledgerlight.functions import csv_text

# Candidate types for inference, narrowest first, mapped to their bits in the type bitmask.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}
LINE_STATUSES = ("skipped", "accepted", "rejected")
REJECTION_REASONS = (
    "field_count",
    "unreadable_value",
    "missing_rownumber",
    "missing_age",
    "bad_flag",
    "zero_salary",
)


def to_bronze(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. Unparseable fields become null; no data line is dropped."""
    data_lines = lines.where(csv_text.is_data_line(col("line_text")))
    parsed = data_lines.select(csv_text.split_fields(col("line_text")).alias("fields"))
    return parsed.select(*csv_text.cast_extract_columns(col("fields")))


def to_bronze_by_header(lines: DataFrame) -> DataFrame:
    """Parse lines like :func:`to_bronze`, allowing reordered or extra columns.

    Column names come from the lowercased header, and all headers must match. Known columns use the extract
    schema. Each extra column gets the narrowest type that fits all its values, which requires another pass.
    """
    line = col("line_text")
    headers = (
        lines.where(line.rlike(csv_text.ANY_HEADER_PATTERN))
        .select(lower(line))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"the files have different headers: {headers[0][0]} and {headers[1][0]}"
        )
    names = next(csv.reader(headers[0])) if headers else schema.EXTRACT.names
    data_lines = lines.where(
        ~line.rlike(csv_text.ANY_HEADER_PATTERN) & (trim(line) != "")
    )
    parsed = data_lines.select(csv_text.split_fields(line, names).alias("fields"))
    fields = col("fields")

    types = {field.name: field.dataType for field in schema.EXTRACT}
    if extra_columns := [name for name in names if name not in types]:
        inferred_types = parsed.agg(
            *(
                _narrowest_type(_compatible_types(fields[name]))
                for name in extra_columns
            )
        ).first()
        types |= dict(zip(extra_columns, map(DataType.fromDDL, inferred_types)))
    schema_fields = (StructField(name, types[name]) for name in names)
    return parsed.select(
        *(
            csv_text.cast_field(fields[field.name], field).alias(field.name)
            for field in schema_fields
        )
    )


def judge_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding its typed columns, a ``verdict`` and the first rejection ``reason``, if any.

    ``verdict`` is ``'skipped'`` for blank and header lines, otherwise ``'accepted'`` or ``'rejected'``.
    """
    fields = col("fields")
    cast_failures = (
        fields[name].isNotNull() & isnull(name) for name in schema.EXTRACT.names
    )
    invalid_flags = (~col(flag).isin(0, 1) for flag in schema.FLAG_COLUMNS)
    reason = (
        when(fields.isNull(), None)
        .when(fields[csv_text.CORRUPT_RECORD_COLUMN].isNotNull(), "field_count")
        .when(reduce(operator.or_, cast_failures), "unreadable_value")
        .when(isnull("rownumber"), "missing_rownumber")
        .when(isnull("age"), "missing_age")
        .when(reduce(operator.or_, invalid_flags), "bad_flag")
        .when(col("estimatedsalary") == 0, "zero_salary")
    )
    status = (
        when(fields.isNull(), "skipped")
        .when(isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    return (
        _with_fields(lines)
        .select("*", *csv_text.cast_extract_columns(fields))
        .withColumn("reason", reason)
        .withColumn("verdict", status)
        .drop("fields")
    )


def delivery_summary(lines: DataFrame) -> DataFrame:
    """Count the lines in each file by validation status and rejection reason under a strict load."""
    status_counts = judge_lines(lines).groupBy("file_name", "verdict", "reason").count()

    def count_matching_lines(column: str, value: str) -> Column:
        return F.sum(when(col(column) == value, col("count")).otherwise(0)).alias(value)

    return status_counts.groupBy("file_name").agg(
        F.sum("count").alias("lines"),
        *(count_matching_lines("verdict", status) for status in LINE_STATUSES),
        *(count_matching_lines("reason", reason) for reason in REJECTION_REASONS),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column, per file and overall (null ``file_name``).

    Each value is mapped to a bitmask of compatible types, and the masks are intersected. Unlike
    inference by type widening, the result is independent of line order.
    """
    names = schema.EXTRACT.names
    type_masks = transform(
        array(*(f"fields.{name}" for name in names)), _compatible_types
    )
    mask_counts = (
        _with_fields(lines).groupBy("file_name", type_masks.alias("fitting")).count()
    )
    # With a non-outer explode, Spark would infer a filter on the array and re-parse every line to evaluate it.
    per_file = mask_counts.select(
        "file_name", "count", posexplode_outer("fitting").alias("place", "types")
    )

    # Each file also rolls up into the overall result. Placeholder rows keep that result when there are no files.
    with_rollup = per_file.withColumn(
        "file_name", explode(array("file_name", lit(None)))
    )
    placeholders = lines.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    value_count = F.sum(when(col("types").isNotNull(), col("count")).otherwise(0))
    return (
        with_rollup.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("file_name", lit(names)[col("place")].alias("column_name"))
        .agg(
            _narrowest_type(col("types")).alias("inferred_type"),
            value_count.alias("value_count"),
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed line as ``fields``, which is null for blank and header lines."""
    line = col("line_text")
    return lines.withColumn(
        "fields", when(csv_text.is_data_line(line), csv_text.split_fields(line))
    )


def _narrowest_type(type_mask: Column) -> Column:
    """Aggregate type bitmasks to the name of the narrowest common type, falling back to string."""
    common_types = (
        when(bit_and(type_mask).bitwiseAND(bit) != 0, name)
        for name, bit in TYPE_BITS.items()
    )
    return coalesce(*common_types, lit("string"))


def _compatible_types(text: Column) -> Column:
    """Return the bitmask of compatible types. Words and short numbers (nearly all fields) take a fast path."""
    double_mask = TYPE_BITS["double"]
    bigint_mask = TYPE_BITS["bigint"] | double_mask
    int_mask = TYPE_BITS["int"] | bigint_mask
    word_mask = when(text == "NaN", double_mask).when(
        text.rlike(csv_text.BOOLEAN_PATTERN), TYPE_BITS["boolean"]
    )
    integral_mask = (
        when((octet_length(text) < 10) | text.try_cast("int").isNotNull(), int_mask)
        .when(text.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    return (
        when(text >= "A", word_mask.otherwise(0))
        .when(text.rlike(csv_text.INTEGER_PATTERN), integral_mask)
        .when(text.rlike(csv_text.DECIMAL_PATTERN), double_mask)
        .when(text.isNotNull(), 0)
    )
