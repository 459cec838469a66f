"""Explicit schemas for the customer extract, its raw CSV lines and the change feed."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ATTRIBUTE_FIELDS = (
    StructField("surname", StringType()),
    StructField("creditscore", IntegerType()),
    StructField("geography", StringType()),
    StructField("gender", StringType()),
    StructField("age", IntegerType()),
    StructField("tenure", IntegerType()),
    StructField("balance", DoubleType()),
    StructField("numofproducts", IntegerType()),
    StructField("hascrcard", IntegerType()),
    StructField("isactivemember", IntegerType()),
    StructField("estimatedsalary", DoubleType()),
    StructField("exited", IntegerType()),
)

ATTRIBUTES = tuple(field.name for field in ATTRIBUTE_FIELDS)
FLAG_COLUMNS = ("hascrcard", "isactivemember", "exited")
NUMERIC_COLUMNS = (
    "creditscore",
    "age",
    "tenure",
    "balance",
    "numofproducts",
    "estimatedsalary",
)

EXTRACT = StructType(
    [
        StructField("rownumber", LongType()),
        StructField("customerid", LongType()),
        *ATTRIBUTE_FIELDS,
    ]
)

UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("customerid", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("is_deleted", BooleanType()),
        *ATTRIBUTE_FIELDS,
    ]
)

CSV_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
