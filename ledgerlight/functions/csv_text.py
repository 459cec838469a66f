"""Parse lines of the customer CSV and cast their fields.

Spark's CSV parser splits the line. Casting is stricter than Spark's own, which would accept
padded numbers, ``NaN``, ``1d`` or ``yes``: a field that does not match its type's pattern becomes null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv, when
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from ledgerlight import schema

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
BLANK_OR_HEADER_PATTERN = r"\A(?: *+\z|(?i:rownumber),)"
# Detect a header in any layout: a line in which at least two fields are extract column names.
_KNOWN_COLUMN_PATTERN = f'"?(?i:{"|".join(schema.EXTRACT.names)})"?'
ANY_HEADER_PATTERN = (
    rf"(?:\A|,){_KNOWN_COLUMN_PATTERN},(?:.*,)?{_KNOWN_COLUMN_PATTERN}(?:,|\z)"
)

CORRUPT_RECORD_COLUMN = "misshapen_line"
# Quotes are escaped only by doubling. With Spark's default maxColumns,
# one line of stray commas could fail the job.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "maxColumns": "1000000"}


def is_data_line(line: Column) -> Column:
    """Return false for blank lines and for headers, which can also be repeated mid-file."""
    return ~line.rlike(BLANK_OR_HEADER_PATTERN)


def split_fields(line: Column, names: Sequence[str] = schema.EXTRACT.names) -> Column:
    """Parse a line into a struct of strings; empty and missing fields are null.

    The extra field ``CORRUPT_RECORD_COLUMN`` is null unless the line has too few or too many fields.
    """
    schema_ddl = ", ".join(
        f"`{name.replace('`', '``')}` string"
        for name in [*names, CORRUPT_RECORD_COLUMN]
    )
    return from_csv(
        line,
        schema_ddl,
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def cast_field(text: Column, field: StructField) -> Column:
    """Cast the text to the field's type, or return null if it is invalid for that type."""
    if field.dataType == StringType():
        return text
    if field.dataType == BooleanType():
        return when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))
    if field.dataType == DoubleType():
        amount = text.try_cast("double")
        return when(
            text.rlike(DECIMAL_PATTERN) & (F.abs(amount) < float("inf")), amount
        )
    number = text.try_cast(field.dataType)
    if field.name in schema.FLAG_COLUMNS:
        is_number = text.isin("0", "1") | text.rlike(INTEGER_PATTERN)
        return when(is_number, number).when(
            text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean").cast("int")
        )
    return when(text.rlike(INTEGER_PATTERN), number)


def cast_extract_columns(fields: Column) -> list[Column]:
    """Cast the result of :func:`split_fields` to the columns of the extract schema."""
    return [
        cast_field(fields[field.name], field).alias(field.name)
        for field in schema.EXTRACT
    ]
