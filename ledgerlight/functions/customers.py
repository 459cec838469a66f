"""Business definitions for a customer row, shared by every KPI and report.

A flag is true only when it is exactly 1 and false only when it is exactly 0. Nulls and invalid values
are neither.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, replace

REPLACEMENT_CHAR = "?"
BALANCE_THRESHOLD = 2000
LONG_TENURE_YEARS = 5


def clean_surname(surname: Column | str = "surname") -> Column:
    """Remove replacement characters from the surname, leaving everything else unchanged."""
    return replace(surname, lit(REPLACEMENT_CHAR))


def age_group() -> Column:
    """Bucket age by decade. Ages below 20 map to ``10s``, 100 and over to ``100+``, and null to an empty string."""
    when_clauses = " ".join(
        f"WHEN age < {decade + 10} THEN '{decade}s'" for decade in range(10, 100, 10)
    )
    return expr(f"CASE WHEN age IS NULL THEN '' {when_clauses} ELSE '100+' END")


def has_card() -> Column:
    return col("hascrcard") == 1


def has_no_card() -> Column:
    return col("hascrcard") == 0


def is_active() -> Column:
    return col("isactivemember") == 1


def has_exited() -> Column:
    return col("exited") == 1


def is_retained() -> Column:
    return col("exited") == 0


def is_valid_flag(flag: str) -> Column:
    return col(flag).isin(0, 1)


def has_zero_balance() -> Column:
    return col("balance") == 0


def has_balance_over(amount: float = BALANCE_THRESHOLD) -> Column:
    return col("balance") > amount


def has_tenure_over(years: int = LONG_TENURE_YEARS) -> Column:
    return col("tenure") > years
