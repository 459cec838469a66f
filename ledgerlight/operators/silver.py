"""Bronze-to-silver cleaning transformations."""

from pyspark.sql import DataFrame

from ledgerlight.functions.customers import age_group, clean_surname


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clean the surname and add ``age_group``, preserving all rows and all other columns."""
    return bronze.withColumns({"surname": clean_surname(), "age_group": age_group()})
