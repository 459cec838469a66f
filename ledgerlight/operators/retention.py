"""Customer retention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, product

from ledgerlight.functions.customers import is_valid_flag


def retention_by_tenure(silver: DataFrame, group_col: str = "geography") -> DataFrame:
    """Estimate the share of customers retained after each year of tenure, per group (Kaplan and Meier, 1958).

    A simple exit rate per tenure ignores that a ten-year customer was also retained for the previous
    nine years. Here each customer is ``at_risk`` in every year up to their own tenure. Rows with an
    invalid exit flag, or a null or negative tenure, are excluded. The windows run over pre-aggregated
    data, with one row per group and year.
    """
    tenure_counts = (
        silver.where(is_valid_flag("exited") & (col("tenure") >= 0))
        .groupBy(group_col, "tenure")
        .agg(count("*").alias("customers"), F.sum("exited").alias("exits"))
    )
    window = Window.partitionBy(group_col)
    return (
        tenure_counts.withColumn(
            "at_risk", F.sum("customers").over(window.orderBy(desc("tenure")))
        )
        .withColumn("hazard", col("exits") / col("at_risk"))
        .withColumn(
            "retention", product(1 - col("hazard")).over(window.orderBy("tenure"))
        )
        .select(group_col, "tenure", "at_risk", "exits", "hazard", "retention")
    )
