"""Data drift detection between a new extract and the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log, when

from ledgerlight.functions.bands import BANDS_PER_LOG_UNIT, value_band
from ledgerlight.schema import FLAG_COLUMNS

# Conventional thresholds for the population stability index (PSI).
WATCH_FROM, SHIFTED_FROM = 0.1, 0.25
SCORE_BAND_WIDTH = 50
MONEY_BAND_WIDTH = BANDS_PER_LOG_UNIT // 2
CATEGORICAL_ATTRIBUTES = (
    "age_group",
    "geography",
    "gender",
    "tenure",
    "numofproducts",
    *FLAG_COLUMNS,
)


def attribute_drift(baseline: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compute each attribute's population stability index (PSI) and drift status between two silver tables.

    Credit scores use 50-point bins and amounts use log-scale bins that grow by about two thirds;
    nulls get their own bin. Additive smoothing of 0.5 per bin keeps the contribution of a bin that is
    missing from one table large but finite. The PSI is null if either table is empty.
    """
    bin_counts = (
        _bin_attributes(baseline, is_new=False)
        .union(_bin_attributes(delivery, is_new=True))
        .groupBy("attribute", "band")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    smoothed_old = col("old") + 0.5
    smoothed_new = col("new") + 0.5
    # Both distributions sum to 1, so the totals cancel out of the log term and no second pass is needed.
    log_ratio = log(smoothed_new / smoothed_old)
    psi = F.sum(smoothed_new * log_ratio) / F.sum(smoothed_new) - F.sum(
        smoothed_old * log_ratio
    ) / F.sum(smoothed_old)
    return (
        bin_counts.groupBy("attribute")
        .agg(
            F.sum("old").alias("baseline_rows"),
            F.sum("new").alias("delivery_rows"),
            count_if(col("old") == 0).alias("new_bands"),
            when((F.sum("old") > 0) & (F.sum("new") > 0), psi).alias("stability_index"),
        )
        .withColumn("verdict", _classify_drift(col("stability_index")))
    )


def _bin_attributes(silver: DataFrame, is_new: bool) -> DataFrame:
    bins = {name: col(name) for name in CATEGORICAL_ATTRIBUTES}
    bins["creditscore"] = floor(col("creditscore") / SCORE_BAND_WIDTH)
    for name in ("balance", "estimatedsalary"):
        bins[name] = floor(value_band(name) / MONEY_BAND_WIDTH)
    binned = silver.select(
        lit(is_new).alias("is_new"),
        *(v.cast("string").alias(k) for k, v in bins.items())
    )
    return binned.unpivot("is_new", None, "attribute", "band")


def _classify_drift(psi: Column) -> Column:
    return (
        when(psi < WATCH_FROM, "stable")
        .when(psi < SHIFTED_FROM, "watch")
        .when(psi.isNotNull(), "shifted")
    )
