"""Dashboard reports that combine several KPIs, each built from a single aggregation of the silver table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    grouping_id,
    lit,
    try_divide,
    when,
)

from ledgerlight.functions import customers
from ledgerlight.functions.money import AmountAggregates
from ledgerlight.operators.summaries import max_to_min_salary_ratio

CUBE_DIMENSIONS = ("geography", "gender", "age_group")
EXIT_ATTRIBUTES = (
    "age_group",
    "geography",
    "gender",
    "tenure",
    "numofproducts",
    "hascrcard",
    "isactivemember",
)

# Customer count metrics shared by the reports, mapped to the condition a row must meet to be counted.
CUSTOMER_COUNT_CONDITIONS = {
    "customers": lambda: lit(True),
    "card_holders": customers.has_card,
    "active_members": customers.is_active,
    "exited_customers": customers.has_exited,
    "balance_over_2k": customers.has_balance_over,
    "zero_balance": customers.has_zero_balance,
    "long_tenure": customers.has_tenure_over,
}


def customer_count_aggs(*names: str) -> list[Column]:
    """Return a count aggregate for each named entry in ``CUSTOMER_COUNT_CONDITIONS``."""
    return [count_if(CUSTOMER_COUNT_CONDITIONS[name]()).alias(name) for name in names]


def sum_aggs(*names: str) -> list[Column]:
    """Return aggregates that sum partial results, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def age_group_report(silver: DataFrame) -> DataFrame:
    """Return customer counts and rounded averages per age group. Also supports streaming input."""
    return silver.groupBy("age_group").agg(
        *customer_count_aggs(
            "customers", "exited_customers", "card_holders", "active_members"
        ),
        F.round(avg("creditscore"), 2).alias("average_credit_score"),
        AmountAggregates.of("balance").rounded_mean().alias("average_balance"),
        F.round(avg("tenure"), 2).alias("average_tenure"),
        AmountAggregates.of("estimatedsalary").rounded_mean().alias("avg_est_salary"),
    )


def country_report(silver: DataFrame) -> DataFrame:
    """Return customer counts per country and each country's share of all customers."""
    country_counts = silver.groupBy("geography").agg(
        *customer_count_aggs(
            "customers", "long_tenure", "zero_balance", "exited_customers"
        ),
        count_if(customers.is_active() & (col("gender") == "Male")).alias(
            "active_male"
        ),
        count_if(customers.is_active() & (col("gender") == "Female")).alias(
            "active_female"
        ),
    )
    share = col("customers") / F.sum("customers").over(Window.partitionBy())
    return country_counts.select(
        "geography",
        "customers",
        share.alias("customer_share"),
        *country_counts.columns[2:],
    )


def portfolio_summary(silver: DataFrame) -> DataFrame:
    """Return one row with every global average, minimum, maximum and ratio that the KPIs report or use."""
    min_max_aggs = [
        agg_func(column).alias(f"{prefix}_{column}")
        for column in ("age", "creditscore", "tenure", "numofproducts", "balance")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return silver.agg(
        *customer_count_aggs("customers", "zero_balance"),
        avg("age").alias("avg_age"),
        AmountAggregates.of("balance").mean().alias("avg_balance"),
        AmountAggregates.of("estimatedsalary").mean().alias("avg_estimatedsalary"),
        avg("creditscore").alias("avg_creditscore"),
        avg("tenure").alias("avg_tenure"),
        *min_max_aggs,
        max_to_min_salary_ratio().alias("salary_ratio"),
    )


def segment_cube(silver: DataFrame) -> DataFrame:
    """Return customer counts for every combination of country, gender and age group, with all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from nulls in the data. Its bits
    mark the rolled-up dimensions: 4 for country, 2 for gender and 1 for age group. The cube runs on
    pre-aggregated rows, so its eightfold expansion applies to those rather than to every customer.
    """
    pre_aggregated = silver.groupBy(*CUBE_DIMENSIONS).agg(
        *customer_count_aggs(*CUSTOMER_COUNT_CONDITIONS),
        AmountAggregates.of("balance").pack().alias("balances"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_aggs(*CUSTOMER_COUNT_CONDITIONS),
        AmountAggregates.merge("balances").mean().alias("mean_balance"),
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, *CUSTOMER_COUNT_CONDITIONS, "mean_balance"
    )


def exit_rate_by_attribute(
    silver: DataFrame, attributes: tuple[str, ...] = EXIT_ATTRIBUTES
) -> DataFrame:
    """Return the exit rate for each value of each attribute, and its lift over the overall rate.

    Rows with a null or invalid exit flag are excluded.
    """
    valid_df = silver.where(customers.is_valid_flag("exited"))
    attribute = coalesce(*(when(grouping(name) == 0, name) for name in attributes))
    value_counts = valid_df.groupingSets(
        [[name] for name in attributes], *attributes
    ).agg(
        attribute.alias("attribute"),
        count("*").alias("customers"),
        F.sum("exited").alias("exits"),
    )
    rate = col("exits") / col("customers")
    attribute_window = Window.partitionBy("attribute")
    overall_rate = F.sum("exits").over(attribute_window) / F.sum("customers").over(
        attribute_window
    )
    return value_counts.select(
        "attribute",
        coalesce(*(col(name).cast("string") for name in attributes)).alias(
            "attribute_value"
        ),
        "customers",
        "exits",
        rate.alias("exit_rate"),
        try_divide(rate, overall_rate).alias("lift"),
    )
