"""The eighteen KPIs that count or average silver rows.

Each is defined declaratively, so it can run alone or share an aggregation with KPIs that have the same key::

    balance_per_age_group().rows(silver)

Rows are not deduplicated. String keys are compared exactly, and nulls form their own group.
Rows are partially aggregated before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from ledgerlight.functions import customers
from ledgerlight.functions.money import AmountAggregates


@dataclass(frozen=True)
class Summary:
    """Named aggregates grouped by ``keys``. With no keys, produces one row even for an empty table."""

    keys: tuple[str, ...]
    figures: Mapping[str, Column]

    def aggregates(self) -> list[Column]:
        return [agg_expr.alias(name) for name, agg_expr in self.figures.items()]

    def rows(self, silver: DataFrame) -> DataFrame:
        aggregated = silver.groupBy(*self.keys).agg(*self.aggregates())
        # There are at most eleven age groups, so sort in a single partition to avoid a second shuffle.
        return (
            aggregated.coalesce(1).orderBy("age_group")
            if self.keys == ("age_group",)
            else aggregated
        )

    def rows_among(self, aggregated: DataFrame, struct_col: str) -> DataFrame:
        """Extract this summary from a shared aggregation that holds :meth:`aggregates` in a struct column."""
        return aggregated.select(*self.keys, f"{struct_col}.*")


@dataclass(frozen=True)
class ConditionalCount(Summary):
    """Per-group count of rows that meet a condition. Groups with no matching rows are omitted."""

    condition: Column

    def rows(self, silver: DataFrame) -> DataFrame:
        return super().rows(silver.where(self.condition))

    def rows_among(self, aggregated: DataFrame, struct_col: str) -> DataFrame:
        (name,) = self.figures
        return super().rows_among(aggregated, struct_col).where(col(name) > 0)


def customers_per_gender() -> Summary:
    return _count_per("gender", name="number_of_fm_cust")


def customers_per_surname() -> Summary:
    """Count customers per surname, including surnames that occur only once."""
    return _count_per("surname", name="no_of_cust_same_surname")


def customers_per_country() -> Summary:
    return _count_per("geography", name="number_of_customers")


def overall_averages() -> Summary:
    """Compute the unrounded mean age, balance and salary."""
    return _global_summary(
        avg=avg("age"),
        bal=AmountAggregates.of("balance").mean(),
        estsal=AmountAggregates.of("estimatedsalary").mean(),
    )


def balance_over_per_gender(amount: float = customers.BALANCE_THRESHOLD) -> Summary:
    return _count_per(
        "gender", customers.has_balance_over(amount), "count_having_bal_gt_2k"
    )


def tenure_range() -> Summary:
    return _global_summary(minten=F.min("tenure"), maxten=F.max("tenure"))


def product_count_range() -> Summary:
    return _global_summary(
        cust_lowest_prodct=F.min("numofproducts"),
        cust_highest_prodct=F.max("numofproducts"),
    )


def zero_balance_count() -> Summary:
    """Count zero-balance accounts. Produces one row, or no rows if there are none."""
    return _count_per(
        "balance", customers.has_zero_balance(), "number_of_custs_with_bal_0"
    )


def credit_score_per_age_group() -> Summary:
    return _age_group_summary(average_credit_score=F.round(avg("creditscore"), 2))


def card_holders_per_age_group() -> Summary:
    return _count_per("age_group", customers.has_card())


def active_members_per_age_group() -> Summary:
    return _count_per("age_group", customers.is_active())


def balance_per_age_group() -> Summary:
    return _age_group_summary(
        average_balance=AmountAggregates.of("balance").rounded_mean()
    )


def tenure_per_age_group() -> Summary:
    return _age_group_summary(average_tenure=F.round(avg("tenure"), 2))


def salary_per_age_group() -> Summary:
    return _age_group_summary(
        avg_est_salary=AmountAggregates.of("estimatedsalary").rounded_mean()
    )


def active_men_and_women() -> Summary:
    """Count active members per gender, including only the exact values ``Male`` and ``Female``."""
    return _count_per(
        "gender", customers.is_active() & col("gender").isin("Male", "Female")
    )


def long_tenure_per_country(years: int = customers.LONG_TENURE_YEARS) -> Summary:
    return _count_per("geography", customers.has_tenure_over(years))


def zero_balance_per_country() -> Summary:
    return _count_per("geography", customers.has_zero_balance())


def salary_ratio() -> Summary:
    """Compute the maximum salary divided by the minimum, as a 32-bit float."""
    return _global_summary(value=max_to_min_salary_ratio().cast("float"))


def max_to_min_salary_ratio() -> Column:
    """Return the aggregate for :func:`salary_ratio`; null if the minimum salary is 0 or there are no salaries."""
    return try_divide(F.max("estimatedsalary"), F.min("estimatedsalary"))


def _count_per(
    key: str, condition: Column | None = None, name: str = "count"
) -> Summary:
    if condition is None:
        return Summary((key,), {name: count("*")})
    return ConditionalCount((key,), {name: count_if(condition)}, condition)


def _global_summary(**aggs: Column) -> Summary:
    return Summary((), aggs)


def _age_group_summary(**aggs: Column) -> Summary:
    return Summary(("age_group",), aggs)
