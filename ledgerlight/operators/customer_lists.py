"""The sixteen KPIs that return a list of customer rows.

Each is defined as a rule, so the same definition can both filter the table and tag customers
with their list membership::

    above_average_balance(GlobalAggregates(silver)).rows(silver)
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, spark_partition_id

from ledgerlight.functions import customers
from ledgerlight.operators.yardsticks import GlobalAggregates


class CustomerListRule:
    """A filter that emits a silver row once for each condition it matches.

    Min/max lists have one condition per extreme, so matching rows appear twice when the minimum
    equals the maximum.
    """

    def __init__(self, *conditions: Column, order_by: str | None = None) -> None:
        self._conditions = conditions
        self._order_by = order_by

    def holds(self) -> Column:
        return reduce(operator.or_, self._conditions)

    def may_list_twice(self) -> bool:
        return len(self._conditions) > 1

    def unordered_rows(self, silver: DataFrame) -> DataFrame:
        matches = silver.where(self.holds())
        if len(self._conditions) == 1:
            return matches
        return (
            matches.withColumn("_met", explode(array(*self._conditions)))
            .where("_met")
            .drop("_met")
        )

    def rows(self, silver: DataFrame) -> DataFrame:
        matches = self.unordered_rows(silver)
        if self._order_by is None:
            return matches
        # The partition ID salts the sort key, spreading a skewed value across tasks.
        return matches.orderBy(self._order_by, spark_partition_id())


def credit_score_extremes(stats: GlobalAggregates) -> CustomerListRule:
    """Match customers with the maximum or minimum credit score."""
    score = col("creditscore")
    return CustomerListRule(
        score == stats["highest_score"], score == stats["lowest_score"]
    )


def aged_between(min_age: int = 20, max_age: int = 60) -> CustomerListRule:
    """Match customers in an inclusive age range, working age by default."""
    return CustomerListRule(col("age").between(min_age, max_age))


def balance_over(threshold: float = customers.BALANCE_THRESHOLD) -> CustomerListRule:
    """Match customers whose balance is strictly above the threshold."""
    return CustomerListRule(customers.has_balance_over(threshold))


def loyal_and_active(min_tenure: int = 8) -> CustomerListRule:
    """Match active members with a positive balance and a tenure of at least ``min_tenure``."""
    return CustomerListRule(
        (col("tenure") >= min_tenure)
        & customers.is_active()
        & customers.has_balance_over(0)
    )


def above_average_balance(stats: GlobalAggregates) -> CustomerListRule:
    """Match customers whose balance is strictly above the exact mean."""
    return CustomerListRule(col("balance") > stats["average_balance"])


def above_average_credit_score(stats: GlobalAggregates) -> CustomerListRule:
    """Match customers whose credit score is strictly above the mean."""
    return CustomerListRule(col("creditscore") > stats["average_score"])


def exited_with_card_or_active() -> CustomerListRule:
    """Match exited customers who hold a card or are active members."""
    return CustomerListRule(
        customers.has_exited() & (customers.has_card() | customers.is_active())
    )


def zero_balance_not_exited() -> CustomerListRule:
    """Match retained customers with a zero balance."""
    return CustomerListRule(customers.has_zero_balance() & customers.is_retained())


def above_averages_without_card(stats: GlobalAggregates) -> CustomerListRule:
    """Match card prospects: customers with no card and above-average credit score, balance and tenure."""
    return CustomerListRule(
        customers.has_no_card()
        & above_average_credit_score(stats).holds()
        & above_average_balance(stats).holds()
        & (col("tenure") > stats["average_tenure_in_whole_years"])
    )


def more_products_than(threshold: int = 2) -> CustomerListRule:
    """Match customers with more than ``threshold`` products."""
    return CustomerListRule(col("numofproducts") > threshold)


def exited_by_age_group() -> CustomerListRule:
    """Match exited customers, sorted lexicographically by age group."""
    return CustomerListRule(customers.has_exited(), order_by="age_group")


def active_younger_than(age: int = 40) -> CustomerListRule:
    """Match active members younger than ``age``, sorted by extract row number."""
    return CustomerListRule(
        customers.is_active() & (col("age") < age), order_by="rownumber"
    )


def balance_extremes(stats: GlobalAggregates) -> CustomerListRule:
    """Match customers with the maximum or minimum balance."""
    balance = col("balance")
    return CustomerListRule(
        balance == stats["highest_balance"], balance == stats["lowest_balance"]
    )


def best_tenure_and_score(
    stats: GlobalAggregates, *, with_card: bool
) -> CustomerListRule:
    """Match customers with the given card status and both the maximum tenure and score; there may be none."""
    card_filter = customers.has_card() if with_card else customers.has_no_card()
    return CustomerListRule(
        card_filter
        & (col("tenure") == stats["longest_tenure"])
        & (col("creditscore") == stats["highest_score"])
    )


def youngest_and_oldest_with_card(stats: GlobalAggregates) -> CustomerListRule:
    """Match card holders whose age is the minimum or maximum across all customers."""
    age_extremes = (stats["lowest_age"], stats["highest_age"])
    return CustomerListRule(
        *(customers.has_card() & (col("age") == age) for age in age_extremes)
    )
