"""The 34 KPI queries over the customer extract, ordered by KPI number."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import customer_lists as lists
from ledgerlight.operators import summaries
from ledgerlight.operators.kpis import SUMMARIES, kpi_membership
from ledgerlight.operators.yardsticks import GlobalAggregates
from ledgerlight.queries.inputs import (
    above_mean_sql,
    with_silver_cte,
    read_silver,
    rounded_mean_sql,
)


def _filter_sql(condition: str) -> str:
    return with_silver_cte(f"SELECT * FROM silver WHERE {condition}")


def _count_sql(key: str, name: str = "count", condition: str = "true") -> str:
    return with_silver_cte(
        f"SELECT {key}, count(*) AS {name} FROM silver WHERE {condition} GROUP BY {key}"
    )


def _extremes_sql(column: str, condition: str = "true") -> str:
    return with_silver_cte(f"""
        SELECT * FROM silver WHERE {condition} AND {column} = (SELECT max({column}) FROM silver)
        UNION ALL
        SELECT * FROM silver WHERE {condition} AND {column} = (SELECT min({column}) FROM silver)
    """)


def _mean_per_age_group_sql(column: str, name: str) -> str:
    return with_silver_cte(
        f"SELECT age_group, {rounded_mean_sql(column)} AS {name} FROM silver GROUP BY age_group"
    )


def _best_tenure_and_score_sql(card: int) -> str:
    return _filter_sql(f"""
        hascrcard = {card} AND tenure = (SELECT max(tenure) FROM silver)
        AND creditscore = (SELECT max(creditscore) FROM silver)
    """)


def credit_score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with the highest or lowest credit score."""
    silver_df = read_silver(spark, data_dir)
    return lists.credit_score_extremes(GlobalAggregates(silver_df)).rows(silver_df)


CREDIT_SCORE_EXTREMES_SQL = _extremes_sql("creditscore")


def customers_aged_20_to_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers aged 20 to 60, inclusive."""
    return lists.aged_between().rows(read_silver(spark, data_dir))


CUSTOMERS_AGED_20_TO_60_SQL = _filter_sql("age BETWEEN 20 AND 60")


def customers_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per gender value, without normalizing spelling."""
    return summaries.customers_per_gender().rows(read_silver(spark, data_dir))


CUSTOMERS_PER_GENDER_SQL = _count_sql("gender", "number_of_fm_cust")


def customers_per_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per cleaned surname."""
    return summaries.customers_per_surname().rows(read_silver(spark, data_dir))


CUSTOMERS_PER_SURNAME_SQL = _count_sql("surname", "no_of_cust_same_surname")


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country."""
    return summaries.customers_per_country().rows(read_silver(spark, data_dir))


CUSTOMERS_PER_COUNTRY_SQL = _count_sql("geography", "number_of_customers")


def overall_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age, balance and estimated salary across all customers."""
    return summaries.overall_averages().rows(read_silver(spark, data_dir))


OVERALL_AVERAGES_SQL = with_silver_cte(
    "SELECT avg(age) AS avg, avg(balance) AS bal, avg(estimatedsalary) AS estsal FROM silver"
)


def balance_over_2000_per_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with a balance above 2000, per gender."""
    return summaries.balance_over_per_gender().rows(read_silver(spark, data_dir))


BALANCE_OVER_2000_PER_GENDER_SQL = _count_sql(
    "gender", "count_having_bal_gt_2k", "balance > 2000"
)


def customers_with_balance_over_2000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a balance above 2000."""
    return lists.balance_over().rows(read_silver(spark, data_dir))


CUSTOMERS_WITH_BALANCE_OVER_2000_SQL = _filter_sql("balance > 2000")


def loyal_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active members with at least eight years of tenure and a positive balance."""
    return lists.loyal_and_active().rows(read_silver(spark, data_dir))


LOYAL_ACTIVE_CUSTOMERS_SQL = _filter_sql(
    "tenure >= 8 AND isactivemember = 1 AND balance > 0"
)


def above_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose balance is above the overall mean."""
    silver_df = read_silver(spark, data_dir)
    return lists.above_average_balance(GlobalAggregates(silver_df)).rows(silver_df)


ABOVE_AVERAGE_BALANCE_SQL = with_silver_cte(
    f"SELECT * FROM silver QUALIFY {above_mean_sql('balance')}"
)


def above_average_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose credit score is above the overall mean."""
    silver_df = read_silver(spark, data_dir)
    return lists.above_average_credit_score(GlobalAggregates(silver_df)).rows(silver_df)


ABOVE_AVERAGE_CREDIT_SCORE_SQL = with_silver_cte(
    f"SELECT * FROM silver QUALIFY {above_mean_sql('creditscore')}"
)


def tenure_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum tenure."""
    return summaries.tenure_range().rows(read_silver(spark, data_dir))


TENURE_RANGE_SQL = with_silver_cte(
    "SELECT min(tenure) AS minten, max(tenure) AS maxten FROM silver"
)


def product_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum number of products held by a customer."""
    return summaries.product_count_range().rows(read_silver(spark, data_dir))


PRODUCT_COUNT_RANGE_SQL = with_silver_cte(
    "SELECT min(numofproducts) AS cust_lowest_prodct, max(numofproducts) AS cust_highest_prodct FROM silver"
)


def exited_with_card_or_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customers who have a credit card or are active members."""
    return lists.exited_with_card_or_active().rows(read_silver(spark, data_dir))


EXITED_WITH_CARD_OR_ACTIVE_SQL = _filter_sql(
    "exited = 1 AND (hascrcard = 1 OR isactivemember = 1)"
)


def zero_balance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with a zero balance."""
    return summaries.zero_balance_count().rows(read_silver(spark, data_dir))


ZERO_BALANCE_COUNT_SQL = _count_sql(
    "balance", "number_of_custs_with_bal_0", "balance = 0"
)


def zero_balance_not_exited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained customers with a zero balance."""
    return lists.zero_balance_not_exited().rows(read_silver(spark, data_dir))


ZERO_BALANCE_NOT_EXITED_SQL = _filter_sql("balance = 0 AND exited = 0")


def above_averages_without_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers without a card whose credit score, tenure and balance are all above average."""
    silver_df = read_silver(spark, data_dir)
    return lists.above_averages_without_card(GlobalAggregates(silver_df)).rows(
        silver_df
    )


ABOVE_AVERAGES_WITHOUT_CARD_SQL = with_silver_cte(f"""
    SELECT * FROM silver
    QUALIFY hascrcard = 0 AND tenure > trunc(avg(tenure) OVER ())
        AND {above_mean_sql("creditscore")} AND {above_mean_sql("balance")}
""")


def credit_score_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean credit score per age group."""
    return summaries.credit_score_per_age_group().rows(read_silver(spark, data_dir))


CREDIT_SCORE_PER_AGE_GROUP_SQL = _mean_per_age_group_sql(
    "creditscore", "average_credit_score"
)


def exited_customers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customers, ordered by age group."""
    return lists.exited_by_age_group().rows(read_silver(spark, data_dir))


EXITED_CUSTOMERS_BY_AGE_GROUP_SQL = _filter_sql("exited = 1")


def card_holders_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card holders per age group."""
    return summaries.card_holders_per_age_group().rows(read_silver(spark, data_dir))


CARD_HOLDERS_PER_AGE_GROUP_SQL = _count_sql("age_group", condition="hascrcard = 1")


def active_members_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active members per age group."""
    return summaries.active_members_per_age_group().rows(read_silver(spark, data_dir))


ACTIVE_MEMBERS_PER_AGE_GROUP_SQL = _count_sql(
    "age_group", condition="isactivemember = 1"
)


def balance_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean balance per age group."""
    return summaries.balance_per_age_group().rows(read_silver(spark, data_dir))


BALANCE_PER_AGE_GROUP_SQL = _mean_per_age_group_sql("balance", "average_balance")


def tenure_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tenure per age group."""
    return summaries.tenure_per_age_group().rows(read_silver(spark, data_dir))


TENURE_PER_AGE_GROUP_SQL = _mean_per_age_group_sql("tenure", "average_tenure")


def salary_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean estimated salary per age group."""
    return summaries.salary_per_age_group().rows(read_silver(spark, data_dir))


SALARY_PER_AGE_GROUP_SQL = _mean_per_age_group_sql("estimatedsalary", "avg_est_salary")


def more_than_two_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with three or more products."""
    return lists.more_products_than().rows(read_silver(spark, data_dir))


MORE_THAN_TWO_PRODUCTS_SQL = _filter_sql("numofproducts > 2")


def active_male_and_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count male and female active members, per gender."""
    return summaries.active_men_and_women().rows(read_silver(spark, data_dir))


ACTIVE_MALE_AND_FEMALE_SQL = _count_sql(
    "gender", condition="isactivemember = 1 AND gender IN ('Male', 'Female')"
)


def long_tenure_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with more than five years of tenure, per country."""
    return summaries.long_tenure_per_country().rows(read_silver(spark, data_dir))


LONG_TENURE_PER_COUNTRY_SQL = _count_sql("geography", condition="tenure > 5")


def active_customers_under_40(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active members younger than 40, in extract order."""
    return lists.active_younger_than().rows(read_silver(spark, data_dir))


ACTIVE_CUSTOMERS_UNDER_40_SQL = _filter_sql("age < 40 AND isactivemember = 1")


def zero_balance_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with a zero balance, per country."""
    return summaries.zero_balance_per_country().rows(read_silver(spark, data_dir))


ZERO_BALANCE_PER_COUNTRY_SQL = _count_sql("geography", condition="balance = 0")


def balance_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with the highest or lowest balance."""
    silver_df = read_silver(spark, data_dir)
    return lists.balance_extremes(GlobalAggregates(silver_df)).rows(silver_df)


BALANCE_EXTREMES_SQL = _extremes_sql("balance")


def salary_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the highest to the lowest estimated salary."""
    return summaries.salary_ratio().rows(read_silver(spark, data_dir))


SALARY_RATIO_SQL = with_silver_cte(
    "SELECT CAST(max(estimatedsalary) / nullif(min(estimatedsalary), 0) AS FLOAT) AS value FROM silver"
)


def best_tenure_and_score_without_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers without a card who have both the longest tenure and the highest credit score."""
    silver_df = read_silver(spark, data_dir)
    return lists.best_tenure_and_score(
        GlobalAggregates(silver_df), with_card=False
    ).rows(silver_df)


BEST_TENURE_AND_SCORE_WITHOUT_CARD_SQL = _best_tenure_and_score_sql(card=0)


def best_tenure_and_score_with_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card holders who have both the longest tenure and the highest credit score."""
    silver_df = read_silver(spark, data_dir)
    return lists.best_tenure_and_score(
        GlobalAggregates(silver_df), with_card=True
    ).rows(silver_df)


BEST_TENURE_AND_SCORE_WITH_CARD_SQL = _best_tenure_and_score_sql(card=1)


def youngest_and_oldest_with_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card holders whose age is the minimum or maximum across all customers."""
    silver_df = read_silver(spark, data_dir)
    return lists.youngest_and_oldest_with_card(GlobalAggregates(silver_df)).rows(
        silver_df
    )


YOUNGEST_AND_OLDEST_WITH_CARD_SQL = _extremes_sql("age", "hascrcard = 1")

SQL_BY_NUMBER = {
    1: CREDIT_SCORE_EXTREMES_SQL,
    2: CUSTOMERS_AGED_20_TO_60_SQL,
    3: CUSTOMERS_PER_GENDER_SQL,
    4: CUSTOMERS_PER_SURNAME_SQL,
    5: CUSTOMERS_PER_COUNTRY_SQL,
    6: OVERALL_AVERAGES_SQL,
    7: BALANCE_OVER_2000_PER_GENDER_SQL,
    8: CUSTOMERS_WITH_BALANCE_OVER_2000_SQL,
    9: LOYAL_ACTIVE_CUSTOMERS_SQL,
    10: ABOVE_AVERAGE_BALANCE_SQL,
    11: ABOVE_AVERAGE_CREDIT_SCORE_SQL,
    12: TENURE_RANGE_SQL,
    13: PRODUCT_COUNT_RANGE_SQL,
    14: EXITED_WITH_CARD_OR_ACTIVE_SQL,
    15: ZERO_BALANCE_COUNT_SQL,
    16: ZERO_BALANCE_NOT_EXITED_SQL,
    17: ABOVE_AVERAGES_WITHOUT_CARD_SQL,
    18: CREDIT_SCORE_PER_AGE_GROUP_SQL,
    19: EXITED_CUSTOMERS_BY_AGE_GROUP_SQL,
    20: CARD_HOLDERS_PER_AGE_GROUP_SQL,
    21: ACTIVE_MEMBERS_PER_AGE_GROUP_SQL,
    22: BALANCE_PER_AGE_GROUP_SQL,
    23: TENURE_PER_AGE_GROUP_SQL,
    24: SALARY_PER_AGE_GROUP_SQL,
    25: MORE_THAN_TWO_PRODUCTS_SQL,
    26: ACTIVE_MALE_AND_FEMALE_SQL,
    27: LONG_TENURE_PER_COUNTRY_SQL,
    28: ACTIVE_CUSTOMERS_UNDER_40_SQL,
    29: ZERO_BALANCE_PER_COUNTRY_SQL,
    30: BALANCE_EXTREMES_SQL,
    31: SALARY_RATIO_SQL,
    32: BEST_TENURE_AND_SCORE_WITHOUT_CARD_SQL,
    33: BEST_TENURE_AND_SCORE_WITH_CARD_SQL,
    34: YOUNGEST_AND_OLDEST_WITH_CARD_SQL,
}


def customer_kpi_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the numbers of the KPI customer lists that include it."""
    return kpi_membership(read_silver(spark, data_dir))


_LISTED_SQL = " UNION ".join(
    f"SELECT rownumber, {kpi_number} AS kpi FROM ({sql})"
    for kpi_number, sql in SQL_BY_NUMBER.items()
    if kpi_number not in SUMMARIES
)
CUSTOMER_KPI_MEMBERSHIP_SQL = f"""
    SELECT rownumber, customerid, coalesce(string_agg(kpi, ',' ORDER BY kpi), '') AS kpis,
           CAST(count(kpi) AS INT) AS kpi_count
    FROM (SELECT DISTINCT rownumber, customerid FROM bank_customers) LEFT JOIN ({_LISTED_SQL}) USING (rownumber)
    GROUP BY ALL
"""
