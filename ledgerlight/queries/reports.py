"""Dashboard, distribution and peer comparison queries over the customer extract."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight import schema
from ledgerlight.operators import (
    correlations,
    distribution,
    peers,
    reports,
    retention,
    tiers,
)
from ledgerlight.queries.inputs import (
    above_mean_sql,
    cents_sql,
    with_silver_cte,
    read_silver,
    rounded_mean_sql,
)


def age_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all age-group KPIs, with one row per age group."""
    return reports.age_group_report(read_silver(spark, data_dir))


AGE_GROUP_REPORT_SQL = with_silver_cte(f"""
    SELECT age_group, count(*) AS customers,
           count(*) FILTER (exited = 1) AS exited_customers,
           count(*) FILTER (hascrcard = 1) AS card_holders,
           count(*) FILTER (isactivemember = 1) AS active_members,
           {rounded_mean_sql("creditscore")} AS average_credit_score,
           {rounded_mean_sql("balance")} AS average_balance,
           {rounded_mean_sql("tenure")} AS average_tenure,
           {rounded_mean_sql("estimatedsalary")} AS avg_est_salary
    FROM silver GROUP BY age_group
""")


def country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each country, including its share of all customers."""
    return reports.country_report(read_silver(spark, data_dir))


COUNTRY_REPORT_SQL = """
    SELECT geography, count(*) AS customers, count(*) / sum(count(*)) OVER () AS customer_share,
           count(*) FILTER (tenure > 5) AS long_tenure,
           count(*) FILTER (balance = 0) AS zero_balance,
           count(*) FILTER (exited = 1) AS exited_customers,
           count(*) FILTER (isactivemember = 1 AND gender = 'Male') AS active_male,
           count(*) FILTER (isactivemember = 1 AND gender = 'Female') AS active_female
    FROM bank_customers GROUP BY geography
"""


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of table-wide counts, averages, min/max values and the salary ratio."""
    return reports.portfolio_summary(read_silver(spark, data_dir))


PORTFOLIO_SUMMARY_SQL = """
    SELECT count(*) AS customers, count(*) FILTER (balance = 0) AS zero_balance,
           avg(age) AS avg_age, avg(balance) AS avg_balance, avg(estimatedsalary) AS avg_estimatedsalary,
           avg(creditscore) AS avg_creditscore, avg(tenure) AS avg_tenure,
           min(age) AS min_age, max(age) AS max_age,
           min(creditscore) AS min_creditscore, max(creditscore) AS max_creditscore,
           min(tenure) AS min_tenure, max(tenure) AS max_tenure,
           min(numofproducts) AS min_numofproducts, max(numofproducts) AS max_numofproducts,
           min(balance) AS min_balance, max(balance) AS max_balance,
           max(estimatedsalary) / nullif(min(estimatedsalary), 0) AS salary_ratio
    FROM bank_customers
"""


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count KPIs and mean balance by country, gender and age group, with all subtotals."""
    return reports.segment_cube(read_silver(spark, data_dir))


SEGMENT_CUBE_SQL = with_silver_cte("""
    SELECT CAST(grouping(geography, gender, age_group) AS INT) AS rolled_up, geography, gender, age_group,
           count(*) AS customers,
           count(*) FILTER (hascrcard = 1) AS card_holders,
           count(*) FILTER (isactivemember = 1) AS active_members,
           count(*) FILTER (exited = 1) AS exited_customers,
           count(*) FILTER (balance > 2000) AS balance_over_2k,
           count(*) FILTER (balance = 0) AS zero_balance,
           count(*) FILTER (tenure > 5) AS long_tenure,
           avg(balance) AS mean_balance
    FROM silver GROUP BY CUBE (geography, gender, age_group) HAVING count(*) > 0
""")


def exit_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit rate for each value of seven attributes, with its lift over the overall rate."""
    return reports.exit_rate_by_attribute(read_silver(spark, data_dir))


_ATTRIBUTE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS attribute, CAST({name} AS VARCHAR) AS attribute_value, exited FROM silver"
    for name in reports.EXIT_ATTRIBUTES
)
EXIT_RATE_BY_ATTRIBUTE_SQL = with_silver_cte(f"""
    SELECT attribute, attribute_value, count(*) AS customers, count(*) FILTER (exited = 1) AS exits,
           avg(exited) AS exit_rate,
           avg(exited) / (SELECT nullif(avg(exited), 0) FROM silver WHERE exited IN (0, 1)) AS lift
    FROM ({_ATTRIBUTE_VALUES_SQL}) WHERE exited IN (0, 1) GROUP BY attribute, attribute_value
""")


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of all numeric and flag columns."""
    return correlations.attribute_correlations(read_silver(spark, data_dir))


ATTRIBUTE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM bank_customers WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for a, b in combinations(sorted(schema.NUMERIC_COLUMNS + schema.FLAG_COLUMNS), 2)
)


def salary_decile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer KPIs for each exact salary decile."""
    return distribution.salary_decile_comparison(read_silver(spark, data_dir))


SALARY_DECILE_COMPARISON_SQL = """
    SELECT decile, count(*) AS customers, min(estimatedsalary) AS min_salary, max(estimatedsalary) AS max_salary,
           avg(balance) AS mean_balance, avg(creditscore) AS mean_credit_score,
           count(*) FILTER (hascrcard = 1) AS card_holders, count(*) FILTER (exited = 1) AS exited_customers
    FROM (
        SELECT *, CAST(1 + 10 * (rank() OVER (ORDER BY estimatedsalary) - 1) // count(*) OVER () AS INT) AS decile
        FROM bank_customers WHERE estimatedsalary IS NOT NULL
    ) GROUP BY decile
"""


def balance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure deposit concentration by recursively filtering to above-average balances until none remain."""
    return tiers.balance_tiers(read_silver(spark, data_dir))


BALANCE_TIERS_SQL = f"""
    WITH RECURSIVE members AS (
        SELECT 0 AS tier, balance FROM bank_customers WHERE balance IS NOT NULL
        UNION ALL
        SELECT tier + 1, balance FROM members QUALIFY {above_mean_sql("balance")}
    )
    SELECT tier, count(*) AS customers, min(balance) AS min_balance, avg(balance) AS mean_balance,
           sum({cents_sql("balance")}) / 100 AS total_balance
    FROM members GROUP BY tier
"""


def above_peer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose balance and credit score both exceed the mean for their country and age group."""
    return peers.above_peer_average(read_silver(spark, data_dir))


ABOVE_PEER_AVERAGE_SQL = with_silver_cte(f"""
    SELECT rownumber, customerid, geography, age_group, balance, creditscore,
           avg(balance) OVER peers AS peer_balance, avg(creditscore) OVER peers AS peer_credit_score
    FROM silver WINDOW peers AS (PARTITION BY geography, age_group)
    QUALIFY {above_mean_sql("balance", "peers")} AND {above_mean_sql("creditscore", "peers")}
""")


def peer_group_score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the highest and lowest credit scores per country and age group."""
    return peers.peer_group_score_extremes(read_silver(spark, data_dir))


PEER_GROUP_SCORE_EXTREMES_SQL = with_silver_cte(" UNION ALL ".join(f"""
        SELECT geography, age_group, '{side}' AS side, rownumber, customerid, creditscore FROM silver
        QUALIFY creditscore = {side}(creditscore) OVER (PARTITION BY geography, age_group)
        """ for side in ("max", "min")))


def largest_balances_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten balances in each country, including ties."""
    return peers.largest_balances_per_country(read_silver(spark, data_dir))


LARGEST_BALANCES_PER_COUNTRY_SQL = """
    SELECT geography, rank() OVER (PARTITION BY geography ORDER BY balance DESC) AS balance_rank,
           rownumber, customerid, balance
    FROM (SELECT DISTINCT * FROM bank_customers WHERE balance IS NOT NULL)
    QUALIFY balance_rank <= 10
"""


def same_surname_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who share a surname, with the group size and their balance rank within the group."""
    return peers.same_surname_customers(read_silver(spark, data_dir))


SAME_SURNAME_CUSTOMERS_SQL = with_silver_cte(f"""
    SELECT rownumber, customerid, surname, balance, count(*) OVER name AS namesakes,
           sum({cents_sql("balance")}) OVER name / 100 AS surname_balance,
           CASE WHEN balance IS NOT NULL THEN rank() OVER (name ORDER BY balance DESC NULLS LAST) END AS balance_rank
    FROM (SELECT DISTINCT * FROM silver WHERE surname <> '') WINDOW name AS (PARTITION BY surname)
    QUALIFY namesakes > 1
""")


def retention_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's Kaplan-Meier retention curve by year of tenure."""
    return retention.retention_by_tenure(read_silver(spark, data_dir))


RETENTION_BY_TENURE_SQL = """
    SELECT *, exits / at_risk AS hazard,
           product(1 - exits / at_risk) OVER (PARTITION BY geography ORDER BY tenure) AS retention
    FROM (
        SELECT DISTINCT geography, tenure, count(*) OVER (PARTITION BY geography ORDER BY tenure DESC) AS at_risk,
               count(*) FILTER (exited = 1) OVER (PARTITION BY geography, tenure) AS exits
        FROM bank_customers WHERE exited IN (0, 1) AND tenure >= 0
    )
"""
