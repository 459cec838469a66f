"""Test that gold tables share silver scans, reducing the scan count without changing results."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from ledgerlight.operators.kpis import SUMMARIES, kpi
from ledgerlight.plans import gold, layers
from ledgerlight.sources.tables import Table, Warehouse
from tests.made_up import DEFAULT_CUSTOMER, customers, make_customers, create_extract_df


def store_silver(warehouse: Warehouse, rows: list[dict]) -> None:
    warehouse.bronze.overwrite(create_extract_df(warehouse.spark, rows))
    layers.build_silver(warehouse)


def publish_and_count_silver_scans(
    warehouse: Warehouse, kpi_numbers: list[int]
) -> float:
    """Publish the KPIs and return the average number of reads per silver row."""
    rows_read = warehouse.spark.sparkContext.accumulator(0)
    original_read = Table.read
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_with_counter(table: Table) -> DataFrame:
        return (
            original_read(table).where(count_row_udf())
            if table == warehouse.silver
            else original_read(table)
        )

    with patch.object(Table, "read", read_with_counter):
        gold.publish_gold(warehouse, kpi_numbers)
    return rows_read.value / warehouse.silver.read().count()


def assert_gold_matches_standalone_kpis(
    warehouse: Warehouse, kpi_numbers: list[int]
) -> None:
    for number in kpi_numbers:
        actual = warehouse.gold(number).read()
        expected = kpi(warehouse.silver.read(), number)
        assert actual.dtypes == expected.dtypes
        # Compare reprs so that NaN equals NaN and -0.0 differs from 0.0.
        assert sorted(map(repr, actual.collect())) == sorted(
            map(repr, expected.collect())
        ), number


def test_summaries_and_list_preparation_share_four_scans(warehouse):
    store_silver(
        warehouse, make_customers(balance=[0.0, 5000.0], gender=["Male", "Female"])
    )
    # The fifth scan writes the customer list.
    assert publish_and_count_silver_scans(warehouse, [*SUMMARIES, 10]) == 5


def test_filtered_out_balances_do_not_inflate_group_count(spark):
    silver = create_extract_df(spark, make_customers(balance=map(float, range(100))))
    with patch.object(gold, "pin", wraps=gold.pin) as pin_spy:
        gold._compute_counts(silver, {"balance": {15: SUMMARIES[15]()}}, {})
    assert pin_spy.call_args.args[0].count() == 2


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="empty"),
        pytest.param(
            customers(dict.fromkeys(["customerid", *DEFAULT_CUSTOMER])) * 2, id="nulls"
        ),
        pytest.param(
            make_customers(
                customerid=[1, 1, None, 2, 3],
                gender=[None, "Male", "Male", "", None],
                geography=["Spain", None, "Spain", "", None],
                balance=[-0.0, 0.0, float("nan"), None, 2500.0],
                estimatedsalary=[0.01, 1e300, None, 3.0, 7.0],
            )
            * 2,
            id="odd",
        ),
    ],
)
def test_shared_scan_summaries_match_standalone_kpis(warehouse, rows):
    kpi_numbers = [3, 5, 6, 7, 12, 13, 15, 26, 27, 29, 31]
    store_silver(warehouse, rows)
    gold.publish_gold(warehouse, kpi_numbers)
    assert_gold_matches_standalone_kpis(warehouse, kpi_numbers)


@pytest.mark.parametrize(
    "largest", [3000.0, 90000.0], ids=["mean below 2000", "mean above 2000"]
)
def test_subset_list_reads_refreshed_superset_table_instead_of_silver(
    warehouse, largest
):
    kpi_numbers = [8, 10, 14, 19]
    store_silver(warehouse, customers({"balance": 10.0**6, "exited": 1}))
    gold.publish_gold(warehouse, [8, 19])

    rows = make_customers(
        customerid=[1, 1, None, 2, 3],
        balance=[0.0, 1900.0, 2100.0, largest, None],
        exited=[1, 1, 1, 0, None],
        hascrcard=[0, None, 1, 1, 1],
        isactivemember=[None, 1, 0, 1, 1],
    )
    store_silver(warehouse, rows * 2)
    assert publish_and_count_silver_scans(warehouse, kpi_numbers) == 4
    assert_gold_matches_standalone_kpis(warehouse, kpi_numbers)


def test_list_that_duplicates_rows_is_not_used_as_source(warehouse):
    store_silver(
        warehouse, make_customers(creditscore=[600, 600, None], exited=[1, 0, 0])
    )
    reports = gold.publish_gold(warehouse, [19, 14, 1])
    assert [report.table for report in reports] == [
        warehouse.gold(number).sql_name for number in (19, 14, 1)
    ]
    assert [warehouse.gold(number).read().count() for number in (19, 14, 1)] == [
        1,
        1,
        4,
    ]
