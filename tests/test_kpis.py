"""Test boundary cases of the cleaning and KPI rules against hand-computed results."""

import pytest
from pyspark.sql.functions import lit

from ledgerlight.operators import customer_lists
from ledgerlight.operators.kpis import KPI_NUMBERS, SUMMARIES, kpi, build_kpi_lists
from ledgerlight.operators.silver import to_silver
from ledgerlight.operators.yardsticks import GlobalAggregates
from tests.comparing import assert_dataframes_equal, column, collect_sorted_rows
from tests.made_up import make_edge_case_customers, make_customers, create_extract_df


def create_silver_df(spark, **columns):
    return to_silver(create_extract_df(spark, make_customers(**columns)))


def test_age_group_boundaries(spark):
    expected = {
        -1: "10s",
        19: "10s",
        20: "20s",
        29: "20s",
        30: "30s",
        99: "90s",
        100: "100+",
        130: "100+",
        None: "",
    }
    assert (
        dict(create_silver_df(spark, age=expected).select("age", "age_group").collect())
        == expected
    )


def test_cleaning_removes_only_question_marks(spark):
    names = {
        "Har?grave": "Hargrave",
        "O'Hill, Jr ": "O'Hill, Jr ",
        "??": "",
        "A？": "A？",
        None: None,
    }
    assert column(create_silver_df(spark, surname=names), "surname") == list(
        names.values()
    )


def test_cleaning_is_idempotent_and_preserves_extra_columns(spark):
    silver = to_silver(
        create_extract_df(spark, make_edge_case_customers(50)).withColumn(
            "branch", lit("north")
        )
    )
    assert silver.columns[-2:] == ["branch", "age_group"]
    assert_dataframes_equal(to_silver(silver), silver)


@pytest.mark.parametrize(
    ("number", "columns", "listed"),
    [
        pytest.param(
            1,
            {"creditscore": [850, 850, 500, 0, None]},
            [1, 2, 4],
            id="ties at an extreme",
        ),
        pytest.param(
            1, {"creditscore": [700, None]}, [1, 1], id="highest score is also lowest"
        ),
        pytest.param(1, {"creditscore": [None]}, [], id="no score at all"),
        pytest.param(
            2, {"age": [19, 20, 60, 61, None]}, [2, 3], id="age range includes its ends"
        ),
        pytest.param(
            8,
            {"balance": [2000.0, 2000.01, None]},
            [2],
            id="balance threshold is strict",
        ),
        pytest.param(
            9,
            {"tenure": [7, 8, 40, 8], "balance": [1.0, 1.0, 1.0, 0.0]},
            [2, 3],
            id="tenure has no cap",
        ),
        pytest.param(
            10,
            {"balance": [0.1] * 10},
            [],
            id="equal balances are not above their mean",
        ),
        pytest.param(
            10,
            {"balance": [0.7, 0.1, 0.4]},
            [1],
            id="the mean itself is not above the mean",
        ),
        pytest.param(
            10,
            {"balance": [-0.02, -0.01, -0.01]},
            [2, 3],
            id="negative mean between two cents",
        ),
        pytest.param(
            11, {"creditscore": [1, 2, 2, None]}, [2, 3], id="mean score is not rounded"
        ),
        pytest.param(
            14,
            {
                "exited": [1, 1, 1, 2],
                "hascrcard": [1, None, 2, 1],
                "isactivemember": [1, 1, 0, 1],
            },
            [1, 2],
            id="one clear yes is enough",
        ),
        pytest.param(
            16,
            {"balance": [0.0, 0.0, -1.0], "exited": [0, None, 0]},
            [1],
            id="staying needs a clear no",
        ),
        pytest.param(
            17,
            {
                "hascrcard": [0, 0, 0],
                "creditscore": [9, 9, 0],
                "balance": [9.0, 9.0, 0.0],
                "tenure": [1, 0, -2],
            },
            [1],
            id="mean tenure is cut toward zero",
        ),
        pytest.param(
            25, {"numofproducts": [2, 3, None]}, [2], id="three products or more"
        ),
        pytest.param(28, {"age": [39, 40, -1]}, [1, 3], id="forty is not young"),
        pytest.param(
            30,
            {"balance": [0.0, 0.0]},
            [1, 1, 2, 2],
            id="highest balance is also lowest",
        ),
        pytest.param(
            33,
            {"tenure": [9, 1], "creditscore": [300, 850]},
            [],
            id="nobody holds both maxima",
        ),
        pytest.param(
            34,
            {"age": [18, 80, 90], "hascrcard": [1, 1, 0]},
            [1],
            id="the next oldest does not step in",
        ),
    ],
)
def test_list_kpis_return_expected_customers(spark, number, columns, listed):
    assert (
        sorted(column(kpi(create_silver_df(spark, **columns), number), "rownumber"))
        == listed
    )


@pytest.mark.parametrize(
    ("number", "columns", "rows"),
    [
        pytest.param(
            3,
            {"gender": [None, "", "Male", "Male"]},
            [(None, 1), ("", 1), ("Male", 2)],
            id="null group",
        ),
        pytest.param(
            15, {"balance": [1.0, None]}, [], id="no empty account gives no row"
        ),
        pytest.param(15, {"balance": [0.0, -0.0]}, [(0.0, 2)], id="minus zero is zero"),
        pytest.param(
            22, {"balance": [1.0, 1.01]}, [("40s", 1.01)], id="half a cent goes up"
        ),
        pytest.param(
            22,
            {"balance": [-1.0, -1.01]},
            [("40s", -1.01)],
            id="half a cent goes away from zero",
        ),
        pytest.param(
            23,
            {"tenure": [2] + [1] * 199},
            [("40s", 1.01)],
            id="half a hundredth of a year goes up",
        ),
        pytest.param(
            26,
            {"gender": ["Male", "male", "Other", None]},
            [("Male", 1)],
            id="exact spelling",
        ),
        pytest.param(
            31,
            {"estimatedsalary": [0.0, 9.0]},
            [(None,)],
            id="zero salary gives no ratio",
        ),
        pytest.param(
            31, {"estimatedsalary": [2.0, 9.0, None]}, [(4.5,)], id="salary ratio"
        ),
    ],
)
def test_summary_kpis_return_expected_values(spark, number, columns, rows):
    assert collect_sorted_rows(kpi(create_silver_df(spark, **columns), number)) == rows


@pytest.mark.parametrize(
    ("number", "key"),
    [*((number, "age_group") for number in range(18, 25)), (28, "rownumber")],
)
def test_ordered_kpis_are_sorted_by_key(spark, number, key):
    keys = column(
        kpi(to_silver(create_extract_df(spark, make_edge_case_customers())), number),
        key,
    )
    assert len(keys) > 1 and keys == sorted(keys)


def test_thresholds_are_configurable(spark):
    silver = create_silver_df(spark, balance=[10.0, 20.0])
    assert column(customer_lists.balance_over(15).rows(silver), "rownumber") == [2]


def test_every_kpi_number_maps_to_list_or_summary(spark):
    silver = create_silver_df(spark, age=[1])
    assert sorted([*SUMMARIES, *build_kpi_lists(GlobalAggregates(silver))]) == list(
        KPI_NUMBERS
    )
    with pytest.raises(ValueError, match="no KPI 35"):
        kpi(silver, 35)
