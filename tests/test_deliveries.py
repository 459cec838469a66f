"""Test CSV line parsing, type casting and validation. The corrupted lines are synthetic."""

import itertools

import pytest

from ledgerlight.operators import deliveries
from ledgerlight.plans.layers import CsvMode, ingest_bronze
from ledgerlight.plans.quarantine import load_with_quarantine
from ledgerlight.sources import csv_files
from tests.comparing import column, collect_sorted_rows
from tests.made_up import (
    CSV_HEADER,
    format_csv_field,
    make_csv_line,
    create_lines_df,
    write_csv,
)

UNPARSEABLE_VALUES = dict.fromkeys(
    ["", '""', " 7", "7 ", "n/a", "NaN", "0x1F", "1d", "-", "٧", '"1,000"']
)


@pytest.mark.parametrize(
    ("name", "values"),
    [
        (
            "age",
            {
                "42": 42,
                "+042": 42,
                '"-1"': -1,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "42.0": None,
            },
        ),
        ("tenure", {"true": None, "1e1": None}),
        ("customerid", {"3000000000": 3_000_000_000, "9223372036854775808": None}),
        (
            "balance",
            {
                "0": 0.0,
                "1250.50": 1250.5,
                "5.12E5": 512e3,
                "-.5": -0.5,
                "1e999": None,
                "Infinity": None,
            },
        ),
        (
            "exited",
            {
                "1": 1,
                "9": 9,
                "TRUE": 1,
                "fAlse": 0,
                "Y": None,
                "t": None,
                " true": None,
            },
        ),
    ],
)
def test_fields_are_cast_strictly(spark, name, values):
    values = values | UNPARSEABLE_VALUES
    bronze = deliveries.to_bronze(
        create_lines_df(spark, [make_csv_line(**{name: text}) for text in values])
    )
    assert dict(zip(values, column(bronze, name))) == values


def test_quoted_text_round_trips(spark):
    names = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product('a," \\#\0', repeat=length)
    ]
    bronze = deliveries.to_bronze(
        create_lines_df(
            spark, [make_csv_line(surname=format_csv_field(name)) for name in names]
        )
    )
    assert bronze.select("surname", "exited").collect() == [(name, 0) for name in names]


def test_rejection_reason_is_first_failed_rule(spark):
    expected = {
        CSV_HEADER.upper(): ("skipped", None),
        "  ": ("skipped", None),
        make_csv_line(surname="", balance="", exited="", creditscore="-5"): (
            "accepted",
            None,
        ),
        make_csv_line(age="x") + ",": ("rejected", "field_count"),
        "1,2,3": ("rejected", "field_count"),
        make_csv_line() + "," * 30_000: ("rejected", "field_count"),
        make_csv_line(rownumber="", balance="NaN"): ("rejected", "unreadable_value"),
        make_csv_line(rownumber="", age=""): ("rejected", "missing_rownumber"),
        make_csv_line(age="", exited="2"): ("rejected", "missing_age"),
        make_csv_line(hascrcard="", exited="2", estimatedsalary="0"): (
            "rejected",
            "bad_flag",
        ),
        make_csv_line(estimatedsalary="0.00"): ("rejected", "zero_salary"),
    }
    validated = deliveries.judge_lines(create_lines_df(spark, list(expected)))
    assert {
        row.line_text: (row.verdict, row.reason) for row in validated.collect()
    } == expected


def test_infers_narrowest_compatible_type(spark):
    expected_types = {
        ("1", ""): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1.5", "NaN"): "double",
        ("true", "FALSE"): "boolean",
        ("true", "1"): "string",
        ("", ""): "string",
    }
    lines = create_lines_df(
        spark,
        [make_csv_line(age=text) for pair in expected_types for text in pair],
        per_file=2,
    )
    inferred = (
        deliveries.infer_column_types(lines)
        .where("column_name = 'age'")
        .orderBy("file_name")
    )
    assert column(inferred, "inferred_type") == ["string", *expected_types.values()]


def test_strict_load_overwrites_bronze_and_quarantine(spark, warehouse, tmp_path):
    first_path = write_csv(tmp_path / "first.csv", [make_csv_line(), "broken"])
    result = load_with_quarantine(csv_files.read_lines(spark, first_path), warehouse)
    assert column(result.bronze.read(), "surname") == ["Ash"]
    assert collect_sorted_rows(result.quarantine.read()) == [
        ("first.csv", "broken", "field_count")
    ]

    second_path = write_csv(tmp_path / "second.csv", [make_csv_line(surname="Birch")])
    load_with_quarantine(csv_files.read_lines(spark, second_path), warehouse)
    assert column(result.bronze.read(), "surname") == ["Birch"]
    assert collect_sorted_rows(result.quarantine.read()) == []


def test_reads_files_with_bom_and_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "windows.csv"
    path.write_bytes(
        f"{CSV_HEADER}\r\n{make_csv_line(exited='1')}\r\n".encode("utf-8-sig")
    )
    assert column(
        deliveries.to_bronze(csv_files.read_lines(spark, str(path))), "exited"
    ) == [1]


def test_strict_load_after_lenient_load_is_readable_from_new_catalog(
    warehouse, reopen, tmp_path
):
    ingest_bronze(
        write_csv(tmp_path / "old.csv", [make_csv_line(surname="Old")]), warehouse
    )
    ingest_bronze(
        write_csv(tmp_path / "new.csv", [make_csv_line(surname="New"), "broken"]),
        warehouse,
        CsvMode.STRICT,
    )
    assert column(reopen().bronze.attach().read(), "surname") == ["New"]
    assert collect_sorted_rows(reopen().table("quarantined_lines").attach().read()) == [
        ("new.csv", "broken", "field_count")
    ]


def test_casts_known_columns_strictly_and_infers_only_extra_columns(spark):
    header = "Branch,Age,HasCrCard,Surname,Balance,Fee Rate,Vip"
    lines = [
        header,
        "12,42.7,true,O'Hill,NaN,1,TRUE",
        "",
        header.lower(),
        "13,40,Y,A?h,7,0.5,",
    ]
    bronze = deliveries.to_bronze_by_header(create_lines_df(spark, lines))
    assert [dtype for _, dtype in bronze.dtypes] == [
        "int",
        "int",
        "int",
        "string",
        "double",
        "double",
        "boolean",
    ]
    assert collect_sorted_rows(bronze) == [
        (12, None, 1, "O'Hill", None, 1.0, True),
        (13, 40, None, "A?h", 7.0, 0.5, None),
    ]


def test_rejects_files_with_mismatched_headers(spark):
    with pytest.raises(ValueError, match="different headers"):
        deliveries.to_bronze_by_header(
            create_lines_df(spark, [CSV_HEADER, "Age,Surname"])
        )
