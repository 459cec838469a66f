"""Synthetic customers, updates and CSV lines for tests, including corrupted data."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlight import schema
from ledgerlight.sources import datasets

DEFAULT_CUSTOMER = {
    "surname": "Ash",
    "creditscore": 600,
    "geography": "France",
    "gender": "Female",
    "age": 45,
    "tenure": 3,
    "balance": 100.0,
    "numofproducts": 1,
    "hascrcard": 1,
    "isactivemember": 1,
    "estimatedsalary": 50000.0,
    "exited": 0,
}
EDGE_CASE_VALUES = {
    "surname": ["Ash"] * 8
    + [
        "A?h",
        "As?",
        "Ash?",
        "Ath",
        "ash",
        "A%h",
        "?",
        "???",
        "",
        " ",
        None,
        "O'Hill",
        'Du "Roy", Jr',
    ]
    + [
        "René",
        "René",
        "Ren?",
        "A\U0001f600h",
        "?\U0001f600h",
        "A？h",
        "Ash & " * 600 + "?",
    ]
    + ["Ash & " * 600 + "B"],
    "creditscore": [0, 300, 599, 600, 601, 850, 850, None],
    "geography": ["France", "France", "Spain", "france", "Spain ", "", None],
    "gender": ["Male", "Female", "male", "Male ", "Other", "", None],
    "age": [-1, 0, 19, 20, 29, 30, 39, 40, 60, 61, 99, 100, 124, None],
    "tenure": [-1, 0, 5, 6, 7, 8, 15, None],
    "balance": [
        0.0,
        0.0,
        0.0,
        -0.01,
        -2500.75,
        0.1,
        0.2,
        2000.0,
        2000.01,
        98765432.1,
        None,
    ],
    "numofproducts": [0, 1, 2, 3, 6, None],
    "hascrcard": [0, 0, 1, 1, 1, 2, -1, None],
    "isactivemember": [0, 0, 1, 1, 1, 9, None],
    "estimatedsalary": [0.0, 0.01, 1.01, 50000.0, 50000.0, 50000.01, 199999.99, None],
    "exited": [0, 0, 0, 1, 1, 2, None],
}
CSV_HEADER = (
    "RowNumber,CustomerId,Surname,CreditScore,Geography,Gender,Age,Tenure,Balance,NumOfProducts,"
    "HasCrCard,IsActiveMember,EstimatedSalary,Exited"
)
CORRUPTED_FIELDS = [
    "n/a",
    "NaN",
    "TRUE",
    "false",
    '"1,250.50"',
    "42.0",
    " 7",
    "1e3",
    "3000000000",
    '""',
    "+5",
    "1e999",
]


def customers(*overrides: dict) -> list[dict]:
    """Build one customer per dict of overrides to the defaults, numbered from 1."""
    return [
        {"rownumber": n, "customerid": n, **DEFAULT_CUSTOMER, **override}
        for n, override in enumerate(overrides, 1)
    ]


def make_customers(**columns: Iterable) -> list[dict]:
    """Build customers from per-column values, using defaults for the remaining columns."""
    return customers(
        *(dict(zip(columns, values)) for values in zip(*columns.values(), strict=True))
    )


def update(
    update_id: int,
    customerid: int,
    changed_iso: str,
    received_iso: str | None = None,
    **overrides,
) -> dict:
    changed_at, received_at = (
        datetime.fromisoformat(ts).replace(tzinfo=UTC)
        for ts in (changed_iso, received_iso or changed_iso)
    )
    metadata = {
        "update_id": update_id,
        "customerid": customerid,
        "changed_at": changed_at,
        "received_at": received_at,
    }
    return {**metadata, "is_deleted": False, **DEFAULT_CUSTOMER, **overrides}


def make_csv_line(**texts: str) -> str:
    """Build a CSV line for the default customer, replacing the given fields with raw text."""
    return ",".join(str(value) for value in {**customers({})[0], **texts}.values())


def format_csv_field(value: object) -> str:
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "" if value is None else str(value)


def make_edge_case_customers(count: int = 600) -> list[dict]:
    """Generate customers with edge-case values, duplicates and key skew (one ID on a third of the rows)."""
    rng = random.Random(1)
    rows = [
        {
            "rownumber": 3 * n,
            "customerid": rng.choice([7, 7, n, n, n // 2, None]),
            **_sample_edge_case_attributes(rng),
        }
        for n in range(count)
    ]
    rows += rng.choices(rows, k=count // 10) + rows[:1] * (count // 10)
    rng.shuffle(rows)
    return rows


def make_edge_case_updates(count: int = 500) -> list[dict]:
    """Generate late, duplicate and same-timestamp updates across two month ends, a third of them for one customer."""
    rng = random.Random(2)
    states = [_sample_edge_case_attributes(rng) for _ in range(30)] + [
        DEFAULT_CUSTOMER
    ] * 10
    rows = []
    for update_id in rng.sample(range(10 * count), count):
        changed_at = datetime(2024, 1, 25, tzinfo=UTC) + timedelta(
            hours=6 * rng.randrange(160)
        )
        rows.append(
            {
                "update_id": update_id,
                "customerid": rng.choice(
                    [7, rng.randrange(60), 900 + rng.randrange(30)]
                ),
                "changed_at": changed_at,
                "received_at": changed_at
                + timedelta(hours=rng.choice([-1, 0, 1, 1, 7, 500])),
                "is_deleted": rng.random() < 0.15,
                **rng.choice(states),
            }
        )
    return rows + rng.choices(rows, k=count // 5)


def make_edge_case_lines(count: int = 300) -> list[str]:
    rng = random.Random(3)
    lines = [
        CSV_HEADER,
        "",
        "   ",
        "\t",
        CSV_HEADER.lower(),
        "end of file",
        ",,,,,,,,,,,,,",
        "#1,2",
        make_csv_line() + ",",
    ]
    for row in make_edge_case_customers(count):
        fields = [format_csv_field(value) for value in row.values()]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(CORRUPTED_FIELDS)
        lines.append(
            ",".join((fields + ["more"])[: rng.choice([14] * 8 + [5, 13, 15])])
        )
    return lines


def make_line_records(texts: Sequence[str], per_file: int = 5) -> list[dict]:
    return [
        {
            "line_id": n,
            "file_name": f"part{n // per_file}.csv",
            "line_no": n % per_file + 1,
            "line_text": text,
        }
        for n, text in enumerate(texts)
    ]


def create_extract_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema.EXTRACT))


def create_updates_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema.UPDATES))


def create_lines_df(
    spark: SparkSession, texts: Sequence[str], per_file: int = 5
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(make_line_records(texts, per_file), schema.CSV_LINES)
    )


def write_parquet(path: Path, rows: Sequence[dict], spark_schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, spark_schema), path)
    return str(path)


def write_csv(path: Path, lines: Sequence[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([CSV_HEADER, *lines]) + "\n", encoding="utf-8")
    return str(path)


def write_tables(
    data_dir: Path,
    extract: Sequence[dict] = (),
    updates: Sequence[dict] = (),
    lines: Sequence[str] = (),
) -> str:
    """Write the input tables and return their directory. The next extract omits some rows and includes some updates."""
    next_extract = [row for row in extract if row["rownumber"] % 7]
    next_extract += [
        {**row, "rownumber": 10**6 + index} for index, row in enumerate(updates[::4])
    ]
    tables = (
        (datasets.CUSTOMERS, extract),
        (datasets.UPDATES, updates),
        (datasets.CSV_LINES, make_line_records(lines)),
    )
    for dataset, rows in (*tables, (datasets.NEXT_CUSTOMERS, next_extract)):
        write_parquet(Path(dataset.path(str(data_dir))), rows, dataset.columns)
    return str(data_dir)


def _sample_edge_case_attributes(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}


def _to_arrow_table(rows: Sequence[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
