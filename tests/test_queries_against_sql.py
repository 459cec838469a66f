"""Compare each query with its reference SQL, where defined, on sample, edge-case and empty datasets."""

import pytest

from ledgerlight.queries import (
    changes,
    deliveries,
    kpis,
    layers,
    quality,
    reports,
    streams,
)
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, vars(module)[f"{name.upper()}_SQL"], id=name)
    for module in (kpis, reports, quality, deliveries, changes, layers, streams)
    for name, query in vars(module).items()
    if f"{name.upper()}_SQL" in vars(module)
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query, sql, data_dir):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
