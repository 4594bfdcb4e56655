"""Each job with a DuckDB statement of its result must match it exactly at sf0.01."""

import duckdb
import pytest

from sirenflow import queries
from sirenflow.plans import oracle
from tests.helpers import normalize

TABLES = ["raw_incidents", "stg_incidents", "api_pages", "extract_runs"]
ORDERED = {"district_performance", "response_time_report", "repeat_address_top"}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(oracle.queries()))
def test_matches_oracle(spark, sf001, duck, name):
    expected = duck.sql(oracle.queries()[name]).fetchall()
    df = getattr(queries, name)(spark, sf001)
    got = df.collect()
    assert len(got) == len(expected)
    if name in ORDERED:
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    else:
        assert normalize(got) == normalize(expected)
