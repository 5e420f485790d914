"""Each job agrees with its independent SQL statement, run in DuckDB over the same files."""

import pytest

from marketlens import queries
from marketlens.plans import oracle
from tests.compare import assert_same_rows, duck

SQL = oracle.all_sql()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf001, con, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same_rows(df, con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    assert_same_rows(df, duck(odd), SQL[name])
