"""Every job with reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from ledgerwise import jobs
from ledgerwise.oracles import oracle_queries

from .compare import assert_same_rows, duckdb_over

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    actual = getattr(jobs, name)(spark, sf001).collect()
    expected = duck.execute(ORACLES[name]).fetchall()
    assert_same_rows(actual, expected, name)


@pytest.fixture(scope="module")
def odd_dir():
    from .conftest import data_dir

    return data_dir("odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    actual = getattr(jobs, name)(spark, odd_dir).collect()
    expected = duck_odd.execute(ORACLES[name]).fetchall()
    assert_same_rows(actual, expected, name)
