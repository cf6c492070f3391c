"""Every query with reference SQL returns exactly the SQL's rows, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from shopflow import queries
from shopflow.oracles import ORACLE_SQL
from tests import compare

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return compare.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return compare.duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, duck_sf001, name):
    got = compare.spark_rows(getattr(queries, name)(spark, sf001))
    want = compare.sql_rows(duck_sf001, ORACLE_SQL[name])
    assert sum(want.values()) > 0, "reference returned no rows"
    assert got == want, compare.diff(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd, duck_odd, name):
    got = compare.spark_rows(getattr(queries, name)(spark, odd))
    want = compare.sql_rows(duck_odd, ORACLE_SQL[name])
    assert got == want, compare.diff(got, want)
