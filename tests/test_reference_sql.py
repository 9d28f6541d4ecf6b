"""Every query with an independent SQL statement returns exactly what DuckDB returns."""

from __future__ import annotations

import os

import pytest

from settlewise import jobs
from settlewise.reference_sql import reference_statements
from tests.compare import compare, duck, types_equal
from tests.conftest import scale

STATEMENTS = reference_statements()
# The incremental refresh replays every load date; it is checked on built rows in test_pipelines.
SLOW = {"incremental_metric_refresh"}


@pytest.fixture(scope="module")
def sf001():
    return scale("sf0.01")


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - SLOW))
def test_query_matches_sql(spark, sf001, con, name):
    result = getattr(jobs, name)(spark, sf001)
    ok, message = compare(result, con, STATEMENTS[name])
    assert ok, message
    ok, message = types_equal(result, con, STATEMENTS[name])
    assert ok, message


def test_every_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
