"""Tests that every exact query matches its reference SQL statement."""

import pytest

from civiclake.plans.catalog import QUERIES
from civiclake.plans.sql import has_statement, load_statement
from tests.support import assert_results_equal, run_sql

EXACT_QUERIES = [name for name in QUERIES if has_statement(name)]
APPROXIMATE_QUERIES = [
    name for name in QUERIES if name not in (*EXACT_QUERIES, "live_portal_backfill")
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, extract, name):
    assert_results_equal(
        QUERIES[name](spark, extract), run_sql(extract, load_statement(name))
    )


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
