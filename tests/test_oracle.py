"""Every query that has reference SQL returns what that SQL returns, on the
sf0.01 tables and on the small tables with nulls, repeats and odd rows."""

from __future__ import annotations

import pytest

from retail_analytics.plans import reports, warehouse
from retail_analytics.streaming import lapses
from tests.oracle import compare, sql_names


def query(name):
    return next(getattr(m, name) for m in (reports, warehouse, lapses) if hasattr(m, name))


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, location, name):
    compare(query(name)(spark, location), location, name)


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd_location, name):
    compare(query(name)(spark, odd_location), odd_location, name)
