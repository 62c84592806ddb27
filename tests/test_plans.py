"""Physical plans: no Python evaluation, no cross joins, pruned scans and
pushed filters on the hot paths."""

from __future__ import annotations

import pytest

from retail_analytics.plans import reports

HOT = ["sales_overview", "monthly_profit", "churn_analysis", "subcategory_pairs_lines", "subcategory_pairs_orders",
       "top_products_by_country", "store_efficiency_date_currency", "customer_spend_ranking",
       "cohort_analysis", "orders_by_year", "segment_transitions"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HOT)
def test_no_python_and_no_cross_join(spark, small_location, name):
    text = plan(getattr(reports, name)(spark, small_location))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} uses {node}"


def test_scan_reads_only_needed_columns(spark, small_location):
    text = plan(reports.monthly_profit(spark, small_location))
    assert "delivery_date" not in text and "currency_code" not in text


def test_dedup_keeps_one_row_per_key_before_the_shuffle(spark, small_location):
    text = plan(reports.monthly_profit(spark, small_location))
    shuffle = text.index("hashpartitioning(order_id")
    assert "WindowGroupLimit" in text[shuffle:]


def test_sample_filter_runs_before_the_line_shuffle(spark, small_location):
    text = plan(reports.sampled_sales_lines(spark, small_location))
    shuffle = text.index("hashpartitioning(order_id")
    assert text.index("xxhash64", shuffle) > shuffle
