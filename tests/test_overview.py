"""The sales overview counts orders once per row of the mart and deals lines out once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from retail_analytics.operators import sales
from retail_analytics.plans import reports
from tests import fixtures
from tests.test_plans import plan


def test_lines_are_dealt_out_once_without_names(spark, small_location):
    shuffles = [line for line in plan(reports.sales_overview(spark, small_location)).splitlines() if "hashpartitioning(ymd" in line]
    assert len(shuffles) == 1 and "product_name" not in shuffles[0]


def test_lines_travel_without_amounts(spark, small_location):
    lines = plan(reports.sales_overview(spark, small_location)).splitlines()
    dealt = [below for line, below in zip(lines, lines[1:]) if "hashpartitioning(ymd" in line]
    assert len(dealt) == 1 and "quantity" in dealt[0] and "_usd" not in dealt[0]


def test_products_with_one_name_share_a_row(spark):
    tables = fixtures.tables(spark)
    computers = F.col("category") == "Computers"
    products = tables["products"].withColumn("product_name", F.when(computers, "Desk").otherwise(F.col("product_name")))
    # An id with two names gives a row for each of them.
    products = products.union(products.where("product_id = 2").withColumn("product_name", F.lit("Film B")))
    rows = sales.sales_overview(tables["order_lines"], products, tables["stores"]).where("ymd = '2021-01-01' AND country = 'US'")
    assert {(r.product_name, r.total_profit, r.total_revenue, r.total_orders) for r in rows.collect()} == {
        ("Desk", Decimal("80.00"), Decimal("300.00"), 1), ("Film A", Decimal("9.50"), Decimal("15.00"), 1),
        ("Film B", Decimal("9.50"), Decimal("15.00"), 1)}
