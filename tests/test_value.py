"""The value forecast against what customers brought afterwards, and its use of the past alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_analytics.plans import reports
from tests.test_warehouse import location_with_lines


def test_forecast_is_close_and_finds_the_best_customers(spark, location):
    found = reports.customer_value_forecast(spark, location)
    months = reports.customer_monthly_sales(spark, location)

    def brought(first, last):
        return months.where(F.col("ymd").between(dt.date.fromisoformat(first), dt.date.fromisoformat(last))).groupBy("customer_id").agg(
            F.sum("total_revenue").cast("double").alias("revenue"))

    rows = (found.join(brought("2020-08-01", "2021-01-01"), "customer_id", "left")
            .join(brought("2019-08-01", "2020-01-01").withColumnRenamed("revenue", "earlier"), "customer_id", "left").fillna(0).toPandas())
    assert rows.expected_revenue.min() >= 0
    assert abs(rows.expected_revenue.sum() / rows.revenue.sum() - 1) < 0.3
    tenth = len(rows) // 10
    best, last_year = (rows.sort_values([c, "customer_id"], ascending=[False, True]).head(tenth) for c in ("expected_revenue", "earlier"))
    assert best.revenue.sum() >= 1.15 * last_year.revenue.sum()
    assert abs(best.expected_revenue.sum() / best.revenue.sum() - 1) < 0.35


def test_later_lines_change_nothing(spark, small_location):
    lines = spark.read.parquet(f"{small_location}/order_lines.parquet")
    cut = location_with_lines(spark, small_location, lines.where("order_date < '2020-08-01'"))
    a, b = (sorted(map(tuple, reports.customer_value_forecast(spark, at).collect())) for at in (small_location, cut))
    assert a and [r[0] for r in a] == [r[0] for r in b]
    assert all(abs(x[1] - y[1]) < 1e-6 for x, y in zip(a, b))
    assert reports.customer_value_forecast(spark, location_with_lines(spark, small_location, lines.limit(0))).count() == 0
