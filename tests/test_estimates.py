"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from retail_analytics.plans import reports


def test_approx_active_customers_within_five_percent(spark, location):
    exact = {r.ymd: r.num_unique_customers for r in reports.monthly_active_customers(spark, location).collect()}
    approx = {r.ymd: r.approx_unique_customers for r in reports.approx_monthly_active_customers(spark, location).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert approx[month] >= 1 and abs(approx[month] - n) <= 0.05 * n


def test_approx_overview_orders_within_five_percent(spark, location):
    exact = reports.sales_overview(spark, location)
    approx = reports.approx_sales_overview_orders(spark, location)
    keys = ["ymd", "product_name", "country", "state", "category", "subcategory"]
    joined = exact.join(approx, keys, "full")
    assert joined.where(F.col("total_orders").isNull() | F.col("approx_orders").isNull()).count() == 0
    bad = joined.where((F.abs(F.col("approx_orders") - F.col("total_orders")) > F.col("total_orders") * 0.05)
                       | (F.col("approx_orders") < 1))
    assert bad.count() == 0


def test_approx_percentiles_rank_error(spark, location):
    ranking = reports.customer_spend_ranking(spark, location).collect()
    n = len(ranking)
    by_value = {}
    for r in ranking:
        by_value.setdefault(r.total_revenue, []).append(r.order_num)
    got = reports.approx_spend_percentiles(spark, location).first()
    for value, p in ((got.q1, 0.01), (got.q3, 0.99)):
        target = math.ceil(n * p)
        assert any(abs(pos - target) <= 0.01 * n for pos in by_value[value])


def test_sample_is_reproducible_subset(spark, location):
    first = reports.sampled_sales_lines(spark, location)
    again = reports.sampled_sales_lines(spark, location)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    full = reports.sales_lines(spark, location).select(*first.columns)
    assert first.exceptAll(full).count() == 0
    n, total = first.count(), full.count()
    assert first.select("order_id", "line_item").distinct().count() == n
    sd = math.sqrt(total * 0.01 * 0.99)
    assert abs(n - 0.01 * total) <= 4 * sd
    other = reports.sampled_sales_lines(spark, location, seed=7)
    assert other.exceptAll(first).count() > 0


def test_heavy_products(spark, location):
    lines = reports.current_lines(spark, location)
    units = {r.product_id: r.u for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.approx_units for r in reports.approx_top_products_by_units(spark, location).collect()}
    assert {p for p, u in units.items() if u * 100 >= total} <= set(got)
    assert all(units[p] * 1000 >= total * 9 for p in got)
    assert all(abs(got[p] - units[p]) <= 0.001 * total for p in got)


def test_segment_forecast_keeps_customers(spark, location):
    seg = reports.segment_forecast(spark, location).collect()
    totals = {}
    for r in seg:
        totals[r.step] = totals.get(r.step, 0.0) + r.projected_customers
    assert sorted(totals) == list(range(7))
    assert all(abs(v - totals[0]) < 1e-6 * max(1.0, totals[0]) for v in totals.values())


def test_profit_forecast_starts_at_the_partial_month(spark, location):
    profit = reports.monthly_profit_forecast(spark, location).toPandas()
    assert (profit.lower_bound < profit.forecast_profit).all() and (profit.upper_bound > profit.forecast_profit).all()
    assert sorted({str(d) for d in profit.ymd}) == [f"2021-0{m}-01" for m in range(2, 8)]
    assert (profit.groupby("category").size() == 6).all()


def test_profit_forecast_beats_last_year(spark, location):
    held_out = reports.monthly_profit_forecast_backtest(spark, location).toPandas()
    simple = (held_out.last_year_profit - held_out.actual_profit).astype(float)
    assert len(held_out) == 6 * held_out.category.nunique()
    assert held_out.forecast_error.abs().sum() < simple.abs().sum()


def test_churn_scores_hold_on_the_next_month(spark, location):
    scores = reports.customer_churn_scores(spark, location)
    months = (reports.priced(spark, location).groupBy("customer_id", F.col("ymd").cast("string").alias("m"))
              .agg(F.sum("quantity").alias("q")).where("q > 0")
              .groupBy("customer_id").agg(F.collect_set("m").alias("m")))
    rows = scores.join(months, "customer_id", "left").toPandas()
    bought = rows.m.map(lambda m: set(m) if m is not None else set())
    recent = bought.map(lambda m: bool(m & {"2020-10-01", "2020-11-01", "2020-12-01"}))
    assert len(rows) == scores.select("customer_id").distinct().count()
    assert (rows.churn_probability[recent] == 0).all()
    asked, came = rows[~recent], bought[~recent].map(lambda m: "2021-01-01" in m)
    assert abs(asked.churn_probability.mean() - (1 - came.mean())) < 0.1
    ranks, n = asked.churn_probability.rank(), int((~came).sum())
    assert (ranks[~came].sum() - n * (n + 1) / 2) / (n * came.sum()) > 0.53


def test_churn_model_ranks_a_held_out_month(spark, location):
    scores = reports.churn_propensity_model(spark, location)
    assert scores.where("churn_probability between 0 and 1 and held_out_auc > 0.53").count() == scores.count() > 0
