"""Rules of the analyses on a hand-built data set, against values worked out
by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_analytics.operators import calendar as CAL
from retail_analytics.operators import currency as CUR
from retail_analytics.operators import customers as C
from retail_analytics.operators import lines as L
from retail_analytics.operators import products as P
from retail_analytics.operators import retention as RT
from retail_analytics.operators import sales as S
from tests.fixtures import tables

AS_OF = dt.date(2021, 2, 1)


@pytest.fixture(scope="module")
def t(spark):
    data = tables(spark)
    data["lines"] = L.latest_lines(data["order_lines"])
    data["sales"] = L.priced_lines(data["lines"], data["products"])
    return data


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_profit(t):
    got = {(r.year, r.month): r.total_profit for r in S.monthly_profit(t["sales"]).collect()}
    assert got == {(2020, 9): Decimal("200.00"), (2020, 10): Decimal("19.00"), (2020, 11): Decimal("20.00"),
                   (2021, 1): Decimal("109.50"), (2021, 2): Decimal("69.50"), (2021, 3): Decimal("9.50")}


def test_product_margins(t):
    got = {r.product_name: (r.margin, r.total_profit, r.total_revenue, r.total_orders)
           for r in S.product_margins(t["sales"]).collect()}
    assert got["Desk A"] == (0.4, Decimal("280.00"), Decimal("700.00"), 3)
    assert got["Desk B"] == (0.2, Decimal("40.00"), Decimal("200.00"), 1)
    assert got["Film A"] == (0.633333, Decimal("47.50"), Decimal("75.00"), 4)
    assert got["Phone A"] == (0.4, Decimal("60.00"), Decimal("150.00"), 3)


def test_cumulative_growth_and_threshold(t):
    got = rows(S.cumulative_profit_growth(t["sales"]), "month", "cumulative_profit", "growth_mom")
    assert [g[1] for g in got] == [Decimal(x) for x in ("200.00", "219.00", "239.00", "348.50", "418.00", "427.50")]
    assert [g[2] for g in got] == [None, 10, 9, 46, 20, 2]
    high = [r.month for r in S.high_growth_months(t["sales"]).orderBy("month").collect()]
    assert high == [dt.date(2020, 10, 1), dt.date(2021, 1, 1), dt.date(2021, 2, 1)]


def test_subcategory_pairs(t):
    lines_pairs = rows(P.subcategory_pairs_lines(t["sales"]),
                       "subcategory_1", "subcategory_2", "num_appearances_together", "rank_pair")
    assert lines_pairs == [("Desktops", "Desktops", 1, 2), ("Desktops", "Movie DVD", 1, 2),
                           ("Movie DVD", "Desktops", 2, 1)]
    order_pairs = rows(P.subcategory_pairs_orders(t["sales"]),
                       "subcategory_1", "subcategory_2", "num_appearances_together", "rank_pair")
    assert order_pairs == [("Desktops", "Movie DVD", 2, 1)]


def test_top_products(t):
    got = rows(P.top_products_by_country(t["sales"], t["customers"], t["products"]),
               "country", "product_name", "product_rank")
    assert got == [("DE", "Desk A", 1), ("DE", "Film A", 2), ("US", "Desk A", 1), ("US", "Desk B", 2),
                   ("US", "Phone A", 2)]
    dc = rows(CUR.top_products_local_currency(t["sales"], t["customers"], t["products"], t["fx_rates"],
                                              "date_currency"), "country", "product_name", "product_rank")
    assert [r for r in dc if r[0] == "DE"] == [("DE", "Desk A", 2), ("DE", "Film A", 1)]


def test_store_efficiency_both_modes(t):
    by_date = rows(CUR.store_efficiency(t["sales"], t["stores"], t["fx_rates"], "date"),
                   "store_id", "total_profit_local_currency", "profit_per_square_meter", "rank_store")
    assert by_date == [(0, Decimal("72"), None, 3), (1, Decimal("180"), Decimal("18"), 2),
                       (2, Decimal("521"), Decimal("26"), 1)]
    by_currency = rows(CUR.store_efficiency(t["sales"], t["stores"], t["fx_rates"], "date_currency"),
                       "store_id", "total_profit_local_currency", "profit_per_square_meter", "rank_store")
    assert by_currency == [(0, Decimal("40"), None, 3), (1, Decimal("82"), Decimal("8"), 2),
                           (2, Decimal("290"), Decimal("14"), 1)]


def test_demographics_ages(t):
    got = rows(C.customer_demographics(t["customers"], dt.date(2021, 2, 28)), "age_group", "num_users")
    assert sorted(got) == sorted([("0-17", 1), ("18-25", 2), ("26-35", 1), ("36-45", 1), ("46-55", 1), ("56+", 1)])
    young = C.customer_demographics(t["customers"].where("customer_id = 7"), dt.date(2018, 2, 28)).first()
    assert young.age_group == "0-17"


def test_purchase_summary(t):
    got = {r.customer_id: (r.total_orders, r.total_quantity, r.last_delivery_date)
           for r in C.customer_purchase_summary(t["lines"], t["customers"]).collect()}
    assert {k: v[:2] for k, v in got.items()} == {5: (1, 5), 3: (2, 4), 2: (2, 3), 1: (1, 2), 4: (1, 1), 7: (1, 1)}
    assert {k for k, v in got.items() if v[2] is not None} == {3, 4}


def test_orders_by_year(t):
    got = rows(S.orders_by_year(t["lines"], t["customers"], [2019, 2020, 2021]),
               "country", "num_orders_2019", "num_orders_2020", "num_orders_2021")
    assert got == [("DE", 0, 1, 3), ("US", 0, 2, 2)]


def test_monthly_active_and_cohorts(t):
    mac = [r.num_unique_customers for r in RT.monthly_active_customers(t["lines"], t["customers"]).orderBy("ymd").collect()]
    assert mac == [1, 1, 1, 2, 2, 1]
    cells = rows(RT.cohort_analysis(t["lines"], t["customers"]), "reg_date", "passed_month", "num_active_customers")
    assert len(cells) == 8 and all(c[2] == 1 for c in cells)
    assert sum(1 for c in cells if c[1] == 0) == 6
    assert (dt.date(2020, 10, 1), 4, 1) in cells and (dt.date(2020, 11, 1), 2, 1) in cells


def test_activity_grid_and_segments(t):
    grid = RT.customer_activity(t["sales"], t["customers"], AS_OF)
    assert grid.count() == 28
    seg = {r.customer_id: r.customer_type
           for r in RT.customer_segments(t["lines"], t["sales"], t["customers"], AS_OF).collect()}
    assert seg == {1: "new_customer", 2: "revived_customer", 3: "recurring_customer", 4: "recent_customer",
                   5: "churned_customer", 7: "churned_customer"}
    churn = {r.customer_type: (r.total_profit, r.num_customers)
             for r in RT.churn_analysis(RT.customer_segments(t["lines"], t["sales"], t["customers"], AS_OF)).collect()}
    assert churn == {"new_customer": (Decimal("49.50"), 1), "revived_customer": (Decimal("20.00"), 1),
                     "recurring_customer": (Decimal("109.50"), 1), "recent_customer": (Decimal("20.00"), 1),
                     "churned_customer": (None, 2)}


def test_spend_ranking_and_percentiles(t):
    ranked = [(r.customer_id, r.total_revenue) for r in C.customer_spend_ranking(t["sales"]).orderBy("order_num").collect()]
    assert [c for c, _ in ranked] == [7, 4, 2, 1, 3, 5]
    assert [int(v) for _, v in ranked] == [15, 50, 80, 115, 365, 500]
    default = C.spend_percentiles(t["sales"]).first()
    assert default.q1 is None and default.q3 == Decimal("365.00")
    quartiles = C.spend_percentiles(t["sales"], 0.25, 0.75).first()
    assert (quartiles.q1, quartiles.q3) == (Decimal("15.00"), Decimal("115.00"))


def test_calendar(t, spark):
    cal = CAL.calendar_from_sales(t["lines"])
    assert cal.count() == 174
    day = cal.where("ymd = date'2021-01-03'").first()
    assert (day.month_name, day.weekday_name, day.is_weekend, day.week, day.year, day.weekday) == (
        "January", "Sunday", True, 53, 2021, 1)
    assert CAL.calendar_range(spark, "2021-01-03", "2021-01-03").first().weekday == 6
    with pytest.raises(ValueError):
        CAL.calendar_range(spark, "2021-01-04", "2021-01-03")


def test_empty_sales(t):
    empty = t["sales"].limit(0)
    assert C.spend_percentiles(empty).collect()[0].asDict() == {"q1": None, "q3": None}
    assert CAL.calendar_from_sales(t["lines"].limit(0)).count() == 0
    assert S.monthly_profit(empty).count() == 0


def test_restated_line_keeps_latest(spark, t):
    later = t["order_lines"].where("order_id = 100").withColumn("quantity", F.lit(1))
    later = later.withColumn("ingested_at", later.ingested_at + F.expr("INTERVAL 1 DAY"))
    raw = t["order_lines"].unionByName(later).unionByName(t["order_lines"].where("order_id = 101"))
    latest = L.latest_lines(raw)
    assert latest.count() == 11
    assert latest.where("order_id = 100").first().quantity == 1


def test_hot_line_key_with_many_copies_keeps_latest(spark, t):
    # One line key holds most rows: 3,000 exact copies of its first version
    # spread over many partitions, plus one later restatement.
    line = t["order_lines"].where("order_id = 100 AND line_item = 1")
    copies = line.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("_n").repartition(16)
    later = line.withColumn("quantity", F.lit(7)).withColumn("ingested_at", line.ingested_at + F.expr("INTERVAL 1 HOUR"))
    raw = t["order_lines"].unionByName(copies).unionByName(later)
    latest = L.latest_lines(raw)
    assert latest.count() == t["order_lines"].select("order_id", "line_item").distinct().count()
    assert [r.quantity for r in latest.where("order_id = 100 AND line_item = 1").collect()] == [7]
