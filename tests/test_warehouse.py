"""Published tables hold what they should after reruns, and stale marts are found."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retail_analytics.functions import conform
from retail_analytics.operators import baskets, dimensions
from retail_analytics.plans import reports, warehouse
from retail_analytics.sources import read_mart
from tests.test_jobs import same


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="run-")


def location_with_lines(spark, source, lines) -> str:
    """A new location with the tables of ``source``, but other order lines."""
    made = tempfile.mkdtemp(prefix="tables-")
    for name in ("customers", "products", "stores", "fx_rates"):
        os.symlink(f"{source}/{name}.parquet", f"{made}/{name}.parquet")
    lines.write.parquet(f"{made}/order_lines.parquet")
    return made


def test_star_schema_covers_all_ids_and_stays_the_same(spark, odd_location, root):
    first = warehouse.publish_star_schema(spark, odd_location, root)
    rows = spark.createDataFrame(first.collect(), first.schema)
    lines = reports.current_lines(spark, odd_location)
    for table, key in (("dim_customers", "customer_id"), ("dim_products", "product_id"), ("dim_stores", "store_id")):
        dimension = read_mart(spark, f"{root}/{table}")
        assert dimension.count() == dimension.select(key).distinct().count()
        assert lines.join(dimension, key, "left_anti").count() == 0
    assert read_mart(spark, f"{root}/dim_calendar").count() == reports.calendar_from_sales(spark, odd_location).count()
    assert same(rows, warehouse.publish_star_schema(spark, odd_location, root))


def test_countries_are_written_as_most_rows_do(spark):
    rows = [("Italy ",), ("ITALY",), ("italy",), ("ITALY",), ("\tperu",), ("Peru",), ("  ",), (None,)]
    spelled = dimensions.country_spellings(spark.createDataFrame(rows, "country string"))
    assert {r[0]: r[1] for r in spelled.collect()} == {"italy": "ITALY", "peru": "Peru"}
    table = dimensions.spell_countries(spark.createDataFrame(rows, "country string"), spelled)
    assert sorted(r.country for r in table.collect()) == ["ITALY"] * 4 + ["Peru"] * 2 + ["Unknown"] * 2


def test_marts_saved_before_lines_arrived_differ_in_their_months(spark, small_location, root):
    lines = spark.read.parquet(f"{small_location}/order_lines.parquet")
    early = location_with_lines(spark, small_location, lines.where("order_date < '2020-06-01'"))
    assert warehouse.marts_reconciliation(spark, early, root).where("difference <> 0").count() == 0
    saved = read_mart(spark, f"{root}/sales_overview").inputFiles()
    found = warehouse.marts_reconciliation(spark, small_location, root)
    stale = found.where("difference <> 0")
    assert stale.agg(F.min("month")).first()[0].isoformat() == "2020-06-01"
    assert {r.mart for r in stale.select("mart").distinct().collect()} == {"monthly_profits", "sales_overview", "cohort_analysis"}
    assert stale.where("mart_total <> 0").count() == 0
    assert read_mart(spark, f"{root}/sales_overview").inputFiles() == saved


def test_rolled_up_counts_are_close_and_sums_exact(spark, location, root):
    found = warehouse.sales_overview_rollup(spark, location, root)
    stores = spark.read.parquet(f"{location}/stores.parquet").select("store_id", "country")
    exact = reports.priced(spark, location).join(stores, "store_id").cube("ymd", "country", "category").agg(
        F.sum("profit").alias("profit"), F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    by = ["ymd", "country", "category"]
    both = found.alias("f").join(exact.alias("e"), [F.col(f"f.{c}").eqNullSafe(F.col(f"e.{c}")) for c in by], "full")
    assert both.count() == found.count() == exact.count()
    good = ("total_profit = profit AND total_revenue = revenue AND abs(approx_orders - orders) <= 0.05 * orders "
            "AND abs(approx_customers - customers) <= 0.05 * customers")
    assert both.where(f"({good}) IS NOT TRUE").count() == 0


@pytest.mark.parametrize("name", ["product_association_rules", "purchase_sequences", "time_to_next_purchase",
                                  "rank_activity_report", "profit_last_known_rate"])
def test_reports_of_no_lines_are_empty(spark, small_location, name):
    nothing = location_with_lines(spark, small_location, spark.read.parquet(f"{small_location}/order_lines.parquet").limit(0))
    assert getattr(reports, name)(spark, nothing).count() == 0


def test_purchase_sequences_write_no_more_than_the_purchases(spark, monkeypatch):
    from itertools import product
    from retail_analytics.operators import journeys
    copies = []
    monkeypatch.setattr(journeys, "materialize", lambda df: copies.append(df.count()) or df)
    days = {1: ["ab", "abc", "b", "ac", "abc"], 2: ["abc", "a", "abc", "b", "ac"], 3: ["c", "b"], 4: ["a"]}
    rows = [(who, kind, dt.date(2020, 1, 1 + i)) for who, bought in days.items() for i, kinds in enumerate(bought) for kind in kinds]
    found = journeys.purchase_sequences(spark.createDataFrame(rows, "customer_id long, subcategory string, order_date date"), 0.5)

    def follows(bought, steps):
        left = iter(bought)
        return all(any(step in kinds for kinds in left) for step in steps)

    counts = {steps: sum(follows(bought, steps) for bought in days.values()) for n in range(6) for steps in product("abc", repeat=n)}
    expected = {(" > ".join(s), len(s), n, n / 4, n / counts[s[:-1]]) for s, n in counts.items() if s and n >= 2}
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected) > len(rows)
    assert max(copies) <= len(rows)


def test_recommendations_are_the_same_in_parts_and_blocks(spark, monkeypatch):
    from retail_analytics.operators import recommend
    monkeypatch.setattr(recommend, "FEW_CUSTOMERS", 4)
    monkeypatch.setattr(recommend, "BLOCK_PRODUCTS", 3)
    monkeypatch.setattr(recommend, "STEP_PRODUCTS", 5)
    bought = {who: {(who * step) % 11 for step in range(1, 2 + who % 5)} for who in range(1, 20)} | {20: {50}}
    buyers = {item: {who for who, items in bought.items() if item in items} for items in bought.values() for item in items}
    alike = {(a, b): len(buyers[a] & buyers[b]) / (len(buyers[a]) * len(buyers[b])) ** 0.5 for a in buyers for b in buyers}
    expected = set()
    for who, items in bought.items():
        scores = sorted((-round(sum(alike[a, b] for a in items), 6), b) for b in buyers if b not in items)
        expected |= {(who, rank, b, -score) for rank, (score, b) in enumerate(scores[:4], 1) if score < 0}
    sales = spark.createDataFrame([(who, item) for who, items in bought.items() for item in items] * 2, "customer_id long, product_id long")
    found = recommend.recommend_products(sales, k=4).select("customer_id", "product_rank", "product_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_rate_holds_until_the_next_one(spark):
    from retail_analytics.operators.currency import profit_last_known_rate
    rates = spark.createDataFrame([("2020-01-05", "EUR", "0.9"), ("2020-01-05", "EUR", "0.9"), ("2020-01-08", "EUR", "0.8"), ("2020-03-01", "EUR", "0.1")],
                                  "date string, currency string, exchange_rate string")
    rates = conform(rates, "date date, currency string, exchange_rate decimal(10,4)")
    sales = spark.createDataFrame([(1, "2020-01-04", "EUR"), (2, "2020-01-05", " eur"), (3, "2020-01-07", "EUR"), (4, "2020-02-20", "Eur "), (5, "2020-02-20", None),
                                   (6, "2020-02-20", "GBP")], "order_id int, day string, currency_code string")
    sales = sales.select("order_id", F.to_date("day").alias("order_date"), "currency_code", F.lit(10).alias("profit"))
    found = profit_last_known_rate(sales, rates, F.to_date(F.lit("2020-02-20")))
    assert {r.order_id: r.profit_local and float(r.profit_local) for r in found.collect()} == {1: None, 2: 9.0, 3: 9.0, 4: 8.0, 5: None, 6: None}


def test_star_schema_saves_the_lines_once(spark, small_location, root, monkeypatch):
    copied, copy = [], warehouse.materialize
    monkeypatch.setattr(warehouse, "materialize", lambda df: copied.extend(df.columns) or copy(df))
    found = warehouse.publish_star_schema(spark, small_location, root)
    assert "order_id" not in copied
    assert found.count() == reports.current_lines(spark, small_location).count()


def test_rules_are_mined_in_more_tasks_for_more_baskets(spark, small_location, monkeypatch):
    expected, tasks, mine = reports.product_association_rules(spark, small_location, 0.01).collect(), [], baskets.FPGrowth
    monkeypatch.setattr(baskets, "FPGrowth", lambda **options: tasks.append(options["numPartitions"]) or mine(**options))
    monkeypatch.setattr(baskets, "BASKETS_PER_TASK", 100)
    found = reports.product_association_rules(spark, small_location, 0.01).collect()
    orders = reports.priced(spark, small_location).select("order_id").distinct().count()
    assert tasks == [-(-orders // 100)] and sorted(found) == sorted(expected)
