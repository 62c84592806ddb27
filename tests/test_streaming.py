"""Streaming queries: restarts neither lose nor repeat rows, and live marts
end equal to their batch reports."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from retail_analytics.functions import conform
from retail_analytics.plans import reports
from retail_analytics.schemas import ORDER_LINES
from retail_analytics.streaming import live


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_exports(spark, location, folder):
    """Write the export as two arrivals: rows up to 2019, then the rest."""
    raw = spark.read.parquet(f"{location}/order_lines.parquet")
    cut = F.col("ingested_at") < F.lit("2019-01-01").cast("timestamp")
    raw.where(cut).coalesce(1).write.parquet(f"{folder}/part1")
    raw.where(~cut).coalesce(1).write.parquet(f"{folder}/part2")
    return raw


def test_bronze_restart_exactly_once(spark, small_location):
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    raw = _split_exports(spark, small_location, src)
    source = f"{src}/incoming"
    spark.read.parquet(f"{src}/part1").write.parquet(source)
    live.stream_order_lines_ingest(spark, small_location, root, source=source)
    spark.read.parquet(f"{src}/part2").write.mode("append").parquet(source)
    bronze = live.stream_order_lines_ingest(spark, small_location, root, source=source)
    assert same(bronze, conform(raw.distinct(), reports.LINE_COLUMNS))


def test_live_marts_match_batch_reports(spark, small_location):
    src, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    _split_exports(spark, small_location, src)
    source = f"{src}/incoming"
    spark.read.parquet(f"{src}/part1").write.parquet(source)
    live.stream_monthly_profit(spark, small_location, root, source=source)
    spark.read.parquet(f"{src}/part2").write.mode("append").parquet(source)
    profit = live.stream_monthly_profit(spark, small_location, root, source=source)
    assert same(profit, reports.monthly_profit(spark, small_location))


def test_first_purchases_and_overview(spark, small_location):
    root = tempfile.mkdtemp(prefix="run-")
    firsts = live.stream_first_purchases(spark, small_location, root)
    assert same(firsts, reports.first_purchases(spark, small_location))
    overview = live.stream_sales_overview(spark, small_location, tempfile.mkdtemp(prefix="run-"))
    assert same(overview, reports.sales_overview(spark, small_location))


def test_line_table_and_active_customers_over_a_restart(spark, small_location):
    src, roots = tempfile.mkdtemp(prefix="run-"), [tempfile.mkdtemp(prefix="run-") for _ in range(2)]
    _split_exports(spark, small_location, src)
    source = f"{src}/incoming"
    for part in ("part1", "part2"):
        spark.read.parquet(f"{src}/{part}").write.mode("append").parquet(source)
        lines = live.stream_upsert_order_lines(spark, small_location, roots[0], source=source)
        active = live.stream_monthly_active_customers(spark, small_location, roots[1], source=source)
    assert same(lines, conform(reports.current_lines(spark, small_location), reports.LINE_COLUMNS))
    assert same(active, reports.monthly_active_customers(spark, small_location))


def test_validation_routes_rule_breakers(spark, small_location):
    quarantine = live.stream_validate_order_lines(spark, small_location, tempfile.mkdtemp(prefix="run-"))
    assert quarantine.where("reason IS NULL").count() == 0
    assert quarantine.where("quantity <= 0 AND reason <> 'bad_quantity'").count() == 0


def _row(order_id, day, taken, customer=1, store=1, product=1, quantity=1):
    """An order line made up for the test."""
    return (order_id, 1, dt.date.fromisoformat(day), None, customer, store, product, quantity, "USD", dt.datetime.fromisoformat(taken))


def _arrive(spark, rows, source):
    spark.createDataFrame(rows, ORDER_LINES).coalesce(1).write.mode("append").parquet(source)


def test_older_files_and_repeats_arriving_late(spark, small_location):
    """An older export second, with a repeat of the first, loses and repeats nothing."""
    root, source = tempfile.mkdtemp(prefix="run-"), f"{tempfile.mkdtemp(prefix='run-')}/incoming"
    new, old = _row(1, "2020-05-01", "2020-05-02T00:00:00"), _row(2, "2016-05-01", "2016-05-02T00:00:00", quantity=0)
    for rows in ([new, new], [old, new], [old]):
        _arrive(spark, rows, source)
        bronze = live.stream_order_lines_ingest(spark, small_location, root, source=source)
        bad = live.stream_validate_order_lines(spark, small_location, f"{root}/checked", source=source)
    assert sorted(r.order_id for r in bronze.collect()) == [1, 2]
    assert bronze.columns == ORDER_LINES.fieldNames()
    assert {(r.order_id, r.reason) for r in bad.where("quantity = 0").collect()} == {(2, "bad_quantity")}
    assert bad.count() == bad.distinct().count() and bad.columns[-1] == "reason"


def test_restatement_to_other_date_customer_and_store(spark, small_location):
    root, source = tempfile.mkdtemp(prefix="run-"), f"{tempfile.mkdtemp(prefix='run-')}/incoming"
    product = spark.read.parquet(f"{small_location}/products.parquet").first().product_id
    store = spark.read.parquet(f"{small_location}/stores.parquet").first().store_id
    _arrive(spark, [_row(1, "2019-01-05", "2019-01-06T00:00:00", 7, store, product)], source)
    live.stream_first_purchases(spark, small_location, root, source=source)
    live.stream_store_daily_revenue(spark, small_location, f"{root}/days", source=source)
    _arrive(spark, [_row(1, "2019-03-05", "2019-04-06T00:00:00", 8, store, product, 3), _row(2, "2019-03-05", "2019-04-06T00:00:00", 8, 987654, product)], source)
    firsts = live.stream_first_purchases(spark, small_location, root, source=source)
    days = live.stream_store_daily_revenue(spark, small_location, f"{root}/days", source=source)
    assert [tuple(r) for r in firsts.collect()] == [(8, dt.date(2019, 3, 5), dt.date(2019, 3, 1))]
    assert [(r.store_id, r.order_date, r.total_quantity, r.num_lines) for r in days.collect()] == [(store, dt.date(2019, 3, 5), 3, 1)]
