"""Jobs write the tables their reports describe, survive reruns and resume."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from retail_analytics.functions import conform
from pyspark.sql import functions as F

from retail_analytics.sources import read_mart
from retail_analytics.plans import jobs, reports


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="run-")


def test_ingest_is_idempotent_and_splits_lines(spark, small_location, root):
    written = jobs.ingest_order_lines(spark, small_location, root)
    assert same(written, reports.clean_order_lines(spark, small_location))
    first = spark.createDataFrame(written.collect(), written.schema)
    again = jobs.ingest_order_lines(spark, small_location, root)
    assert same(first, again)
    quarantine = read_mart(spark, f"{root}/quarantine_order_lines")
    assert same(quarantine, reports.quarantine_order_lines(spark, small_location))
    latest = reports.current_lines(spark, small_location)
    assert first.count() + quarantine.count() == latest.count()
    assert first.where("currency_code <> upper(trim(currency_code))").count() == 0


def test_upsert_resumes_and_equals_latest_versions(spark, small_location, root):
    partial = jobs.upsert_order_lines(spark, small_location, root, days_per_step=400, max_steps=2)
    assert partial.count() > 0
    final = jobs.upsert_order_lines(spark, small_location, root, days_per_step=400)
    expected = conform(reports.current_lines(spark, small_location), reports.LINE_COLUMNS)
    assert same(final, expected)
    again = jobs.upsert_order_lines(spark, small_location, root, days_per_step=400)
    assert same(again, expected)


def test_single_day_steps_match_bulk_merge(spark, small_location, root):
    raw = spark.read.parquet(f"{small_location}/order_lines.parquet")
    days = jobs._ingest_days(raw)[:20]
    for d in days:
        jobs.merge_lines(spark, jobs._batch(raw, [d]), f"{root}/by_day")
    jobs.merge_lines(spark, jobs._batch(raw, days), f"{root}/bulk")
    assert same(read_mart(spark, f"{root}/by_day"), read_mart(spark, f"{root}/bulk"))


def test_incremental_refresh_equals_full_rebuild(spark, small_location, root):
    jobs.incremental_marts_refresh(spark, small_location, root, days_per_step=365, max_steps=2)
    mart = jobs.incremental_marts_refresh(spark, small_location, root, days_per_step=365)
    assert same(mart, reports.sales_overview(spark, small_location))


def test_refresh_twice_leaves_same_tables(spark, small_location, root):
    first = jobs.refresh_sales_overview_mart(spark, small_location, root).collect()
    second = jobs.refresh_sales_overview_mart(spark, small_location, root)
    assert same(spark.createDataFrame(first, second.schema), second)
    assert same(read_mart(spark, f"{root}/calendar"), reports.calendar_from_sales(spark, small_location))


def test_churn_report_refuses_overwrite(spark, small_location, root):
    summary = jobs.churn_report_job(spark, small_location, root)
    assert same(summary, reports.churn_analysis(spark, small_location))
    with pytest.raises(FileExistsError):
        jobs.churn_report_job(spark, small_location, root)


def test_cohort_calendar_has_no_repeated_day(spark, small_location, root):
    jobs.cohort_report_job(spark, small_location, root, end="2021-02-28")
    jobs.cohort_report_job(spark, small_location, root, end="2021-03-31")
    cal = read_mart(spark, f"{root}/calendar")
    assert cal.count() == cal.select("ymd").distinct().count()
    assert cal.agg({"ymd": "max"}).first()[0].isoformat() == "2021-03-31"


def test_profit_report_refuses_existing_table(spark, small_location, root):
    jobs.profit_report_job(spark, small_location, root)
    with pytest.raises(FileExistsError):
        jobs.profit_report_job(spark, small_location, root)


def test_nightly_refresh_resumes(spark, small_location, root):
    partial = jobs.nightly_marts_refresh(spark, small_location, root, stop_after=3)
    assert partial.count() == 3
    full = jobs.nightly_marts_refresh(spark, small_location, root)
    assert full.count() == 10
    assert same(read_mart(spark, f"{root}/sales_overview"), reports.sales_overview(spark, small_location))


def test_merge_again_after_a_stop(spark, small_location, root):
    """A line moves to another month; the run stops before and within the writing that follows."""
    raw = spark.read.parquet(f"{small_location}/order_lines.parquet").limit(40).dropDuplicates(["order_id", "line_item"])
    table = f"{root}/lines"
    jobs.merge_lines(spark, raw, table)
    jobs.finish_merge(spark, table)
    moved = raw.orderBy("order_id", "line_item").limit(1).withColumns({
        "order_date": F.expr("date '2030-01-01'"), "ingested_at": F.expr("ingested_at + interval 3000 days")})
    first = jobs.merge_lines(spark, moved, table)
    assert len(first) == 2
    assert jobs.merge_lines(spark, moved, table) == first  # the old month is still to be refreshed
    key = moved.select("order_id", "line_item").first()
    old = raw.where((F.col("order_id") == key[0]) & (F.col("line_item") == key[1])).drop("ymd")
    old.write.mode("append").parquet(f"{table}/ymd={first[0]}")  # as if only the new month had been written
    assert jobs.merge_lines(spark, moved, table) == first
    assert spark.read.parquet(table).groupBy("order_id", "line_item").count().where("count > 1").count() == 0
    assert spark.read.parquet(table).count() == raw.count()
    jobs.finish_merge(spark, table)


def test_a_merge_copies_only_what_arrives(spark, small_location, root, monkeypatch):
    """Stored lines of the same month are written once, straight to their new files."""
    month = spark.read.parquet(f"{small_location}/order_lines.parquet").where("trunc(order_date, 'month') = '2019-05-01'")
    lines = month.dropDuplicates(["order_id", "line_item"]).localCheckpoint()
    late = lines.orderBy("order_id", "line_item").limit(1)
    copied, materialize = [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df: copied.append(df.count()) or materialize(df))
    jobs.merge_lines(spark, lines, f"{root}/lines")
    assert sum(copied) == lines.count() > 20
    copied.clear()
    restated = late.withColumns({"quantity": F.lit(77), "ingested_at": F.expr("ingested_at + interval 3000 days")})  # made up for the test
    jobs.merge_lines(spark, restated, f"{root}/lines")
    assert sum(copied) < 10
    stored = spark.read.parquet(f"{root}/lines").drop("ymd")
    assert same(stored, lines.exceptAll(late).unionByName(restated))


def _files(table, month):
    return {f.name for f in Path(table, f"ymd={month}").glob("*.parquet")}


def test_months_that_only_gain_lines_keep_their_files(spark, small_location, root, monkeypatch):
    table = f"{root}/lines"
    lines = spark.read.parquet(f"{small_location}/order_lines.parquet").where("order_date >= '2019-05-01' AND order_date < '2019-07-01'")
    lines = lines.dropDuplicates(["order_id", "line_item"]).localCheckpoint()
    jobs.merge_lines(spark, lines, table)
    may, june = _files(table, "2019-05-01"), _files(table, "2019-06-01")
    first = lines.where("order_date < '2019-06-01'").orderBy("order_id", "line_item").limit(1)
    late = first.withColumn("order_id", F.col("order_id") + 10**9)  # made up for the test, as is the next
    restated = lines.where("order_date >= '2019-06-01'").orderBy("order_id", "line_item").limit(1).localCheckpoint()
    new = restated.withColumns({"quantity": F.lit(77), "ingested_at": F.expr("ingested_at + interval 3000 days")})
    assert len(jobs.merge_lines(spark, late.unionByName(new), table)) == 2
    assert may < _files(table, "2019-05-01") and not june & _files(table, "2019-06-01")
    expected = lines.exceptAll(restated).unionByName(new).unionByName(late)
    assert same(spark.read.parquet(table).drop("ymd"), expected)
    monkeypatch.setattr(jobs, "MAX_MONTH_FILES", 2)
    jobs.merge_lines(spark, late.withColumn("order_id", F.col("order_id") + 1), table)
    assert not may & _files(table, "2019-05-01")
    assert spark.read.parquet(table).count() == expected.count() + 1


def test_next_night_rebuilds_every_mart(spark, small_location, root):
    first = {r.step: r.row_count for r in jobs.nightly_marts_refresh(spark, small_location, root).collect()}
    night = f"{root}/second"
    for name in ("customers", "products", "stores", "fx_rates", "order_lines"):
        rows = spark.read.parquet(f"{small_location}/{name}.parquet")
        rows = rows.where("order_date < '2019-01-01'") if name == "order_lines" else rows
        rows.write.parquet(f"{night}/{name}.parquet")
    second = {r.step: r.row_count for r in jobs.nightly_marts_refresh(spark, night, root).collect()}
    assert second.keys() == first.keys()
    assert all(second[s] < first[s] for s in ("sales_lines", "sales_overview", "monthly_profits", "calendar"))


def test_lines_that_arrive_after_a_failed_night_are_in_every_mart(spark, small_location, root):
    for name in ("customers", "products", "stores", "order_lines"):
        rows = spark.read.parquet(f"{small_location}/{name}.parquet")
        rows = rows.where("order_date < '2019-01-01'") if name == "order_lines" else rows
        rows.write.parquet(f"{root}/raw/{name}.parquet")
    assert jobs.nightly_marts_refresh(spark, f"{root}/raw", root, stop_after=4).count() == 4
    later = spark.read.parquet(f"{small_location}/order_lines.parquet").where("order_date >= '2019-01-01'")
    later.write.mode("append").parquet(f"{root}/raw/order_lines.parquet")
    assert jobs.nightly_marts_refresh(spark, f"{root}/raw", root).count() == 10
    assert same(read_mart(spark, f"{root}/sales_overview"), reports.sales_overview(spark, small_location))
    assert same(read_mart(spark, f"{root}/monthly_profits"), reports.monthly_profit(spark, small_location))


def test_quarantine_keeps_each_rejection_once(spark, small_location, root):
    found = jobs.quarantine_order_lines(spark, small_location, root)
    jobs.quarantine_order_lines(spark, small_location, root)
    assert same(found, read_mart(spark, f"{root}/quarantine_order_lines"))


def test_a_night_removes_old_line_versions_once(spark, small_location, root, monkeypatch):
    calls, latest = [], jobs.L.latest_lines
    monkeypatch.setattr(jobs.L, "latest_lines", lambda lines: calls.append(1) or latest(lines))
    jobs.nightly_marts_refresh(spark, small_location, root, stop_after=2)
    assert len(calls) == 1
    assert same(read_mart(spark, f"{root}/ingest/clean_order_lines"), reports.clean_order_lines(spark, small_location))


def test_profit_reports_read_the_export_once(spark, small_location, root, monkeypatch):
    read, replace = {}, jobs.replace_table
    monkeypatch.setattr(jobs, "replace_table", lambda df, path: read.update({path: df.inputFiles()}) or replace(df, path))
    jobs.profit_report_job(spark, small_location, root)
    assert len(read) == 11 and not any("order_lines.parquet" in name for names in read.values() for name in names)
