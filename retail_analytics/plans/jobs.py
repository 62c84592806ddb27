"""Jobs that write tables: ingest, day-by-day merges, mart refreshes and the
report runs.

Every job takes the raw tables' location and a target folder. Tables are
Parquet folders under the target. Replacements go through
``sources.replace_table`` (a new version, then one switch) and are read with
``sources.read_mart``, so a reader always finds a whole table and a job
stopped midway leaves the previous version.
Progress of multi-step jobs is a small JSON file under the target, written
after each finished step; a rerun resumes after the last one recorded.

When no target is given, a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) is used.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, conform, month_start
from retail_analytics.functions.frames import input_state
from retail_analytics.operators import calendar as CAL
from retail_analytics.operators import currency as CUR
from retail_analytics.operators import customers as C
from retail_analytics.operators import lines as L
from retail_analytics.operators import products as P
from retail_analytics.operators import quality as Q
from retail_analytics.operators import retention as RT
from retail_analytics.operators import sales as S
from retail_analytics.operators.quality import utc_date
from retail_analytics.plans import reports as R
from retail_analytics.session import checkpoint_dir, materialize
from retail_analytics.sources import read_mart, read_table, replace_table, validate_schema, write_mart
from retail_analytics.sources.marts import get_text, path_exists, put_text, table_exists

# Ingestion days merged per step by the day-batch jobs. Merging is "latest
# version wins" per line key, which is associative, so merging several
# consecutive days in one step leaves the same table as merging them one at
# a time; the progress file records the last finished day either way. A
# nightly run has one new day; a catch-up over a backlog takes a quarter of
# days (a quarter) per step.
DAYS_PER_STEP = 92

# Files that a month of the line table may hold before a merge that adds lines
# to it writes it anew.
MAX_MONTH_FILES = 100


def job_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        raise ValueError("no target folder given and the session has no spark.checkpoint.dir")
    return f"{base.rstrip('/')}/retail_analytics_jobs/{name}/{uuid.uuid4().hex[:12]}"


def read_progress(spark: SparkSession, path: str) -> dict:
    """The progress record at ``path``, or an empty one."""
    return json.loads(get_text(spark, path) or "{}")


def write_progress(spark: SparkSession, path: str, record: dict) -> None:
    """Replace the progress record in one step."""
    put_text(spark, path, json.dumps(record, sort_keys=True))


# ---------------------------------------------------------------- ingest

def ingest_order_lines(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Validate raw order lines and write the clean lines table.

    Input columns and types are checked first. Per line key the latest
    version is kept; a latest version with a non-positive quantity, a
    delivery before its order, or an unknown customer, product or store goes
    to the quarantine table with its reason, and its key leaves the clean
    table. Currency codes are trimmed and upper-cased. The clean table is
    replaced; the quarantine table keeps every distinct rejected row seen.
    Running the job twice leaves the same tables. Returns the clean table.
    """
    root = target or job_root(spark, "ingest_order_lines")
    tables = {n: validate_schema(read_table(spark, location, n, declared=False), n)
              for n in ("order_lines", "customers", "products", "stores")}
    return _ingest(spark, L.latest_lines(tables["order_lines"]), tables, root)


def _ingest(spark: SparkSession, lines: DataFrame, tables: dict[str, DataFrame], root: str) -> DataFrame:
    rejections = materialize(Q.line_rejections(lines, tables["customers"], tables["products"], tables["stores"]))
    clean_path, quarantine_path = f"{root}/clean_order_lines", f"{root}/quarantine_order_lines"
    replace_table(conform(Q.clean_lines(rejections), R.LINE_COLUMNS), clean_path, partition_by=None)
    _append_rejections(spark, conform(Q.quarantined_lines(rejections), R.QUARANTINE_COLUMNS), quarantine_path)
    return conform(read_mart(spark, clean_path), R.LINE_COLUMNS)


def _append_rejections(spark: SparkSession, rejected: DataFrame, path: str) -> None:
    # Rows already in quarantine are not written again, whichever run met them.
    if table_exists(spark, path):
        rejected = materialize(rejected.subtract(read_mart(spark, path)))
    write_mart(rejected, path, mode="append")


def quarantine_order_lines(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append the current line versions that break a validation rule to the
    quarantine table, each once, and return them with the rule."""
    rejected = materialize(R.quarantine_order_lines(spark, location))
    _append_rejections(spark, rejected, f"{target or job_root(spark, 'quarantine_order_lines')}/quarantine_order_lines")
    return rejected


# ------------------------------------------------------- day-batch merges

def _ingest_days(order_lines: DataFrame) -> list[dt.date]:
    # One row per ingestion day: bounded by the calendar, so it is collected
    # to drive the batches.
    rows = order_lines.select(utc_date(F.col("ingested_at")).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def _steps(days: list[dt.date], after, per_step: int) -> list[list[dt.date]]:
    # The last merged day comes again: more of it may have arrived since.
    pending = [d for d in days if after is None or d >= after]
    return [pending[i:i + per_step] for i in range(0, len(pending), per_step)]


def _batch(order_lines: DataFrame, days: list[dt.date]) -> DataFrame:
    # A range on ingested_at: the raw export is stored in ingestion order, so
    # row-group statistics let the scan skip all other days.
    lo = dt.datetime.combine(days[0], dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return order_lines.where((F.col("ingested_at") >= F.lit(lo)) & (F.col("ingested_at") < F.lit(hi)))


LINE_KEY = ["order_id", "line_item"]


def in_months(months: list[dt.date | None]) -> F.Column:
    """Whether a row's ``ymd`` is one of ``months``, where None stands for a missing date."""
    known = F.coalesce(F.col("ymd").isin([m for m in months if m is not None]), F.lit(False))
    return known | F.col("ymd").isNull() if None in months else known


def _month_folder(month: dt.date | None) -> str:
    return f"ymd={month.isoformat() if month else '__HIVE_DEFAULT_PARTITION__'}"


def write_months(rows: DataFrame, table: str, months: list[dt.date | None]) -> None:
    """Replace the ``months`` of a table partitioned by ``ymd`` with ``rows``.

    Spark swaps the partitions that the rows fall in once all are written, so
    ``rows`` may be read from the same table; a month left without rows gets
    an empty file.
    """
    written = Observation()
    observed = rows.observe(written, F.collect_set("ymd").alias("months"), F.count(F.when(F.col("ymd").isNull(), 1)).alias("undated"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("ymd").parquet(table))
    found = written.get
    present = {*found["months"], *([None] if found["undated"] else [])}
    for month in set(months) - present:
        rows.sparkSession.createDataFrame([], rows.drop("ymd").schema).write.mode("overwrite").parquet(f"{table}/{_month_folder(month)}")


def merge_lines(spark: SparkSession, batch: DataFrame, table: str) -> list[dt.date | None]:
    """Merge ``batch`` into the line table at ``table``, partitioned by order
    month; returns the months to refresh in whatever is built on it.

    Per key the row with the greatest ``ingested_at`` wins, an incoming row
    also winning a tie (rows equal in key and time are identical). Only months
    that hold replaced rows are rewritten; a key moving to another month is
    removed from its old one. Months that only gain rows, as most do that late
    lines reach, get further files until they hold ``MAX_MONTH_FILES``.

    The months are recorded before the table changes and stay recorded until
    ``finish_merge``. If a run stops in between, merging the batch again
    returns them too and repairs what was half written, also a key left in
    two months.
    """
    incoming = materialize(L.latest_lines(batch).withColumn("ymd", month_start(F.col("order_date"))))
    record = f"{table}_months.json"
    months = {dt.date.fromisoformat(m) if m else None for m in read_progress(spark, record).get("months", [])}
    stored, winners, rewritten = None, incoming, set()
    if path_exists(spark, table):
        stored = spark.read.schema(incoming.schema).parquet(table)
        winners, replaced = _settle(incoming, stored)
        rewritten = {r[0] for r in replaced.select("_month").distinct().collect()}
    gaining = {r[0] for r in winners.select("ymd").distinct().collect()}
    months |= gaining | rewritten
    if not months:
        return []
    write_progress(spark, record, {"months": [m.isoformat() if m else None for m in months]})
    if stored is not None:
        files = Counter(name.split("/")[-2] for name in stored.inputFiles())
        rewritten |= {m for m in gaining if files[_month_folder(m)] >= MAX_MONTH_FILES}
    # Lines of an order side by side take less room.
    order = ["ymd", *LINE_KEY]
    if gaining - rewritten:
        (winners.where(~in_months(list(rewritten))).sortWithinPartitions(*order)
         .write.mode("append").option("compression", "zstd").partitionBy("ymd").parquet(table))
    if rewritten:
        kept = stored.where(in_months(list(rewritten))).join(bounded_broadcast(replaced.select(*LINE_KEY)), LINE_KEY, "left_anti")
        write_months(kept.unionByName(winners.where(in_months(list(rewritten)))).sortWithinPartitions(*order), table, list(rewritten))
    return sorted(months, key=lambda m: m or dt.date.min)


def _settle(incoming: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``incoming`` lines to store, and key and month of the ``stored`` ones that they replace.

    Most orders of a batch are new, so the orders that both hold are found
    first, by their numbers alone; only their lines are compared.
    """
    # Order numbers grow with time, so their range lets the scan skip the files of all earlier orders.
    first, last = incoming.agg(F.min("order_id"), F.max("order_id")).first()
    near = stored.where(F.col("order_id").between(first, last))
    shared = bounded_broadcast(materialize(near.select("order_id").distinct().join(incoming.select("order_id").distinct(), "order_id")))
    again = incoming.join(shared, "order_id", "left_semi").select(*LINE_KEY, "ingested_at")
    met = materialize(near.join(shared, "order_id", "left_semi")
                      .select(*LINE_KEY, F.col("ingested_at").alias("_at"), F.col("ymd").alias("_month")).join(again, LINE_KEY))
    latest = met.groupBy(*LINE_KEY, "ingested_at").agg(F.max("_at").alias("_at"))
    outdated = materialize(latest.where(~F.coalesce(F.expr("_at IS NULL OR ingested_at >= _at"), F.lit(False))).select(*LINE_KEY))
    return incoming.join(bounded_broadcast(outdated), LINE_KEY, "left_anti"), materialize(met.join(outdated, LINE_KEY, "left_anti"))


def finish_merge(spark: SparkSession, table: str) -> None:
    """Forget the months of the last merge, once all that is built on them is written."""
    write_progress(spark, f"{table}_months.json", {})


def upsert_order_lines(spark: SparkSession, location: str, target: str | None = None,
                       days_per_step: int = DAYS_PER_STEP, max_steps: int | None = None) -> DataFrame:
    """Merge order lines into the line table batch by batch of UTC ingestion
    day, in day order, recording the last merged day; a rerun resumes after
    it and re-merging a day changes nothing. Returns the line table."""
    root = target or job_root(spark, "upsert_order_lines")
    table, progress_path = f"{root}/order_lines", f"{root}/_progress.json"
    order_lines = validate_schema(read_table(spark, location, "order_lines", declared=False), "order_lines")
    progress = read_progress(spark, progress_path)
    last = dt.date.fromisoformat(progress["last_day"]) if progress.get("last_day") else None
    for i, days in enumerate(_steps(_ingest_days(order_lines), last, days_per_step)):
        if max_steps is not None and i >= max_steps:
            break
        merge_lines(spark, _batch(order_lines, days), table)
        finish_merge(spark, table)
        write_progress(spark, progress_path, {"last_day": days[-1].isoformat()})
    return conform(read_mart(spark, table), R.LINE_COLUMNS)


def incremental_marts_refresh(spark: SparkSession, location: str, target: str | None = None,
                              days_per_step: int = DAYS_PER_STEP, max_steps: int | None = None) -> DataFrame:
    """After each ingestion-day batch is merged into the line table, rewrite
    only the months of the sales overview mart whose lines changed. The
    last finished batch is recorded; a rerun resumes after it. Returns the
    mart, which equals a full rebuild over all order lines."""
    root = target or job_root(spark, "incremental_marts_refresh")
    table, mart, progress_path = f"{root}/order_lines", f"{root}/sales_overview", f"{root}/_progress.json"
    order_lines = validate_schema(read_table(spark, location, "order_lines", declared=False), "order_lines")
    products, stores = read_table(spark, location, "products"), read_table(spark, location, "stores")
    progress = read_progress(spark, progress_path)
    last = dt.date.fromisoformat(progress["last_day"]) if progress.get("last_day") else None
    for i, days in enumerate(_steps(_ingest_days(order_lines), last, days_per_step)):
        if max_steps is not None and i >= max_steps:
            break
        months = merge_lines(spark, _batch(order_lines, days), table)
        if months:
            lines = read_mart(spark, table).where(in_months(months))
            write_months(conform(S.sales_overview(lines, products, stores), R.SALES_OVERVIEW_COLUMNS), mart, months)
        finish_merge(spark, table)
        write_progress(spark, progress_path, {"last_day": days[-1].isoformat()})
    return conform(read_mart(spark, mart), R.SALES_OVERVIEW_COLUMNS)


# -------------------------------------------------------- mart refreshes

def refresh_sales_overview_mart(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Rebuild the sales overview mart and the calendar from first to last
    order date, each replacing its earlier version. Returns the mart as
    written."""
    root = target or job_root(spark, "refresh_sales_overview_mart")
    order_lines, products, stores = (read_table(spark, location, n) for n in ("order_lines", "products", "stores"))
    lines = L.latest_lines(order_lines)
    replace_table(conform(S.sales_overview(lines, products, stores), R.SALES_OVERVIEW_COLUMNS),
                  f"{root}/sales_overview")
    replace_table(conform(CAL.calendar_from_sales(lines), R.CALENDAR_COLUMNS), f"{root}/calendar")
    return conform(read_mart(spark, f"{root}/sales_overview"), R.SALES_OVERVIEW_COLUMNS)


def churn_report_job(spark: SparkSession, location: str, target: str | None = None,
                     as_of_month=R.AS_OF_MONTH) -> DataFrame:
    """Churn report for one as-of month: the activity grid, per-customer
    segments, spend positions, the 1st/99th percentile spend and the segment
    summary, each saved under ``<target>/<table>/as_of_month=<month>``. The
    summary is written last and marks the report as finished: a finished one
    is never overwritten, one that stopped midway can be run again. Returns
    the summary."""
    root = target or job_root(spark, "churn_report_job")
    month = as_of_month.replace(day=1) if isinstance(as_of_month, dt.date) else dt.date.fromisoformat(as_of_month)
    part = f"as_of_month={month.isoformat()}"
    paths = {t: f"{root}/{t}/{part}" for t in ("customer_activity", "churn_segments", "spend_ranking",
                                                "spend_percentiles", "churn_analysis")}
    if table_exists(spark, paths["churn_analysis"]):
        raise FileExistsError(f"a churn report for {month} already exists: {paths['churn_analysis']}")
    customers, products = read_table(spark, location, "customers"), read_table(spark, location, "products")
    lines = materialize(L.latest_lines(read_table(spark, location, "order_lines")))
    sales = L.priced_lines(lines, products)
    segments = materialize(RT.customer_segments(lines, sales, customers, month))
    replace_table(conform(RT.customer_activity(sales, customers, month), R.ACTIVITY_COLUMNS), paths["customer_activity"])
    replace_table(conform(segments, R.SEGMENTS_COLUMNS), paths["churn_segments"])
    ranking = materialize(C.customer_spend_ranking(sales))
    replace_table(conform(ranking, R.SPEND_RANKING_COLUMNS), paths["spend_ranking"])
    n = F.col("total_count")
    pct = ranking.agg(
        F.max(F.when(F.col("order_num") == C._position(n, 0.01), F.col("total_revenue"))).alias("q1"),
        F.max(F.when(F.col("order_num") == C._position(n, 0.99), F.col("total_revenue"))).alias("q3"))
    replace_table(conform(pct, R.PERCENTILE_COLUMNS), paths["spend_percentiles"])
    replace_table(conform(RT.churn_analysis(segments), R.CHURN_COLUMNS), paths["churn_analysis"])
    return conform(read_mart(spark, paths["churn_analysis"]), R.CHURN_COLUMNS)


def cohort_report_job(spark: SparkSession, location: str, target: str | None = None,
                      end=None, start=dt.date(2016, 1, 1)) -> DataFrame:
    """Cohort report: the typed calendar table (created if missing; only days
    not yet present are added, so a rerun adds none), monthly active
    customers and the cohort grid (both replaced). ``end`` defaults to the
    last order date. Returns the cohort grid."""
    root = target or job_root(spark, "cohort_report_job")
    customers = read_table(spark, location, "customers")
    lines = L.latest_lines(read_table(spark, location, "order_lines"))
    if end is None:
        end = lines.agg(F.max("order_date")).first()[0] or start
    cal_path = f"{root}/calendar"
    days = conform(CAL.calendar_range(spark, start, end), R.CALENDAR_RANGE_COLUMNS)
    if table_exists(spark, cal_path):
        have = read_mart(spark, cal_path).select("ymd")
        days = days.join(have, "ymd", "left_anti")
    write_mart(days, cal_path, mode="append")
    replace_table(conform(RT.monthly_active_customers(lines, customers), R.MAC_COLUMNS),
                  f"{root}/monthly_active_customers")
    replace_table(conform(RT.cohort_analysis(lines, customers), R.COHORT_COLUMNS), f"{root}/cohort_analysis")
    return conform(read_mart(spark, f"{root}/cohort_analysis"), R.COHORT_COLUMNS)


def profit_report_job(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The profit report set: saves the monthly profit table last (failing if it
    exists, so a set that stopped midway can be run again) and beside it cumulative growth, high-growth months, both
    subcategory pair rankings, top products per country, store efficiency
    and local-currency top products (rates on date and currency),
    demographics, purchase summary and orders by year. Returns the monthly
    profit table."""
    root = target or job_root(spark, "profit_report_job")
    t = {n: read_table(spark, location, n) for n in ("order_lines", "products", "customers", "stores", "fx_rates")}
    monthly_path = f"{root}/monthly_profits"
    if table_exists(spark, monthly_path):
        raise FileExistsError(f"{monthly_path} already exists")
    # All reports start from one saved copy of the current lines; prices join from the small product table.
    lines = materialize(L.latest_lines(t["order_lines"]))
    sales = L.priced_lines(lines, t["products"])
    outputs = {
        "cumulative_profit_growth": conform(S.cumulative_profit_growth(sales), R.GROWTH_COLUMNS),
        "high_growth_months": conform(S.high_growth_months(sales), R.GROWTH_COLUMNS),
        "subcategory_pairs_lines": conform(P.subcategory_pairs_lines(sales), R.PAIRS_COLUMNS),
        "subcategory_pairs_orders": conform(P.subcategory_pairs_orders(sales), R.PAIRS_COLUMNS),
        "top_products_by_country": conform(P.top_products_by_country(sales, t["customers"], t["products"]),
                                           R.TOP_PRODUCTS_COLUMNS),
        "store_efficiency": conform(CUR.store_efficiency(sales, t["stores"], t["fx_rates"], "date_currency"),
                                    R.STORE_EFFICIENCY_COLUMNS),
        "top_products_local_currency": conform(CUR.top_products_local_currency(
            sales, t["customers"], t["products"], t["fx_rates"], "date_currency"), R.TOP_PRODUCTS_COLUMNS),
        "user_demographics_counts": conform(C.customer_demographics(t["customers"], R.AS_OF_DAY),
                                            R.DEMOGRAPHICS_COLUMNS),
        "customer_purchase_summary": conform(C.customer_purchase_summary(lines, t["customers"]),
                                             R.PURCHASE_SUMMARY_COLUMNS),
    }
    years = R.PIVOT_YEARS
    outputs["orders_by_year"] = conform(S.orders_by_year(lines, t["customers"], years),
                                        "country string, " + ", ".join(f"num_orders_{y} bigint" for y in years))
    for name, df in outputs.items():
        replace_table(df, f"{root}/{name}")
    replace_table(conform(S.monthly_profit(sales), R.MONTHLY_PROFIT_COLUMNS), monthly_path)
    return conform(read_mart(spark, monthly_path), R.MONTHLY_PROFIT_COLUMNS)


def nightly_marts_refresh(spark: SparkSession, location: str, target: str | None = None,
                          as_of_month=R.AS_OF_MONTH, stop_after: int | None = None) -> DataFrame:
    """Rebuild every mart in dependency order, resuming after a failure.

    Steps: current line versions, clean lines and quarantine (ingest), priced
    lines, sales overview, monthly profit, churn segments and summary,
    monthly active customers and cohorts, calendar. The marts read the
    current versions that the first step writes, so they equal the reports
    of the same name and the raw export is deduplicated once. Each
    finished step is recorded with the state of the raw tables; a rerun after a
    failure skips recorded steps, unless a raw table or ``as_of_month`` has
    changed since, when it starts again. When the last step is done the record
    is cleared, so the next night rebuilds everything. ``stop_after`` ends the run after that many new
    steps (to exercise resuming). Returns one row per step with its table
    and row count.
    """
    root = target or job_root(spark, "nightly_marts_refresh")
    progress_path = f"{root}/_progress.json"
    products, customers, stores, order_lines = (read_table(spark, location, n) for n in ("products", "customers", "stores", "order_lines"))
    state = f"{input_state(products, customers, stores, order_lines)} {as_of_month}"
    progress = read_progress(spark, progress_path)
    done = progress.get("done", []) if progress.get("state") == state else []

    def current():
        return read_mart(spark, f"{root}/current_order_lines")

    def save_current():
        lines = validate_schema(read_table(spark, location, "order_lines", declared=False), "order_lines")
        replace_table(conform(L.latest_lines(lines), R.LINE_COLUMNS), f"{root}/current_order_lines")

    def clean():
        tables = {n: validate_schema(read_table(spark, location, n, declared=False), n) for n in ("customers", "products", "stores")}
        _ingest(spark, current(), tables, f"{root}/ingest")

    def priced_lines():
        return read_mart(spark, f"{root}/sales_lines")

    steps = [
        ("current_order_lines", save_current),
        ("clean_order_lines", clean),
        ("sales_lines", lambda: replace_table(conform(L.priced_lines(current(), products), R.SALES_LINES_COLUMNS),
                                              f"{root}/sales_lines", partition_by=["ymd"])),
        ("sales_overview", lambda: replace_table(conform(S.sales_overview(current(), products, stores),
                                                         R.SALES_OVERVIEW_COLUMNS), f"{root}/sales_overview")),
        ("monthly_profits", lambda: replace_table(conform(S.monthly_profit(priced_lines()),
                                                          R.MONTHLY_PROFIT_COLUMNS), f"{root}/monthly_profits")),
        ("churn_segments", lambda: replace_table(conform(RT.customer_segments(
            current(), priced_lines(), customers, as_of_month), R.SEGMENTS_COLUMNS), f"{root}/churn_segments")),
        ("churn_analysis", lambda: replace_table(conform(RT.churn_analysis(
            read_mart(spark, f"{root}/churn_segments")), R.CHURN_COLUMNS), f"{root}/churn_analysis")),
        ("monthly_active_customers", lambda: replace_table(conform(RT.monthly_active_customers(
            current(), customers), R.MAC_COLUMNS), f"{root}/monthly_active_customers")),
        ("cohort_analysis", lambda: replace_table(conform(RT.cohort_analysis(current(), customers),
                                                          R.COHORT_COLUMNS), f"{root}/cohort_analysis")),
        ("calendar", lambda: replace_table(conform(CAL.calendar_from_sales(current()), R.CALENDAR_COLUMNS),
                                           f"{root}/calendar")),
    ]
    ran = 0
    for name, run in steps:
        if name in done:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        run()
        done.append(name)
        write_progress(spark, progress_path, {"state": state, "done": done})
        ran += 1
    if len(done) == len(steps):
        write_progress(spark, progress_path, {})
    tables = {"clean_order_lines": f"{root}/ingest/clean_order_lines"}
    rows = []
    for name, _ in steps:
        if name in done:
            path = tables.get(name, f"{root}/{name}")
            rows.append((name, path, read_mart(spark, path).count()))
    return spark.createDataFrame(rows, "step string, table_path string, row_count bigint")
