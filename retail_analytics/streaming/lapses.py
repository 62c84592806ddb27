"""Alerts about customers who stopped ordering, from the order-line stream.

Each micro-batch is merged into a line table (the latest version of a line
wins), and the days on which customers ordered are kept beside it by month. A
customer is looked at again only if the batch changed their days or if time has
moved past the day on which they lapse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_analytics.functions import conform, month_start
from retail_analytics.plans import jobs as J
from retail_analytics.session import materialize
from retail_analytics.sources.marts import path_exists
from retail_analytics.streaming.live import _run, _source, order_line_stream

LAPSE_COLUMNS = "customer_id bigint, last_order_date date, lapse_date date, return_date date"
DAY_SCHEMA = "customer_id bigint, order_date date, ymd date"
ALERT_SCHEMA = "customer_id bigint, last_order_date date, lapse_date date, batch_id bigint"


def find_lapses(days: DataFrame, last_day, months: int = 3) -> DataFrame:
    """The lapses in ``days`` (distinct ``customer_id`` and ``order_date``) known on ``last_day``.

    A customer lapses ``months`` months after an order day, on the same day of
    the month or its last, if they have not ordered again by then.
    ``return_date`` is their next order day, if there is one.
    """
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    dated = days.select("customer_id", F.col("order_date").alias("last_order_date"), F.add_months("order_date", months).alias("lapse_date"),
                        F.lead("order_date").over(by_day).alias("return_date"))
    return dated.where((F.col("lapse_date") <= F.lit(last_day)) & (F.col("return_date").isNull() | (F.col("return_date") > F.col("lapse_date"))))


def _order_days(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/customer_days"
    return spark.read.schema(DAY_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DAY_SCHEMA)


def stream_lapsed_customers(spark: SparkSession, location: str, target: str | None = None, source: str | None = None,
                            months: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once about each customer who has not ordered for ``months`` months,
    and note when they come back.

    New alerts are appended to the table ``lapse_alerts`` of ``target``, each
    once, also after a restart or when a batch runs again. Late and corrected
    lines can undo, move or split a lapse; an alert already given stays in that
    table, while the returned lapses are those that hold once all lines are read.
    """
    root = target or J.job_root(spark, "stream_lapsed_customers")
    table, alerts, clock = f"{root}/order_lines", f"{root}/lapse_alerts", f"{root}/_last_day.json"

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = J.read_progress(spark, clock)
        again = seen.get("batch_id") == batch_id
        before = seen.get("before") if again else seen.get("last_day")
        # Known from here on if this batch stops halfway and runs again.
        J.write_progress(spark, clock, {**seen, "batch_id": batch_id, "before": before})
        touched = J.merge_lines(spark, batch, table)
        if not touched:
            return J.finish_merge(spark, table)
        old = materialize(_order_days(spark, root).where(J.in_months(touched)))
        lines = spark.read.parquet(table).where(J.in_months(touched))
        J.write_months(conform(lines.select("customer_id", "order_date", month_start(F.col("order_date")).alias("ymd")).distinct(), DAY_SCHEMA),
                       f"{root}/customer_days", touched)
        days = _order_days(spark, root)
        new = days.where(J.in_months(touched))
        last_day = max(days.agg(F.max("order_date")).first()[0] or dt.date.min, dt.date.fromisoformat(before or dt.date.min.isoformat()))
        J.write_progress(spark, clock, {"batch_id": batch_id, "before": before, "last_day": last_day.isoformat()})

        changed = old.exceptAll(new).union(new.exceptAll(old)).select("customer_id").distinct()
        # What a batch changed before it stopped halfway can't be told any more: look at everyone.
        of_changed = days if again else days.join(changed, "customer_id", "left_semi")
        # Other customers can only have lapsed since the day before this batch: later months tell.
        since = F.add_months(F.trunc(F.lit(before).cast("date"), "month"), -months - 1)
        of_others = days.where(F.coalesce(F.col("ymd") >= since, F.lit(before is None))).join(changed, "customer_id", "left_anti")
        lapses = find_lapses(of_changed if again else of_changed.union(of_others), last_day, months).select("customer_id", "last_order_date", "lapse_date")
        if path_exists(spark, alerts):
            given = spark.read.schema(ALERT_SCHEMA).parquet(alerts).where(F.col("batch_id") != batch_id)
            lapses = lapses.join(given, ["customer_id", "last_order_date"], "left_anti")
        lapses.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")
        J.finish_merge(spark, table)

    query = (order_line_stream(spark, source or _source(location), max_files_per_trigger).writeStream
             .option("checkpointLocation", f"{root}/_checkpoints/lapses").foreachBatch(merge).trigger(availableNow=True).start())
    _run(query)
    days = _order_days(spark, root)
    return conform(find_lapses(days, days.agg(F.max("order_date")).first()[0], months), LAPSE_COLUMNS)
