"""Daily date dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.functions.dates import as_date


def _attributes(ymd: Column) -> dict[str, Column]:
    return {
        "day": F.dayofmonth(ymd),
        "month": F.month(ymd),
        "month_name": F.date_format(ymd, "MMMM"),
        "week": F.weekofyear(ymd),
        "weekday_name": F.date_format(ymd, "EEEE"),
        "year": F.year(ymd),
        "is_weekend": F.dayofweek(ymd).isin(1, 7),
    }


def calendar_from_sales(lines: DataFrame) -> DataFrame:
    """One row per day from the first to the last order date, both included.

    ``weekday`` runs from Sunday = 1 to Saturday = 7; ``week`` is the ISO
    week while ``year`` is the calendar year (2021-01-03 is week 53 of year
    2021). Empty input gives no rows. The bounds are one aggregate; the
    days come from one generated sequence, bounded by the calendar span.
    """
    bounds = lines.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("ymd"))
    return days.withColumns(_attributes(F.col("ymd"))).withColumn("weekday", F.dayofweek("ymd")).select(
        "ymd", "day", "is_weekend", "month", "month_name", "week", "weekday", "weekday_name", "year")


def calendar_range(spark: SparkSession, start="2016-01-01", end=None) -> DataFrame:
    """One row per day from ``start`` to ``end`` (today when omitted), with
    ``weekday`` from Monday = 0 to Sunday = 6. The days are generated as a
    distributed range, so any span works."""
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = (dt.date.fromisoformat(end) if isinstance(end, str) else end) if end is not None else dt.date.today()
    if lo > hi:
        raise ValueError(f"calendar start {lo} is after its end {hi}")
    n = (hi - lo).days + 1
    days = spark.range(n).select(F.date_add(as_date(lo), F.col("id").cast("int")).alias("ymd"))
    return days.withColumns(_attributes(F.col("ymd"))).withColumn("weekday", F.weekday("ymd")).select(
        "ymd", "year", "month", "day", "week", "weekday", "month_name", "weekday_name", "is_weekend")
