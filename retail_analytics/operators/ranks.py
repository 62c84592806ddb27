"""Customers by spend rank over time: how many there are, buy, and rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, month_start
from retail_analytics.operators.customers import spend_percentiles
from retail_analytics.session import materialize

RANKS = ["low", "mid", "high"]


def rank_activity(lines: DataFrame, products: DataFrame, customers: DataFrame, lower=0.01, upper=0.99) -> DataFrame:
    """Per month, spend rank, gender and country: customers so far, those who
    bought in the month, their share, and those whose rank rose in it.

    A customer counts from the month of their first line on. Their rank follows
    from the revenue they have brought up to the month's end: ``low`` under the
    lifetime revenue at position ``lower`` of all customers, ``high`` above that
    at ``upper``, else ``mid``.

    A customer's rank can only change in a month in which they buy, so each
    such month gives at most two entries, leaving the old rank and joining the
    new one. Summed over time per rank, gender and country they give the size of
    each group; months without customers' entries are filled in for groups, never
    for customers.
    """
    prices = bounded_broadcast(products.select("product_id", "unit_price_usd"))
    revenue = F.col("unit_price_usd") * F.col("quantity")
    months = materialize(lines.join(prices, "product_id", "left").groupBy("customer_id", month_start(F.col("order_date")).alias("month")).agg(
        F.coalesce(F.sum(revenue), F.lit(0)).alias("revenue"), F.max(F.col("unit_price_usd").isNotNull()).alias("has_sales")))
    bounds = spend_percentiles(months.where("has_sales"), lower, upper).first()
    last_month = months.agg(F.max("month")).first()[0]

    by_month = Window.partitionBy("customer_id").orderBy("month")
    spent = F.sum("revenue").over(by_month)
    rank = F.when(spent < F.lit(bounds["q1"]), 0).when(spent > F.lit(bounds["q3"]), 2).otherwise(1)
    ranked = months.select("customer_id", "month", rank.alias("rank")).withColumn("old", F.lag("rank").over(by_month))
    known = ranked.join(customers.select("customer_id", "gender", "country"), "customer_id")
    moved = F.coalesce(F.col("old") != F.col("rank"), F.lit(True))
    here = F.struct("rank", moved.cast("int").alias("joined"), F.lit(1).alias("active"), F.coalesce(F.col("rank") > F.col("old"), F.lit(False)).cast("int").alias("up"))
    left = F.struct(F.col("old").alias("rank"), F.lit(-1).alias("joined"), F.lit(0).alias("active"), F.lit(0).alias("up"))
    entries = known.select("month", "gender", "country", F.explode(F.when(F.col("old") != F.col("rank"), F.array(here, left)).otherwise(F.array(here))).alias("e"))
    groups = entries.groupBy("month", "gender", "country", "e.rank").agg(*[F.sum(f"e.{c}").alias(c) for c in ("joined", "active", "up")])

    in_group = Window.partitionBy("rank", "gender", "country").orderBy("month")
    sizes = groups.withColumn("size", F.sum("joined").over(in_group)).withColumn(
        "until", F.coalesce(F.add_months(F.lead("month").over(in_group), -1), F.lit(last_month)))
    filled = sizes.where("size > 0").withColumn("shown", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    entered = F.col("shown") == F.col("month")
    active = F.when(entered, F.col("active")).otherwise(0)
    return filled.select(
        F.col("shown").alias("month"), F.element_at(F.array(*map(F.lit, RANKS)), F.col("rank") + 1).alias("spend_rank"), "gender", "country",
        F.col("size").alias("num_customers"), active.alias("num_active"), (active / F.col("size")).alias("active_rate"),
        F.when(entered, F.col("up")).otherwise(0).alias("num_rank_ups"))
