"""Cheaper estimates of the exact reports, for refreshes at scale."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, month_start
from retail_analytics.operators.retention import known_customers


def approx_monthly_active_customers(lines: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known customers per month (HyperLogLog++ with
    relative standard deviation ``rsd``); the sketch merges map-side, so no
    distinct set is ever shuffled."""
    known = known_customers(lines.select("customer_id", month_start(F.col("order_date")).alias("ymd")), customers)
    return known.groupBy("ymd").agg(
        F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).alias("approx_unique_customers"))


def approx_spend_percentiles(sales: DataFrame, lower=0.01, upper=0.99, accuracy: int = 10_000) -> DataFrame:
    """Lifetime revenue per customer at two percentiles, each a real customer
    value within ``1 / accuracy`` of the requested rank; one row."""
    spend = sales.groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))
    return spend.agg(F.percentile_approx("total_revenue", lower, accuracy).alias("q1"),
                     F.percentile_approx("total_revenue", upper, accuracy).alias("q3"))


def approx_sales_overview(sales: DataFrame, stores: DataFrame, precision: int = 12) -> DataFrame:
    """The dashboard mart with distinct orders estimated by HyperLogLog sketches
    of 2**``precision`` registers, which stay a few bytes long for small groups."""
    located = sales.join(bounded_broadcast(stores.select("store_id", "country", "state")), "store_id")
    return (located.groupBy("ymd", "product_name", "country", "state", "category", "subcategory")
            .agg(F.sum("profit").alias("total_profit"), F.sum("revenue").alias("total_revenue"),
                 F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", precision)), F.lit(1)).alias("approx_orders")))


def line_sample_filter(fraction: float, seed: int) -> F.Column:
    """True for a line kept by a reproducible Bernoulli sample.

    The draw is a hash of the seed and the line key mapped to [0, 1), so it
    does not depend on partitioning or row order, and every version of a
    line gets the same draw: the filter can run before the latest-version
    step and shrink everything after it.
    """
    h = F.xxhash64(F.lit(seed), F.col("order_id"), F.col("line_item"))
    unit = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def approx_top_products_by_units(lines: DataFrame, products: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units.

    One aggregation pass over the lines yields units per product (partial
    sums map-side); the total is a window over that product-level table,
    which is bounded by the number of product ids. The unit counts are exact,
    which is within any estimate's error bound.
    """
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("approx_units"))
    total = F.sum("approx_units").over(Window.partitionBy())
    heavy = units.withColumn("_total", total).where(F.col("approx_units") >= F.col("_total") * F.lit(Decimal(str(share))))
    names = bounded_broadcast(products.select("product_id", "product_name"))
    return heavy.join(names, "product_id", "left").select("product_id", "product_name", "approx_units")
