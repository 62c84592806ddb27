"""Who the customers are and how much they buy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions import age_group, bounded_broadcast, completed_years
from retail_analytics.functions.dates import as_date
from retail_analytics.functions.positions import global_positions
from retail_analytics.session import materialize


def customer_demographics(customers: DataFrame, as_of) -> DataFrame:
    """Customers by age band at ``as_of``, gender, country and state, buyers
    or not. A null or future birthday falls in the lowest band."""
    age = completed_years(F.col("birthday"), as_date(as_of))
    return (customers.groupBy(age_group(age).alias("age_group"), "gender", "country", "state")
            .agg(F.count(F.lit(1)).alias("num_users")))


def customer_purchase_summary(lines: DataFrame, customers: DataFrame, start=None, end=None) -> DataFrame:
    """Per buying customer: distinct orders, units, first order date and last
    delivery date, optionally only over orders placed from ``start`` to
    ``end`` (both included). Lines are summed per customer before the join
    to customers."""
    if start is not None:
        lines = lines.where(F.col("order_date") >= as_date(start))
    if end is not None:
        lines = lines.where(F.col("order_date") <= as_date(end))
    per_customer = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("delivery_date").alias("last_delivery_date"))
    dims = customers.select("customer_id", "name", "city", "state", "country")
    return per_customer.join(dims, "customer_id")


def age_band_revenue(sales: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Lifetime revenue, profit and buyers per age band and gender."""
    per_customer = sales.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"),
                                                    F.sum("profit").alias("profit"))
    age = completed_years(F.col("birthday"), as_date(as_of))
    joined = per_customer.join(customers.select("customer_id", "gender", "birthday"), "customer_id")
    return (joined.groupBy(age_group(age).alias("age_group"), "gender")
            .agg(F.count(F.lit(1)).alias("num_buyers"),
                 F.sum("revenue").alias("total_revenue"),
                 F.sum("profit").alias("total_profit")))


def customer_revenue(sales: DataFrame) -> DataFrame:
    """Lifetime revenue per customer id seen on priced lines."""
    return sales.groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))


def customer_spend_ranking(sales: DataFrame) -> DataFrame:
    """Lifetime revenue per customer, its position from the lowest spender
    (ties by customer id) and the number of customers.

    Positions are exact and computed over range partitions of the spend,
    never in one task.
    """
    spend = customer_revenue(sales)
    return global_positions(spend, ["total_revenue", "customer_id"], "order_num", "total_count")


def _position(n: F.Column, fraction) -> F.Column:
    # Exact decimal fraction: floor(100 * 0.29) must be 29, not 28.
    frac = Decimal(str(fraction))
    return F.floor(n.cast("decimal(20,0)") * F.lit(frac)).cast("bigint")


def spend_percentiles(sales: DataFrame, lower=0.01, upper=0.99) -> DataFrame:
    """Lifetime revenue at 1-based positions ``floor(n * lower)`` and
    ``floor(n * upper)`` of customers sorted by revenue then id; null where
    the position is 0. Always one row."""
    ranked = customer_spend_ranking(sales)
    lo = _position(F.col("total_count"), lower)
    hi = _position(F.col("total_count"), upper)
    picked = ranked.where((F.col("order_num") == lo) | (F.col("order_num") == hi))
    # A global aggregate returns one row, with nulls for empty input.
    return picked.agg(F.max(F.when(F.col("order_num") == lo, F.col("total_revenue"))).alias("q1"),
                      F.max(F.when(F.col("order_num") == hi, F.col("total_revenue"))).alias("q3"))


def customer_lifetime_summary(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per buying customer: orders and first purchase over all lines;
    units, revenue and profit over lines with a product (0 without any);
    and the customer's spend position among the output rows."""
    prices = bounded_broadcast(products.select("product_id", "unit_cost_usd", "unit_price_usd"))
    with_prices = lines.join(prices, "product_id", "left")
    has_product = F.col("unit_price_usd").isNotNull()
    per_customer = with_prices.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_buy_date"),
        F.sum(F.when(has_product, F.col("quantity")).otherwise(0)).alias("total_quantity"),
        F.coalesce(F.sum(F.when(has_product, F.col("unit_price_usd") * F.col("quantity"))),
                   F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(has_product, (F.col("unit_price_usd") - F.col("unit_cost_usd"))
                                * F.col("quantity"))), F.lit(0)).alias("total_profit"))
    # One row a customer, from which positions are computed and to which they are joined.
    joined = materialize(per_customer.join(customers.select("customer_id", "name", "country"), "customer_id"))
    return global_positions(joined, ["total_revenue", "customer_id"], "spend_rank")
