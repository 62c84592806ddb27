"""What each customer is expected to spend in the months ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast
from retail_analytics.functions.dates import as_date
from retail_analytics.session import materialize

USUAL_SHARE = 0.99  # of customers, by orders, from whom the spread of buying rates is learned
PRIOR_ORDERS = 10  # orders of average value that count beside a customer's own, as values differ more by chance than by customer


def _month_later(month: dt.date, months: int) -> dt.date:
    years, rest = divmod(month.month - 1 + months, 12)
    return dt.date(month.year + years, rest + 1, 1)


def _expected(customers: DataFrame, orders: DataFrame, start: dt.date, end: dt.date, horizon: int) -> DataFrame:
    """``expected`` revenue over ``horizon`` average months of each of ``customers`` with an order before ``end``.

    Customers buy at random, each at a rate of their own; the rates follow a
    gamma distribution, whose mean and spread come from all customers, also
    those without an order. A customer's rate is then (shape + orders) /
    (scale + months), so that a few orders by chance count little. Order values
    are drawn to the average likewise. The tables don't tell since when someone is
    a customer, so all have had the months from ``start`` to buy.
    """
    past = orders.where(F.col("order_date") < as_date(end)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("double").alias("revenue"))
    histories = materialize(customers.select("customer_id").join(past, "customer_id", "left").fillna(0, ["orders", "revenue"]))
    months = max((end - start).days / 30.4, 1.0)
    most = histories.agg(F.percentile_approx("orders", USUAL_SHARE)).first()[0]
    usual = histories.where(F.col("orders") <= F.lit(most)).agg(F.avg("orders"), F.var_pop("orders")).first()
    average = histories.agg(F.sum("revenue") / F.nullif(F.sum("orders"), F.lit(0))).first()[0] or 0.0
    mean, variance = (x or 0.0 for x in usual)
    # Beyond the chance of a shared rate, the spread of order counts is that of the rates.
    scale = months * mean / max(variance - mean, 1e-3 * mean, 1e-9)
    rate = (scale * mean / months + F.col("orders")) / (scale + months)
    value = (PRIOR_ORDERS * average + F.col("revenue")) / (PRIOR_ORDERS + F.col("orders"))
    return histories.where("orders > 0").select("customer_id", (horizon * rate * value).alias("expected"))


def customer_value(lines: DataFrame, products: DataFrame, customers: DataFrame, as_of_month: dt.date, horizon: int = 6) -> DataFrame:
    """``expected_revenue`` of each known customer in the ``horizon`` months after ``as_of_month``.

    The forecast for average months is scaled by how the same forecast, made one
    year earlier, compares with what its customers then brought; that covers the
    season and customers who stop buying. Nothing after ``as_of_month`` is used.
    """
    end, earlier = _month_later(as_of_month, 1), _month_later(as_of_month, -11)
    until = _month_later(earlier, horizon)
    prices = bounded_broadcast(products.select("product_id", "unit_price_usd"))
    revenue = F.coalesce(F.col("unit_price_usd") * F.col("quantity"), F.lit(0))
    known = lines.where(F.col("order_date") < as_date(end)).join(prices, "product_id", "left")
    orders = materialize(known.groupBy("customer_id", "order_id", "order_date").agg(F.sum(revenue).alias("revenue"))
                         .join(customers.select("customer_id"), "customer_id", "left_semi"))
    start = orders.agg(F.min("order_date")).first()[0] or as_of_month
    then = _expected(customers, orders, start, earlier, horizon)
    brought = orders.where((F.col("order_date") >= as_date(earlier)) & (F.col("order_date") < as_date(min(until, end)))).groupBy("customer_id").agg(
        F.sum("revenue").cast("double").alias("brought"))
    totals = then.join(brought, "customer_id", "left").agg(F.sum("brought"), F.sum("expected")).first()
    factor = totals[0] / totals[1] if totals[0] and totals[1] else 1.0
    return _expected(customers, orders, start, end, horizon).select("customer_id", (F.col("expected") * factor).alias("expected_revenue"))
