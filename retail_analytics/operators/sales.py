"""Profit and revenue over time, stores and channels.

Inputs named ``sales`` are priced lines (see ``lines.priced_lines``); inputs
named ``lines`` are current lines without prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import (bounded_broadcast, month_start, pct_change,
                                        round_half_away_ratio, safe_ratio)
from retail_analytics.session import materialize


def monthly_profit(sales: DataFrame) -> DataFrame:
    """Total profit per calendar year and month that has sales."""
    return (sales.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.sum("profit").alias("total_profit")))


def _numbered(rows: DataFrame, key: str, names: list[str], prefix: str) -> DataFrame:
    """``rows`` with two numbers that are equal exactly where all ``names`` are:
    the least ``key`` of these rows, and a rank among names that share it."""
    least, rank = f"{prefix}_id", f"{prefix}_rank"
    keyed = rows.withColumn(least, F.min(key).over(Window.partitionBy(*names)))
    return keyed.withColumn(rank, F.dense_rank().over(Window.partitionBy(least).orderBy(*names)))


def sales_overview(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Profit, revenue and distinct orders by month, product name, store
    country and state, category and subcategory: the dashboard mart.

    Products that share a name fall in one row. ``total_orders`` is a
    distinct count, so it cannot be summed across rows. Lines are dealt out
    once, by their row of the mart, with small numbers in place of all names
    and prices; both the distinct orders and the totals are found where they
    arrive. A row holds one month of one product in one state, so no task gets
    much more than its share.
    """
    item, place = ["product_name", "category", "subcategory"], ["country", "state"]
    prices = ["unit_cost_usd", "unit_price_usd"]
    items = _numbered(products.select("product_id", *prices, *item), "product_id", item, "item")
    places = _numbered(stores.select("store_id", *place), "store_id", place, "place")
    item_key, place_key = ["item_id", "item_rank"], ["place_id", "place_rank"]
    row = ["ymd", *item_key, *place_key]
    # An item's products mostly share their prices, so the number of a price is small.
    items = items.withColumn("price_rank", F.dense_rank().over(Window.partitionBy(*item_key).orderBy(*prices)))
    dealt = (lines.join(bounded_broadcast(items.select("product_id", *item_key, "price_rank")), "product_id")
             .join(bounded_broadcast(places.drop(*place)), "store_id")
             .select(month_start(F.col("order_date")).alias("ymd"), *item_key, *place_key, "price_rank", "order_id", "quantity").repartition(*row))
    # Sorted by order, each order counts once: where it differs from the line before. Sorting takes less memory than a hash table of orders.
    before = F.lag("order_id").over(Window.partitionBy(*row).orderBy("order_id"))
    price, units = F.col("unit_price_usd"), F.col("quantity")
    sold = dealt.withColumn("new", F.when(~F.col("order_id").eqNullSafe(before), 1))
    totals = sold.join(bounded_broadcast(items.select(*item_key, "price_rank", *prices).distinct()), [*item_key, "price_rank"]).groupBy(*row).agg(
        F.sum((price - F.col("unit_cost_usd")) * units).alias("total_profit"), F.sum(price * units).alias("total_revenue"),
        F.count("new").alias("total_orders"))
    return (totals.join(bounded_broadcast(items.select(*item_key, *item).distinct()), item_key)
            .join(bounded_broadcast(places.select(*place_key, *place).distinct()), place_key)
            .select("ymd", *item[:1], *place, *item[1:], "total_profit", "total_revenue", "total_orders"))


def product_margins(sales: DataFrame) -> DataFrame:
    """Margin, profit, revenue and distinct orders per product name.

    ``margin`` is total profit over total revenue (a revenue-weighted
    fraction), rounded half away from zero to six places; null when the
    revenue is zero.
    """
    agg = (sales.groupBy("product_name")
           .agg(F.sum("profit").alias("total_profit"),
                F.sum("revenue").alias("total_revenue"),
                F.count_distinct("order_id").alias("total_orders")))
    margin = round_half_away_ratio(F.col("total_profit"), F.col("total_revenue"), 6) / F.lit(1e6)
    return agg.withColumn("margin", margin.cast("double")).select(
        "product_name", "margin", "total_profit", "total_revenue", "total_orders")


def _monthly_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("ymd").alias("month")).agg(F.sum("profit").alias("total_profit"))


def cumulative_profit_growth(sales: DataFrame) -> DataFrame:
    """Running total of monthly profit and its month-on-month growth.

    ``growth_mom`` is the growth of the running total over that of the
    previous month with sales, ``round(cum / prev * 100 - 100)`` computed
    exactly and rounded half away from zero; null for the first month and
    after a zero running total. The window runs over one row per month, so a
    single partition is right here.
    """
    w = Window.orderBy("month")
    cum = (_monthly_totals(sales)
           .withColumn("cumulative_profit", F.sum("total_profit").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_prev", F.lag("cumulative_profit").over(w)))
    growth = round_half_away_ratio((F.col("cumulative_profit") - F.col("_prev")) * 100, F.col("_prev"))
    return cum.select("month", "cumulative_profit", growth.alias("growth_mom"))


def high_growth_months(sales: DataFrame, min_growth_pct: int = 10) -> DataFrame:
    """Months whose running profit grew by at least ``min_growth_pct`` percent
    after rounding (so 9.5% passes a threshold of 10)."""
    return cumulative_profit_growth(sales).where(F.col("growth_mom") >= F.lit(min_growth_pct))


def monthly_profit_growth(sales: DataFrame) -> DataFrame:
    """Growth of each month's own profit over the previous month with sales,
    in percent of the previous month's absolute profit."""
    w = Window.orderBy("month")
    monthly = _monthly_totals(sales).withColumn("_prev", F.lag("total_profit").over(w))
    return monthly.select("month", "total_profit",
                          pct_change(F.col("total_profit"), F.col("_prev")).alias("growth_pct"))


def year_over_year_profit(sales: DataFrame) -> DataFrame:
    """Monthly profit beside the same month one year earlier, with the change
    in percent."""
    monthly = monthly_profit(sales)
    prior = monthly.select((F.col("year") + 1).alias("year"), "month",
                           F.col("total_profit").alias("prior_year_profit"))
    return (monthly.join(prior, ["year", "month"], "left")
            .withColumn("yoy_pct", pct_change(F.col("total_profit"), F.col("prior_year_profit")))
            .select("year", "month", "total_profit", "prior_year_profit", "yoy_pct"))


def store_monthly_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Profit, revenue, units and distinct orders per store and month, with
    the store's location and floor area; lines of unknown stores drop."""
    per_store = (sales.groupBy("store_id", "ymd")
                 .agg(F.sum("profit").alias("total_profit"),
                      F.sum("revenue").alias("total_revenue"),
                      F.sum("quantity").alias("total_quantity"),
                      F.count_distinct("order_id").alias("total_orders")))
    dims = bounded_broadcast(stores.select("store_id", "country", "state", "square_meters"))
    return per_store.join(dims, "store_id")


def online_share_by_month(sales: DataFrame, online_store_id: int = 0) -> DataFrame:
    """Revenue of the online shop and of physical stores per month, and the
    online share of the total."""
    online = F.col("store_id") == F.lit(online_store_id)
    agg = (sales.groupBy("ymd")
           .agg(F.coalesce(F.sum(F.when(online, F.col("revenue"))), F.lit(0)).alias("online_revenue"),
                F.coalesce(F.sum(F.when(~online, F.col("revenue"))), F.lit(0)).alias("store_revenue")))
    share = safe_ratio(F.col("online_revenue"), F.col("online_revenue") + F.col("store_revenue"))
    return agg.withColumn("online_share", share)


def category_monthly_share(sales: DataFrame) -> DataFrame:
    """Revenue and profit per category and month, with the category's share
    of the month's revenue. The share window is per month and holds one row
    per category."""
    agg = (sales.groupBy("ymd", "category")
           .agg(F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit")))
    month_total = F.sum("total_revenue").over(Window.partitionBy("ymd"))
    return agg.withColumn("revenue_share", safe_ratio(F.col("total_revenue"), month_total))


def delivery_lead_times(lines: DataFrame, online_store_id: int = 0) -> DataFrame:
    """Days from order to delivery per order month and channel, over lines
    delivered on or after their order date; lines delivered "before" their
    order are counted apart as inconsistent."""
    days = F.datediff("delivery_date", "order_date")
    valid = F.col("delivery_date").isNotNull() & (F.col("delivery_date") >= F.col("order_date"))
    bad = F.col("delivery_date") < F.col("order_date")
    channel = F.when(F.col("store_id") == F.lit(online_store_id), F.lit("online")).otherwise(F.lit("store"))
    agg = (lines.where(F.col("delivery_date").isNotNull())
           .groupBy(month_start(F.col("order_date")).alias("ymd"), channel.alias("channel"))
           .agg(F.count(F.when(valid, 1)).alias("num_lines"),
                F.avg(F.when(valid, days)).alias("avg_days"),
                F.max(F.when(valid, days)).alias("max_days"),
                F.count(F.when(bad, 1)).alias("num_inconsistent")))
    return agg.where(F.col("num_lines") > 0)


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders by number of lines, with mean and greatest units per order.

    Both steps are aggregations with map-side partial results, so even an
    order holding a large share of all lines is split across tasks.
    """
    orders = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("num_lines"),
                                           F.sum("quantity").alias("units"))
    return (orders.groupBy("num_lines")
            .agg(F.count(F.lit(1)).alias("num_orders"),
                 F.avg("units").alias("avg_units"),
                 F.max("units").alias("max_units")))


def orders_by_year(lines: DataFrame, customers: DataFrame, years: list[int]) -> DataFrame:
    """Distinct orders per customer country, one ``num_orders_<year>`` column
    per year in ``years``; empty cells are 0 and a country whose lines all
    fall outside the years keeps a row of zeros.

    Lines are reduced to distinct (customer, year, order) before the join to
    customers; the pivot has fixed values, so it needs no extra job.
    """
    keyed = lines.select("customer_id", F.year("order_date").alias("year"), "order_id").distinct()
    joined = keyed.join(customers.select("customer_id", "country"), "customer_id")
    wanted = F.col("year").isin(*years) if years else F.lit(False)
    marked = joined.withColumn("year", F.when(wanted, F.col("year")))
    pivoted = marked.groupBy("country").pivot("year", list(years)).agg(F.count_distinct("order_id"))
    renamed = pivoted.select("country", *[F.coalesce(F.col(str(y)), F.lit(0)).alias(f"num_orders_{y}")
                                          for y in years])
    return renamed


def orders_by_every_year(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders_by_year`` for all years in which anyone ordered, in order.

    Lines are read once: they are counted per country and year, and that small
    table names the columns and fills them. Its years are bounded by the
    calendar. Lines of unknown customers add years but no orders.
    """
    keyed = lines.select("customer_id", F.year("order_date").alias("year"), "order_id").distinct()
    known = customers.select("customer_id", "country", F.lit(True).alias("known"))
    counts = materialize(keyed.join(known, "customer_id", "left").groupBy("known", "country", "year").agg(
        F.count_distinct("order_id").alias("num_orders")))
    years = sorted(r["year"] for r in counts.select("year").where("year IS NOT NULL").distinct().collect())
    sums = [F.sum(F.when(F.col("year") == y, F.col("num_orders")).otherwise(0)).alias(f"num_orders_{y}") for y in years]
    rows = counts.where("known").groupBy("country")
    return rows.agg(*sums) if sums else counts.where("known").select("country").distinct()
