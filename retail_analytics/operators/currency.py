"""Conversion of USD amounts into the currencies customers paid in.

Rates are matched to a line in one of two ways (``fx_on``):

- ``"date"``: every rate row of the order date, whatever its currency, as
  the original report joins; a line then repeats once per rate row and its
  converted amounts add rates of different currencies together.
- ``"date_currency"``: the rate rows of the order date whose currency is the
  line's trimmed, upper-cased currency code.

Either way a line without a matching rate drops out, and a repeated rate row
repeats the line. Sums over matched rows are computed from per-date (or
per-date-and-currency) rate totals, which is exact and keeps one row per
line instead of one per matched rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, normalize_currency
from retail_analytics.operators.products import top_products

FX_MODES = ("date", "date_currency")


def _check_mode(fx_on: str) -> None:
    if fx_on not in FX_MODES:
        raise ValueError(f"fx_on must be one of {FX_MODES}, not {fx_on!r}")


def _match_keys(fx_on: str) -> tuple[list[str], list]:
    if fx_on == "date":
        return ["_date"], [F.col("order_date").alias("_date")]
    return ["_date", "_currency"], [F.col("order_date").alias("_date"),
                                    normalize_currency(F.col("currency_code")).alias("_currency")]


def rate_totals(rates: DataFrame, fx_on: str) -> DataFrame:
    """Per match key: number of rate rows and the sum of their rates."""
    _check_mode(fx_on)
    keys = ["date"] if fx_on == "date" else ["date", "currency"]
    totals = (rates.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n_rates"), F.sum("exchange_rate").alias("_rate_sum")))
    return totals.withColumnsRenamed({"date": "_date", "currency": "_currency"})


def with_rate_totals(sales: DataFrame, rates: DataFrame, fx_on: str) -> DataFrame:
    """Lines with the count and sum of their matching rate rows; lines with no
    match drop. The rate table is bounded by days times currencies."""
    keys, exprs = _match_keys(fx_on)
    keyed = sales.select("*", *exprs)
    return keyed.join(bounded_broadcast(rate_totals(rates, fx_on)), keys).drop(*keys)


def local_currency_profit(sales: DataFrame, rates: DataFrame, fx_on: str) -> DataFrame:
    """One row per line and matched rate row, with the rate's currency and
    ``profit_local = profit * exchange_rate``, exact."""
    _check_mode(fx_on)
    r = rates.select(F.col("date").alias("_date"), F.col("currency"), F.col("exchange_rate"))
    if fx_on == "date":
        cond = [F.col("order_date") == F.col("_date")]
    else:
        cond = [F.col("order_date") == F.col("_date"),
                normalize_currency(F.col("currency_code")) == F.col("currency")]
    joined = sales.join(bounded_broadcast(r), cond)
    return joined.withColumn("profit_local", F.col("profit") * F.col("exchange_rate")).drop("_date")


def store_efficiency(sales: DataFrame, stores: DataFrame, rates: DataFrame, fx_on: str,
                     n: int = 10) -> DataFrame:
    """Stores ranked by converted profit per square metre, first ``n`` rows.

    ``T`` sums profit times rate over matched rows, ``R = T / square_meters``
    (null for a null or zero area, ranked last). Ties share a rank; rows
    are taken by rank, then store id. Both measures are rounded half away
    from zero to whole units after ranking on the unrounded ratio. When
    ``fx_on="date"`` amounts of several currencies are added together.
    """
    matched = with_rate_totals(sales, rates, fx_on)
    per_store = matched.groupBy("store_id").agg(
        F.sum(F.col("profit") * F.col("_rate_sum")).alias("_t"))
    dims = bounded_broadcast(stores.select("store_id", "country", "state", "square_meters"))
    joined = per_store.join(dims, "store_id")
    area = F.col("square_meters")
    ratio = F.when(area.isNull() | (area == 0), F.lit(None)).otherwise(
        F.col("_t").cast("decimal(28,6)") / area.cast("decimal(10,0)"))
    ranked = joined.withColumn("_r", ratio).withColumn(
        "rank_store", F.rank().over(Window.orderBy(F.col("_r").desc_nulls_last())))
    top = ranked.orderBy("rank_store", "store_id").limit(n)
    return top.select("store_id", "country", "state", "square_meters",
                      F.round("_t", 0).alias("total_profit_local_currency"),
                      F.round("_r", 0).alias("profit_per_square_meter"), "rank_store")


def top_products_local_currency(sales: DataFrame, customers: DataFrame, products: DataFrame,
                                rates: DataFrame, fx_on: str, k: int = 2) -> DataFrame:
    """Top ``k`` products per customer country over lines matched to rates.

    With ``"date"`` the measure is USD profit summed over matched rows (the
    original ranking); with ``"date_currency"`` it is profit converted at
    each line's own rate, currencies added as they are.
    """
    matched = with_rate_totals(sales, rates, fx_on)
    if fx_on == "date":
        measure = F.col("profit") * F.col("_n_rates")
    else:
        measure = F.col("profit") * F.col("_rate_sum")
    per_pair = matched.groupBy("customer_id", "product_id").agg(F.sum(measure).alias("measure"))
    return top_products(per_pair, customers, products, k)


def monthly_profit_local_currency(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Profit per month and payment currency, in USD and converted at the
    line's order-date rate; a repeated rate row counts once."""
    distinct_rates = rates.select(F.col("date").alias("_date"), F.col("currency"),
                                  "exchange_rate").distinct()
    keyed = sales.withColumn("currency", normalize_currency(F.col("currency_code")))
    joined = keyed.join(bounded_broadcast(distinct_rates),
                        (F.col("order_date") == F.col("_date")) & (keyed["currency"] == distinct_rates["currency"]))
    joined = joined.drop(distinct_rates["currency"])
    return (joined.groupBy("ymd", "currency")
            .agg(F.sum("profit").alias("total_profit_usd"),
                 F.sum(F.col("profit") * F.col("exchange_rate")).alias("total_profit_local"),
                 F.count(F.lit(1)).alias("num_lines")))


def fx_rate_gaps(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """(order date, currency) pairs used by lines that have no rate row."""
    used = (lines.select("order_date", normalize_currency(F.col("currency_code")).alias("currency"))
            .where(F.col("currency").isNotNull())
            .groupBy("order_date", "currency").agg(F.count(F.lit(1)).alias("num_lines")))
    known = rates.select(F.col("date").alias("order_date"), "currency").distinct()
    return used.join(bounded_broadcast(known), ["order_date", "currency"], "left_anti")


def country_monthly_revenue_local(sales: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue per month, customer country and paying currency, in USD and
    converted at each line's own currency and order-date rate.

    Lines are summed per customer before the customer join, so the join
    moves one row per customer, month and currency.
    """
    matched = with_rate_totals(sales.withColumn("currency", normalize_currency(F.col("currency_code"))),
                               rates, "date_currency")
    per_customer = matched.groupBy("customer_id", "ymd", "currency").agg(
        F.sum(F.col("revenue") * F.col("_n_rates")).alias("revenue_usd"),
        F.sum(F.col("revenue") * F.col("_rate_sum")).alias("revenue_local"),
        F.sum("_n_rates").alias("num_lines"))
    return (per_customer.join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("ymd", "country", "currency")
            .agg(F.sum("revenue_usd").alias("revenue_usd"),
                 F.sum("revenue_local").alias("revenue_local"),
                 F.sum("num_lines").alias("num_lines")))


def last_known_rates(rates: DataFrame, last_day) -> DataFrame:
    """Per currency and day, up to ``last_day``, the latest rate known by then and its date.

    The gaps between rates are filled, so that lines can be matched by equality.
    The result has at most one row per currency and day.
    """
    by_date = Window.partitionBy("currency").orderBy("date")
    known = rates.groupBy("currency", "date").agg(F.max("exchange_rate").alias("exchange_rate"))
    until = F.greatest("date", F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), F.lit(last_day)))
    return known.withColumn("until", until).select(
        "currency", F.explode(F.sequence("date", "until")).alias("order_date"), F.col("date").alias("rate_date"), "exchange_rate")


def profit_last_known_rate(sales: DataFrame, rates: DataFrame, last_day) -> DataFrame:
    """Each line's profit at the last rate of its currency known on its order
    date; null where none was known. No line is dropped. ``last_day`` is the
    last order date, or any later day."""
    filled = bounded_broadcast(last_known_rates(rates, last_day), by_rows=True)
    coded = sales.withColumn("currency", normalize_currency(F.col("currency_code")))
    return (coded.join(filled, ["currency", "order_date"], "left")
            .withColumn("profit_local", F.col("profit") * F.col("exchange_rate")))
