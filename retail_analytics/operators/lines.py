"""The shared base of every report: current order lines, priced.

The export repeats rows exactly and restates lines with a later ingestion
time. Every analysis first keeps, per (order_id, line_item), the row with
the greatest ``ingested_at``; rows equal in those three columns are copies,
so the choice among them does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, month_start

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "subcategory",
                   "unit_cost_usd", "unit_price_usd"]


def latest_lines(order_lines: DataFrame) -> DataFrame:
    """Per (order_id, line_item) the row with the latest ``ingested_at``.

    One shuffle on the line key. The top-1 filter on the row number lets
    Spark keep one row per key in every scan task before the shuffle (a
    partial window group limit), so a key with very many copies or versions
    reaches its reducer as one row per scan task, not as all of its rows.
    """
    w = Window.partitionBy("order_id", "line_item").orderBy(F.col("ingested_at").desc())
    return (order_lines.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .drop("_version"))


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join lines to their product and add ``ymd``, ``unit_profit``, ``profit``
    and ``revenue``; lines without a product are dropped.

    Amounts stay exact decimals: a unit price of ``decimal(12,2)`` times an
    integer quantity is ``decimal(23,2)``, so no sum built on them rounds.
    The product table is a bounded dimension and is broadcast when it is
    small enough.
    """
    prod = bounded_broadcast(products.select(*PRODUCT_COLUMNS))
    joined = lines.join(prod, "product_id")
    unit_profit = F.col("unit_price_usd") - F.col("unit_cost_usd")
    return joined.withColumns({
        "ymd": month_start(F.col("order_date")),
        "unit_profit": unit_profit,
        "profit": unit_profit * F.col("quantity"),
        "revenue": F.col("unit_price_usd") * F.col("quantity"),
    })


def sales_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Current order lines enriched with product, month, unit profit, profit
    and revenue: the base table of the profit reports."""
    return priced_lines(latest_lines(order_lines), products)
