"""Products bought together and products that lead each market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast


def _rank_pairs(counts: DataFrame) -> DataFrame:
    # One row per subcategory pair: a global window over a table bounded by
    # the square of the dimension, not by the number of lines.
    w = Window.orderBy(F.col("num_appearances_together").desc())
    return counts.withColumn("rank_pair", F.rank().over(w))


def subcategory_pairs_lines(sales: DataFrame) -> DataFrame:
    """Ordered subcategory pairs counted over pairs of lines of one order.

    Two lines a and b of an order with ``a.product_id > b.product_id`` give
    the pair (sub(a), sub(b)); lines with the same product give none. The
    same subcategory may be on both sides and (X, Y) differs from (Y, X).

    Lines are first collapsed to one weighted row per (order, product), and an
    order to the list of these. Each product then meets those before it, so an
    order gives as many pairs as its distinct products do, however many lines it has.
    """
    products = sales.groupBy("order_id", "product_id", "subcategory").agg(F.count(F.lit(1)).alias("lines"))
    held = products.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("product_id", "subcategory", "lines"))).alias("held"))
    pairs = held.where(F.size("held") > 1).select("held", F.posexplode("held").alias("place", "a")).select(
        "a", F.explode(F.expr("slice(held, 1, place)")).alias("b"))
    return _rank_pairs(pairs.groupBy(F.col("a.subcategory").alias("subcategory_1"), F.col("b.subcategory").alias("subcategory_2")).agg(
        F.sum(F.col("a.lines") * F.col("b.lines")).alias("num_appearances_together")))


def subcategory_pairs_orders(sales: DataFrame) -> DataFrame:
    """Unordered pairs of different subcategories, counted once per order
    that holds both; ``subcategory_1 < subcategory_2`` in binary order.

    Each order is reduced to the set of its subcategories, which the product
    dimension bounds, and gives the pairs of that set.
    """
    held = sales.groupBy("order_id").agg(F.array_sort(F.collect_set("subcategory")).alias("held")).where(F.size("held") > 1)
    pairs = held.select("held", F.posexplode("held").alias("place", "subcategory_1")).select(
        "subcategory_1", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("subcategory_2"))
    return _rank_pairs(pairs.groupBy("subcategory_1", "subcategory_2").agg(F.count(F.lit(1)).alias("num_appearances_together")))


def top_products(per_customer_product: DataFrame, customers: DataFrame, products: DataFrame,
                 k: int = 2) -> DataFrame:
    """The ``k`` best products of each customer country by a measure, ties kept.

    ``per_customer_product`` holds (customer_id, product_id, measure). It is
    pre-aggregated per customer and product, so the join to customers moves
    at most one row per pair however many lines a customer has; the rank
    window runs per country over at most one row per product.
    """
    by_country = (per_customer_product.join(customers.select("customer_id", "country"), "customer_id")
                  .groupBy("country", "product_id").agg(F.sum("measure").alias("measure")))
    w = Window.partitionBy("country").orderBy(F.col("measure").desc())
    ranked = by_country.withColumn("product_rank", F.rank().over(w)).where(F.col("product_rank") <= k)
    names = bounded_broadcast(products.select("product_id", "product_name", "category"))
    return ranked.join(names, "product_id").select("category", "country", "product_name", "product_rank")


def top_products_by_country(sales: DataFrame, customers: DataFrame, products: DataFrame,
                            k: int = 2) -> DataFrame:
    """The ``k`` most profitable products per customer country, ties kept.
    Profit is summed per country and product id, so two products sharing a
    name are ranked apart."""
    per_pair = sales.groupBy("customer_id", "product_id").agg(F.sum("profit").alias("measure"))
    return top_products(per_pair, customers, products, k)
