"""Products to recommend to each customer, by what buyers of the same products also bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.session import materialize

BLOCK_PRODUCTS = 3_000  # products that a task scores at once
PART_CUSTOMERS = 250_000  # customers that a task scores at most, about; each part gets a copy of the likenesses
FEW_CUSTOMERS = 5_000  # customers that are worth a task of their own
MIN_PARTS = 24  # parts that more customers than that are dealt to
STEP_PRODUCTS = 2_000  # bought products whose likenesses are added up in one step


def product_likeness(baskets: DataFrame) -> DataFrame:
    """Likeness ``alike`` of products ``a`` and ``b`` that some customer bought both.

    It is the number of customers who bought both, over the square root of the
    product of each one's buyers. ``baskets`` has each customer's ``products``.
    """
    buyers = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").count()
    pairs = baskets.select("products", F.explode("products").alias("a")).select("a", F.explode("products").alias("b")).where("a < b")
    both = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    alike = (both.join(buyers.select(F.col("product_id").alias("a"), F.col("count").alias("n_a")), "a")
            .join(buyers.select(F.col("product_id").alias("b"), F.col("count").alias("n_b")), "b")
            .select("a", "b", (F.col("both") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("alike")))
    either_way = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return alike.select(either_way.alias("pair"), "alike").select("pair.a", "pair.b", "alike")


def recommend_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of highest score for each customer among those they haven't bought.

    A product's score is the sum of its likeness to each product that the
    customer bought, rounded to six decimals; only scores above 0 count, and
    the lesser id comes first among equal ones.

    Products are scored in blocks: a task holds the likeness of one block to all
    products as a matrix and adds up rows of it for its share of the customers.
    The best ``k`` of each block then compete.
    """
    baskets = materialize(sales.select("customer_id", "product_id").distinct().groupBy("customer_id").agg(F.collect_list("product_id").alias("products")))
    customers = max(baskets.count(), 1)
    parts = max(-(-customers // PART_CUSTOMERS), min(MIN_PARTS, -(-customers // FEW_CUSTOMERS)))
    alike = materialize(product_likeness(baskets))
    products = alike.select("b").distinct()
    blocks = -(-max(products.count(), 1) // BLOCK_PRODUCTS)
    block = F.pmod(F.xxhash64("b"), F.lit(blocks)).cast("int")
    rows = alike.groupBy("a", block.alias("block")).agg(F.collect_list(F.struct("b", "alike")).alias("cells"))
    matrix = rows.select("a", "block", F.col("cells.b").alias("b"), F.col("cells.alike").alias("alike"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    buyers = baskets.select("customer_id", "products", F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int").alias("part"),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def score(customers: pa.Table, cells: pa.Table) -> pa.Table:
        b = pc.list_flatten(cells["b"]).to_numpy()
        known, rows = np.unique(np.repeat(cells["a"].to_numpy(), pc.list_value_length(cells["b"]).to_numpy()), return_inverse=True)
        offered, columns = np.unique(b, return_inverse=True)
        likeness = np.zeros((len(known) + 1, len(offered)))  # the last row is that of products like none here
        likeness[rows, columns] = pc.list_flatten(cells["alike"]).to_numpy()
        lists = customers["products"].combine_chunks()
        bought, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        ids, out, start = customers["customer_id"].to_numpy(), [], 0
        while start < len(ids) and len(offered):
            first = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, first + STEP_PRODUCTS, "right")))
            own = bought[first:ends[stop - 1]]
            begins = np.r_[first, ends[start:stop - 1]] - first
            place = np.minimum(np.searchsorted(known, own), len(known) - 1)
            row = np.where(known[place] == own, place, len(known))
            scores = np.empty((stop - start, len(offered)))
            for i, (begin, end) in enumerate(zip(begins, np.r_[begins[1:], len(own)])):
                likeness[row[begin:end]].sum(axis=0, out=scores[i])  # several times as fast as reduceat on all
            scores = np.floor(scores * 1e6 + 0.5).astype(np.int64)
            owner = np.repeat(np.arange(stop - start), np.diff(np.r_[begins, len(own)]))
            column = np.minimum(np.searchsorted(offered, own), len(offered) - 1)
            here = offered[column] == own
            scores[owner[here], column[here]] = 0
            # One number holds a score and, for equal ones, the place from the last product.
            ranked = scores * len(offered) + np.arange(len(offered))[::-1]
            best = np.partition(ranked, -min(k, len(offered)), axis=1)[:, -k:]
            found, place = np.divmod(best, len(offered))
            good = found > 0
            out.append((np.repeat(ids[start:stop], good.sum(1)), offered[::-1][place[good]], found[good] / 1e6))
            start = stop
        ids, items, scores = (np.concatenate([np.empty(0, kind), *[o[i] for o in out]]) for i, kind in enumerate((np.int64, np.int64, float)))
        return pa.table({"customer_id": ids, "product_id": items, "score": scores})

    found = buyers.groupBy("block", "part").cogroup(matrix.groupBy("block", "part")).applyInArrow(score, "customer_id bigint, product_id bigint, score double")
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    return found.withColumn("product_rank", F.row_number().over(best)).where(F.col("product_rank") <= k)
