"""Products bought together in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.money import safe_ratio
from retail_analytics.session import materialize

# Baskets that one task turns into pattern trees, which take far more memory than the baskets.
BASKETS_PER_TASK = 100_000


def association_rules(sales: DataFrame, min_support: float) -> DataFrame:
    """Rules "who buys these products also buys that one" from all baskets.

    A basket is the set of products of an order. Each set of two products or
    more that at least ``min_support`` of all baskets hold gives one rule per
    product in it: that product is the ``consequent``, the others, sorted and
    joined by commas, the ``antecedent``. ``confidence`` is the share of baskets
    with the antecedent that also hold the consequent, and ``lift`` how many
    times that exceeds the consequent's share of all baskets.

    Sets are mined by growing pattern trees. Each product's tree is built in the
    task it is dealt to, from the parts of baskets that precede it in order of
    frequency, so that no task sees all baskets and no pairs are listed first.
    The number of tasks grows with the baskets, so a task's trees don't.
    """
    baskets = materialize(sales.groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    total = baskets.count()
    if not total:
        return baskets.select(F.lit("").alias("antecedent"), F.lit(0).alias("consequent"), F.lit(0).alias("num_orders"),
                              F.lit(0.0).alias("support"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("lift"))
    least = max(1, math.ceil(Fraction(str(min_support)) * total))
    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, math.ceil(total / BASKETS_PER_TASK))
    # Half an order less than the least count, so that no rounding can shift the bound.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, numPartitions=tasks).fit(baskets.repartition(tasks)).freqItemsets
    joined = F.array_join(F.array_sort("items"), ",")
    sets = materialize(found.select(joined.alias("products"), F.array_sort("items").alias("items"), F.col("freq").alias("orders")))
    rules = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_join(F.array_remove("items", F.col("consequent")), ","))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("with_consequent"))
    before = sets.select(F.col("products").alias("antecedent"), F.col("orders").alias("with_antecedent"))
    confidence = safe_ratio(F.col("orders"), F.col("with_antecedent"))
    return rules.join(before, "antecedent").join(singles, "consequent").select(
        "antecedent", "consequent", F.col("orders").alias("num_orders"), (F.col("orders") / total).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("with_consequent") / total)).alias("lift"))
