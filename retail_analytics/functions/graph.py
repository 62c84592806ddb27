"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (``a``, ``b``): the smallest node it reaches, as ``component``.

    Alternates two steps until every node is linked to its component's
    smallest node alone: link each node's larger neighbours to its smallest
    one, then each node's smaller neighbours likewise. The number of rounds
    grows with the logarithm of the longest path. Minima are taken before the
    shuffle, and links stay in the cluster: only two counts reach the driver.
    """
    pairs = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        parents = pairs.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        inner = pairs.select("v").distinct().join(parents, F.col("v") == F.col("u"), "left_semi")
        if not parents.where("n > 1").limit(1).count() and not inner.limit(1).count():
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(small.union(least).distinct())
