"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Most times that a document may appear in the mix.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per ``source``: ``source_size``, its words, and ``target``, the words it should give.

    Sources in code-point order (null last) get ``weights`` in turn, repeated
    as needed, and share the words of all sources by them. A target stops at
    ``max_repeats`` times its source's size; the rest is shared again among
    the other sources. Each pass caps at least one more source or ends, and
    only two sums reach the driver.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size")))
    # One row per source, however many documents it has.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.select("source", "source_size", F.element_at(cycle, (place % len(weights) + 1).cast("int")).alias("weight"))
    cap = (F.col("source_size") * max_repeats).cast("double")
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = cap <= F.col("weight") * share
        capped, free = ranked.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free or (now := (words - capped) / free) <= share:
            break
        share = now
    return ranked.select("source", "source_size", F.least(cap, F.col("weight") * share).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 42,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: ``size`` (words of its text), its source's ``source_size``
    and ``target``, and ``copies``, how often it appears in the mix.

    Each document of a source expects target / source size copies. Laid end
    to end in order of size, these expectations form a line from 0; a
    document appears once per whole number that its part of the line crosses
    after the line is shifted by one random offset. Long and short documents
    are thus taken in proportion. The offset depends on the source and
    ``seed`` alone, so reruns agree. Documents are numbered by range
    partitions, so a source of any size is spread over many tasks.

    A null or blank text has size 0; null is a source of its own; repeated
    rows count as separate documents. With no words at all, nothing is taken.
    """
    sizes = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                             .cast("bigint").alias("size"))
    order = ["source", "size", "doc_id"]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(sizes.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    targets = source_targets(ranged, weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row per source and range partition.
    starts = ranged.groupBy("source", "part").count().select(
        "source", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    starts = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        "s.source", "part", "start", "source_size", "target")
    within = Window.partitionBy("part", "source").orderBy("size", "doc_id")
    placed = ranged.withColumn("place", F.row_number().over(within)).alias("r").join(
        starts.alias("s"), F.expr("r.part = s.part AND r.source <=> s.source"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("s.source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    def crossed(place: Column) -> Column:
        return F.floor(offset + expected * place)

    place = F.col("start") + F.col("place")
    copies = F.least(crossed(place) - crossed(place - 1), F.lit(max_repeats)).cast("int")
    return placed.select("doc_id", "r.source", "size", "source_size", "target", copies.alias("copies"))
