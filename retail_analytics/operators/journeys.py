"""What customers buy after what, and how long they wait."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.session import materialize

SLICE_CELLS = 1 << 23  # numbers in the table of next days that a task holds at once


def purchase_sequences(sales: DataFrame, min_share: float) -> DataFrame:
    """Sequences of subcategories that at least ``min_share`` of all buyers follow.

    A buyer follows a sequence if they bought its subcategories in that order,
    each on a later day than the one before. ``continuation`` is the share of
    those who followed all but the last step that went on to it.

    Sequences grow by one step at a time, and one is only tried if it is common
    enough without its first step and without its last. Each round reads the
    buyers' histories and returns a count per sequence tried: which buyers follow
    which sequence is never written out, as these are many times the purchases.
    """
    spark = sales.sparkSession
    bought = materialize(sales.select("customer_id", "subcategory", "order_date"))
    # The subcategories are a bounded dimension, and so are the sequences that a given share of buyers follow.
    names = [row[0] for row in bought.select("subcategory").where("subcategory IS NOT NULL").distinct().sort("subcategory").collect()]
    kinds = spark.createDataFrame(list(enumerate(names)), "kind long, subcategory string")
    code = F.unix_date("order_date") * F.lit(len(names)) + F.col("kind")
    histories = materialize(bought.join(F.broadcast(kinds), "subcategory", "left").groupBy("customer_id").agg(F.collect_set(code).alias("codes")))
    total = histories.count()
    least = max(1, math.ceil(Fraction(str(min_share)) * total))

    found, frequent, tried = [], {(): total}, [(kind,) for kind in range(len(names))]
    while tried:
        counts = _count_followers(histories, tried, len(names))
        before, frequent = frequent, {steps: counts[i] for i, steps in enumerate(tried) if counts.get(i, 0) >= least}
        found += [(" > ".join(names[kind] for kind in steps), len(steps), n, n / total, n / before[steps[:-1]]) for steps, n in frequent.items()]
        lasts = defaultdict(list)
        for steps in frequent:
            lasts[steps[:-1]].append(steps[-1])
        tried = [(*steps, last) for steps in frequent for last in lasts[steps[1:]]]
    return spark.createDataFrame(found, "sequence string, num_steps int, num_customers long, support double, continuation double")


def _count_followers(histories: DataFrame, sequences: list[tuple[int, ...]], num_kinds: int) -> dict[int, int]:
    """How many buyers follow each of ``sequences``, by its place in the list."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree: dict = {}  # steps to the steps that may follow; the last one leads to the sequence's place
        for place, steps in enumerate(sequences):
            node = tree
            for kind in steps[:-1]:
                node = node.setdefault(kind, {})
            node[steps[-1]] = place
        counts = np.zeros(len(sequences), np.int64)
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch.column(0)).to_numpy() + 1)
            start = 0
            while start < batch.num_rows:
                first = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, first + SLICE_CELLS // num_kinds, "right")))
                starts, later = _next_days(batch.column(0).slice(start, stop - start), num_kinds)
                left = [(tree, starts)]
                while left:
                    node, days = left.pop()
                    for kind, after in node.items():
                        # Any later step that follows another way also follows the earliest one.
                        reached = later[kind][days]
                        if isinstance(after, dict):
                            left.append((after, reached[reached > 0]))
                        else:
                            counts[after] += np.count_nonzero(reached)
                start = stop
        yield pa.record_batch({"place": np.arange(len(counts)), "n": counts})

    counted = histories.select("codes").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {row.place: row.n for row in counted.collect()}


def _next_days(histories: pa.ListArray, num_kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each buyer starts, and the next later day on which they bought each kind.

    Places number each buyer's start and then their days. The table has a row
    per kind and a column per place; 0 means that the buyer never did.
    """
    sizes = pc.list_value_length(histories).to_numpy()
    owner, codes = np.repeat(np.arange(len(sizes)), sizes), histories.flatten().to_numpy()
    order = np.lexsort((codes, owner))
    owner, (day, kind) = owner[order], np.divmod(codes[order], num_kinds)
    new = np.r_[True, (owner[1:] != owner[:-1]) | (day[1:] != day[:-1])][:len(owner)]
    places = np.cumsum(new) + owner
    ends = np.cumsum(np.bincount(owner[new], minlength=len(sizes)) + 1)
    later = np.full((num_kinds, ends[-1] + 1), ends[-1], np.int32)
    later[kind, places] = places
    later = np.minimum.accumulate(later[:, ::-1], axis=1)[:, ::-1][:, 1:]
    starts = np.r_[0, ends[:-1]]
    return starts, np.where(later < np.repeat(ends, ends - starts), later, 0)


def time_to_next_purchase(lines: DataFrame) -> DataFrame:
    """How long customers wait for their next purchase after each one.

    A customer's purchases are the days on which they ordered, numbered from 1.
    Per purchase number and each number of days after which someone came back:
    ``num_waiting`` customers had waited at least that long, ``num_returned``
    came back on that day, and ``share_waiting`` estimates how many wait longer.
    Customers who have not come back count as waiting until the last day of the
    lines and then leave the estimate (the product-limit estimator), so recent
    customers don't make returning look rarer than it is.
    """
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    waits = (lines.select("customer_id", "order_date").distinct()
             .select("order_date", F.row_number().over(by_day).alias("purchase_number"), F.lead("order_date").over(by_day).alias("next_date")))
    last = lines.agg(F.max("order_date").alias("last_date"))  # one row
    days = F.date_diff(F.coalesce("next_date", "last_date"), "order_date")
    counts = waits.join(F.broadcast(last)).groupBy("purchase_number", days.alias("days")).agg(
        F.count("next_date").alias("num_returned"), F.count(F.lit(1)).alias("ended"))
    # One row per purchase number and wait is left, however many customers there are.
    longer = Window.partitionBy("purchase_number").orderBy(F.desc("days"))
    so_far = Window.partitionBy("purchase_number").orderBy("days")
    waiting = counts.withColumn("num_waiting", F.sum("ended").over(longer)).where("num_returned > 0")
    stay = 1 - F.col("num_returned") / F.col("num_waiting")
    share = F.when(F.col("num_returned") == F.col("num_waiting"), 0.0).otherwise(F.exp(F.sum(F.log(stay)).over(so_far)))
    return waiting.select("purchase_number", "days", "num_waiting", "num_returned", share.alias("share_waiting"))
