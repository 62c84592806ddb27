"""Exact top-k search by inner product, a block of documents at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.llm.vectors import matrix_of, usual_width
from retail_analytics.session import materialize

BLOCK_ROWS = 256  # documents of a block, over which each term's maximum is kept
GROUP_ROWS = 8_192  # documents that a task searches together
QUERY_ROWS = 512  # queries that a task answers together
MOST_GROUPS = 20_000  # groups whose bounds, a kilobyte each for 64 terms, a task holds at once
LARGEST = 2.0 ** 63 - 1024  # the largest score that fits in 64 bits


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the ``k`` best ``rows`` for each query, ties to the smaller id, and their scores (-inf: none).

    Components are terms. A block's bound for a query is the sum over terms of
    the largest product that the term's range in the block allows. Each query
    visits blocks in falling order of bound and stops when the next bound is
    below its k-th score; what it visits is scored in full from the block's rows.
    """
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        blocks = order[active, step]
        open_ = bounds[active, blocks] >= scores[active, -1]
        active, blocks = active[open_], blocks[open_]
        for block in np.unique(blocks):
            mine = active[blocks == block]
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            score = queries[mine] @ rows[part].T
            score[query_ids[mine][:, None] == ids[part][None, :]] = -np.inf
            both = np.concatenate([scores[mine], score], axis=1)
            who = np.concatenate([found[mine], np.broadcast_to(ids[part], score.shape)], axis=1)
            best = np.lexsort((who, -both), axis=1)[:, :k]
            scores[mine], found[mine] = np.take_along_axis(both, best, 1), np.take_along_axis(who, best, 1)
    return found, scores


def search_top(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` marks, the
    ``k`` other rows of highest score: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    The score is the inner product of components floor(``scale`` * x), exact
    while it is below 2**53 and at most the largest 64-bit integer; ties go to the
    smaller id. Vectors that are null or hold null or non-finite components take
    no part, nor do those of another length than most. Rows with the query's own
    id are left out. An id that several rows have is answered once, with the best
    scores of all its rows, and found once, with its best score.

    Rows are grouped by label, if there is one, so that a group's rows are alike
    and its bounds low. Each query first finds ``k`` rows of its own group. Then
    it is sent only to groups whose bound reaches the last of these scores.
    """
    order = [c for c in ("label", "vec_id") if c in vectors.columns]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.where("embedding IS NOT NULL AND vec_id IS NOT NULL").select(*order, "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = usual_width(rows)
    # Rows of one id go to different groups, each of which answers with k ids.
    copy = F.row_number().over(Window.partitionBy("vec_id").orderBy("embedding"))
    rows = rows.withColumn("copy", copy)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            good, matrix = matrix_of(batch["embedding"], width)
            ids, asks, copies = (batch[c].to_numpy(zero_copy_only=False)[good] for c in ("vec_id", "asks", "copy"))
            whole = np.floor(matrix * scale)
            for places in (p[i:i + GROUP_ROWS] for c in np.unique(copies) for p in [np.flatnonzero(copies == c)] for i in range(0, len(p), GROUP_ROWS)):
                mine, own = whole[places], ids[places]
                yield _record(number, own, mine, np.stack([mine.max(0), mine.min(0)]), None)
                number += 1
                for asked in np.array_split(np.flatnonzero(asks[places]), 1 + asks[places].sum() // QUERY_ROWS):
                    if len(asked):
                        least = best_of(mine[asked], own[asked], mine, own, k)[1][:, -1]
                        yield _record(None, own[asked], mine[asked], None, least)

    packed = materialize(rows.repartitionByRange(parts, "copy", *order).sortWithinPartitions("copy", *order).mapInArrow(group, SCHEMA))
    groups, asked = packed.where("number IS NOT NULL"), packed.where("number IS NULL")

    def sent_to(some: DataFrame) -> DataFrame:
        bounds = some.select("number", "bounds").toArrow()
        numbers = bounds["number"].to_numpy()
        high, low = np.frombuffer(b"".join(bounds["bounds"].to_pylist())).reshape(len(numbers), 2, -1 if len(numbers) else 1).transpose(1, 2, 0)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, least = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["least"])
                    queries = np.frombuffer(row["data"]).reshape(len(ids), -1)
                    reached = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low >= least[:, None]
                    for column in np.flatnonzero(reached.any(axis=0)):
                        some = reached[:, column]
                        yield pa.record_batch({"number": pa.array([numbers[column]]), "q_ids": pa.array([ids[some].tobytes()], pa.binary()),
                                               "q_data": pa.array([queries[some].tobytes()], pa.binary())})

        return asked.mapInArrow(send, "number bigint, q_ids binary, q_data binary")

    portions = max(1, -(-groups.count() // MOST_GROUPS))
    sent = reduce(DataFrame.union, [sent_to(groups.where(F.pmod(F.xxhash64("number"), F.lit(portions)) == i)) for i in range(portions)])
    pairs = groups.select("number", "ids", "data").join(sent, "number")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                found, scores = best_of(np.frombuffer(row["q_data"]).reshape(len(q_ids), -1), q_ids,
                                        np.frombuffer(row["data"]).reshape(len(ids), -1), ids, k)
                real = scores > -np.inf
                yield pa.record_batch({"query_id": np.repeat(q_ids, real.sum(1)), "vec_id": found[real],
                                       "score": np.clip(scores[real], -LARGEST, LARGEST).astype(np.int64)})

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


SCHEMA = "number bigint, ids binary, data binary, bounds binary, least binary"


def _record(number: int | None, *arrays: np.ndarray | None) -> pa.RecordBatch:
    """A group of rows with its number and bounds, or a block of queries with the scores they have already."""
    packed = [pa.array([None if a is None else a.tobytes()], pa.binary()) for a in arrays]
    return pa.record_batch([pa.array([number], pa.int64()), *packed], names=["number", "ids", "data", "bounds", "least"])
