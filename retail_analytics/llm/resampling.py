"""Drawing documents so that their words are distributed like those of a target corpus.

Word sequences fall into buckets by checksum. The logarithm of how much more
frequent a bucket is in the target than in the documents is its gain, and the
mean gain of a document's sequences is its weight. Adding random noise of a
Gumbel distribution to the weights and taking the highest sums draws documents
without replacement, each with a chance that grows with its weight.

Texts are handled a batch at a time with Arrow's kernels: a batch's distinct
words are numbered, sequences are formed from the numbers, and only distinct
sequences are written out to find their buckets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.positions import global_positions
from retail_analytics.llm.batches import slices

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # what separates words
SCALE = 1000  # gains, weights and scores are whole thousandths
LONG_WORD = 32  # bytes of a word above which its checksum is taken on its own
# What one more byte does to a CRC-32, by the lowest byte of its inverted state.
CRC_STEPS = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)


def checksums(words: pa.LargeBinaryArray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of each word, or of the bytes with checksum ``before`` and the word after them."""
    starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset:][:len(words) + 1]
    sums = np.zeros(len(words), np.uint32) if before is None else before.astype(np.uint32)
    if not len(words):
        return sums
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    sizes = np.diff(starts)
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        sums[i] = zlib.crc32(data[starts[i]:starts[i + 1]], int(sums[i]))
    left = np.flatnonzero(sizes <= LONG_WORD)
    for place in range(LONG_WORD + 1):
        done = sizes[left] == place
        if done.any():
            left = left[~done]
        if not len(left):
            return sums
        state = ~sums[left]
        sums[left] = ~(CRC_STEPS[(state ^ data[starts[left] + place]) & np.uint32(255)] ^ (state >> np.uint32(8)))
    return sums


def bucket_rows(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row and bucket of every sequence of 1 to ``longest`` words, and the words of each row."""
    parts = pc.split_pattern_regex(texts.cast(pa.large_string()), NO_WORD)
    rows, words = pc.list_parent_indices(parts), pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    rows, words = rows.filter(filled).to_numpy(), words.filter(filled).dictionary_encode()
    # Only the words found are lower-cased: Arrow does so wrongly for a slice of texts that was cast.
    names, numbers = pc.ascii_lower(words.dictionary).cast(pa.large_binary()), words.indices.to_numpy().astype(np.int64)
    sums = checksums(names)
    found_rows, found_buckets = [rows], [(sums % np.uint32(buckets)).astype(np.int64)[numbers]]
    spaced = pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), names, pa.scalar(b" ", pa.large_binary()))
    last = numbers
    for length in range(2, longest + 1):
        # Number the distinct pairs of a sequence one word shorter and the word after it.
        last, after = last[:-1], numbers[length - 1:]
        pairs, last = np.unique(last * len(names) + after, return_inverse=True)
        sums = checksums(spaced.take(pa.array(pairs % max(len(names), 1))), sums[pairs // max(len(names), 1)])
        whole = rows[length - 1:] == rows[:len(last)]
        found_rows.append(rows[length - 1:][whole])
        found_buckets.append((sums % np.uint32(buckets)).astype(np.int64)[last][whole])
    return np.concatenate(found_rows), np.concatenate(found_buckets), np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word sequences of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(bucket_rows(batch.column(0), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    counted = texts.select(F.coalesce("text", F.lit(""))).mapInArrow(count, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        found[row.bucket] = row.n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in ``target`` than in ``source``, on a logarithmic scale.

    Each bucket counts once more than it occurs, so none is without a gain.
    """
    buckets = len(source)
    source, target = source.astype(np.float64), target.astype(np.float64)
    ratio = (target + 1) * (source.sum() + buckets) / ((source + 1) * (target.sum() + buckets))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """Per document: ``n_words``, ``n_features`` (its word sequences) and ``weight``, their mean gain rounded down."""
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, buckets, words = bucket_rows(batch.column(1), longest, len(gains))
            order = np.argsort(rows, kind="stable") if longest > 1 else slice(None)
            features = np.bincount(rows, minlength=batch.num_rows)
            ends = np.cumsum(features)
            sums = np.r_[0, np.cumsum(gains[buckets[order]])]
            mean = (sums[ends] - sums[ends - features]) // np.maximum(features, 1)
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": words, "n_features": features, "weight": mean})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(
        weights, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, likelier those that resemble ``target``.

    Words are runs of letters, digits and characters outside ASCII, with A-Z in
    lower case; features are their sequences of 1 to ``longest``. Returns for
    every document ``n_features``, ``weight``, ``score`` (weight and noise) and
    ``rank`` from 1 among those drawn, by score and then the smaller
    ``doc_id``; null for the others. The noise depends on ``seed`` and the id
    alone, so reruns agree.

    A null text has no words. A null id is drawn like any other and comes first
    among equal scores; rows that repeat an id are ranked each.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-SCALE * F.log(-F.log(chance)))
    weighed = weigh(documents, gains, longest).withColumn("score", F.col("weight") + noise)
    rows = weighed.select((F.col("n_words") < min_words).alias("short"), (-F.col("score")).alias("loss"), "doc_id", "n_features", "weight")
    ranked = global_positions(rows, rows.columns, name="rank")
    most = F.floor(F.lit(percent) * F.lit(_long_enough(ranked)) / 100)
    return ranked.select("doc_id", "n_features", "weight", (-F.col("loss")).alias("score"),
                         F.when(~F.col("short") & (F.col("rank") <= most), F.col("rank")).alias("rank"))


def _long_enough(rows: DataFrame) -> int:
    return rows.where("NOT short").count()
