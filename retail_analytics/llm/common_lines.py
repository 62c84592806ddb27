"""Dropping lines that many documents hold, with a sharded index of line counts.

The index holds every line of the corpus that is long enough. Lines are 64-bit
hashes, dealt over shards by hash; a minimal perfect hash gives each line of a
shard a slot of its own, and arrays hold per slot a fingerprint, the number of
documents with the line and the largest id among them. It takes about 16 bytes
a line and can be kept to look up the lines of later documents.

Documents are handled in blocks. A block asks once for each of its lines, so a
line found everywhere costs its shard one question a block, and only answers
about lines to drop return. Texts meet their answers in the task of their block;
lines themselves are never joined.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm.hashing import mix
from retail_analytics.session import materialize

BLOCK_BYTES = 8 << 20  # text of a block of documents
SHARD_LINES = 1 << 20  # lines of a shard of the index, and questions of one task to it
NO_ID = np.iinfo(np.int64).min  # stands for a null id, which counts as the smallest


class PerfectHash:
    """A slot from 0 to n - 1 for each of n distinct 64-bit keys.

    Keys that land alone in a table of bits get the slots of their bits; the
    others go to a further table, with another hash, until none are left.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.slots, total = [], 0
        for table in tables:
            self.slots.append(np.cumsum(table, dtype=np.int64) + (total - 1))
            total += int(table.sum())

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        tables = []
        while len(keys):
            size = max(8, 2 * len(keys))
            places = cls._places(keys, len(tables), size)
            table = np.bincount(places, minlength=size) == 1
            tables.append(table)
            keys = keys[~table[places]]
        return cls(tables)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64(level), level % 64) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of ``keys``; a key that is not in the set gets any slot, or -1."""
        found, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (table, slots) in enumerate(zip(self.tables, self.slots)):
            places = self._places(keys[rest], level, len(table))
            alone = table[places]
            found[rest[alone]] = slots[places[alone]]
            rest = rest[~alone]
        return found

    def pack(self) -> bytes:
        return b"".join(len(t).to_bytes(8, "little") + np.packbits(t).tobytes() for t in self.tables)

    @classmethod
    def unpack(cls, data: bytes) -> PerfectHash:
        tables, start = [], 0
        while start < len(data):
            size = int.from_bytes(data[start:start + 8], "little")
            stop = start + 8 + (size + 7) // 8
            tables.append(np.unpackbits(np.frombuffer(data[start + 8:stop], np.uint8), count=size).astype(bool))
            start = stop
        return cls(tables)


def line_hashes(text: bytes, min_length: int) -> tuple[list[bytes], np.ndarray]:
    """The lines of a text, and the hash of each without outer white space and A-Z in lower case; 0 for short lines."""
    from xxhash import xxh3_64_intdigest

    lines = text.split(b"\n")
    keys = [line.strip().lower() for line in lines]
    if text.isascii():
        sizes = map(len, keys)
    else:
        sizes = (len(k) if k.isascii() else len(k.decode("utf-8", "replace")) for k in keys)
    return lines, np.array([xxh3_64_intdigest(k) or 1 if n >= min_length else 0 for k, n in zip(keys, sizes)], np.uint64)


def index_lines(questions: DataFrame, shards: int) -> DataFrame:
    """One row per shard with the packed index of its lines, from rows of ``line``, ``documents`` and ``last``."""
    def build(shard: pa.Table) -> pa.Table:
        lines = shard["line"].to_numpy().view(np.uint64)
        slots = PerfectHash.over(lines)
        order = np.argsort(slots.find(lines))
        arrays = {"fingerprints": lines.astype(np.uint32), "counts": np.minimum(shard["documents"].to_numpy(), 2 ** 32 - 1).astype(np.uint32),
                  "last_ids": shard["last"].to_numpy()}
        return pa.table({"shard": shard["shard"].slice(0, 1), "slots": pa.array([slots.pack()], pa.binary()),
                         **{name: pa.array([values[order].tobytes()], pa.binary()) for name, values in arrays.items()}})

    lines = questions.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))
    return lines.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
        build, "shard int, slots binary, fingerprints binary, counts binary, last_ids binary")


def drop_common_lines(documents: DataFrame, min_documents: int = 3, min_length: int = 20, keep: list | None = None) -> DataFrame:
    """Per document: ``n_lines`` of its text, ``n_dropped`` of them, and ``kept``, the others joined by line feeds.

    Lines end at line feeds and are compared without outer ASCII white space
    and with A-Z in lower case. A line of ``min_length`` characters or more
    that ``min_documents`` documents hold is dropped wherever it stands, but
    not in the document with the largest ``doc_id`` among them.

    A null text is one empty line. A null id counts as the smallest. Rows that
    repeat an id count as documents of their own, and all those with the
    largest id keep the line. ``keep`` are the columns to return before these
    (default: ``doc_id``).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1, math.ceil(total / BLOCK_BYTES))
    blocks = documents.select(
        F.struct(*(keep or ["doc_id"])).alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(int(NO_ID))).alias("id"),
        text.alias("bytes"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(tasks)).cast("int").alias("block"))

    def ask(key: tuple, block: pa.Table) -> pa.Table:
        found = [np.unique(line_hashes(t, min_length)[1]) for t in block["bytes"].to_pylist()]
        ids = np.repeat(block["id"].to_numpy(), [len(f) for f in found])
        lines = np.concatenate(found)
        order = np.lexsort((ids, lines))
        order = order[np.searchsorted(lines[order], np.uint64(1)):]  # short lines, hashed to 0, come first
        lines, ids = lines[order], ids[order]
        ends = np.flatnonzero(np.r_[lines[1:] != lines[:-1], np.ones(min(1, len(lines)), bool)])
        return pa.table({"line": lines[ends].view(np.int64), "block": pa.array([key[0].as_py()] * len(ends), pa.int32()),
                         "documents": np.diff(ends, prepend=-1), "last": ids[ends]})

    def answer(key: tuple, asked: pa.Table, index: pa.Table) -> pa.Table:
        lines = asked["line"].to_numpy().view(np.uint64)
        shard = index.to_pylist()[0]
        slots = PerfectHash.unpack(shard["slots"]).find(lines)
        known = np.frombuffer(shard["fingerprints"], np.uint32)[slots] == lines.astype(np.uint32)
        common = np.flatnonzero((slots >= 0) & known & (np.frombuffer(shard["counts"], np.uint32)[slots] >= min_documents))
        return pa.table({"block": asked["block"].take(pa.array(common)), "line": lines[common].view(np.int64),
                         "last": np.frombuffer(shard["last_ids"], np.int64)[slots[common]]})

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["line"].to_numpy().view(np.uint64))
        common, last = answers["line"].to_numpy().view(np.uint64)[order], answers["last"].to_numpy()[order]
        sizes, dropped, kept = [], [], []
        for text, doc in zip(block["bytes"].to_pylist(), block["id"].to_pylist()):
            lines, hashes = line_hashes(text, min_length)
            at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
            gone = (common[at] == hashes) & (last[at] != doc) if len(common) else np.zeros(len(lines), bool)
            sizes.append(len(lines))
            dropped.append(int(gone.sum()))
            kept.append(b"\n".join(line for line, g in zip(lines, gone.tolist()) if not g) if dropped[-1] else text)
        return pa.table({"row": block["row"], "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    questions = materialize(blocks.groupBy("block").applyInArrow(ask, "line bigint, block int, documents bigint, last bigint"))
    shards = max(1, math.ceil(questions.count() / SHARD_LINES))
    # A line is asked for once a block at most; with very many blocks, copies of a shard share its questions.
    copies = math.ceil(tasks / SHARD_LINES)
    index = index_lines(questions, shards).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    asked = questions.select("line", "block", F.pmod("line", F.lit(shards)).cast("int").alias("shard"), (F.col("block") % copies).alias("copy"))
    answers = asked.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInArrow(answer, "block int, line bigint, last bigint")
    schema = blocks.select("row").schema.add("n_lines", "long").add("n_dropped", "long").add("kept", "binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema).select(
        "row.*", "n_lines", "n_dropped", F.col("kept").cast("string").alias("kept"))
