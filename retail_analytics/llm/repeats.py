"""Removing long passages that an earlier document already holds, by suffix sorting.

Texts are compared as bytes. A window is a string of ``length`` bytes; a byte
goes if any window over it also starts in a document with a smaller id. The
work runs in four steps, each on groups of bounded size:

1. Each window is represented by the smallest hash of the 16-byte strings in
   it, which equal windows share. A first exchange of these hashes finds the
   ones that occur in several documents.
2. Runs of windows with such a hash are sent, as text, to a task chosen by the
   hash. Within a block, equal runs of later documents are settled at once, so
   that copies are sent once per block.
3. There the suffixes that start a window are sorted by bucket-pointer
   refinement, and windows of one bucket learn the smallest id among them.
4. The verdicts return to the documents' blocks, where the bytes are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

GRAM = 16  # bytes of the strings whose smallest hash represents a window
BLOCK_BYTES = 8 << 20  # text of a block of documents
# Text whose suffixes a task sorts at once, which takes about 75 times its size in memory.
SORT_BYTES = 2 << 20
# Of a hash with more text around it than this, each window is sent on its own, to a
# task chosen by the window's content, so that no task gets all surroundings of a
# very common passage.
COMMON_BYTES = 6 << 20
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which counts as the largest
_ODD = np.random.default_rng(7).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(left: np.ndarray, right: np.ndarray, factor: int) -> np.ndarray:
    mixed = left * np.uint64(factor) + right
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``text``, the smallest hash of the ``GRAM``-byte strings in it."""
    if len(text) < length:
        return np.empty(0, np.uint64)
    hashes, width = _ODD[text], 1
    while width < GRAM:
        hashes = _mix(hashes[:-width], hashes[width:], 0x9E3779B97F4A7C15 + 2 * width)
        width *= 2
    span, have = length - GRAM + 1, 1
    while have < span:
        step = min(have, span - have)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        have += step
    return hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbouring values start."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)


def refine_buckets(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text`` a bucket, equal if the next ``length`` bytes are.

    Initial buckets hold the suffixes that share 8 bytes. A bucket's pointer
    is the place of its first suffix in sorted order. Buckets of several
    suffixes are sorted by the pointers found at the depth already compared,
    and the pointers updated, so that each pass doubles the depth with what
    the passes before it found. A suffix alone in its bucket is finished.
    The end of ``text`` counts as zeros.
    """
    n, depth = len(text), min(8, length)
    padded = np.r_[text, np.zeros(depth, np.uint8)]
    grams = np.zeros(n, np.uint64)
    for k in range(depth):
        grams = (grams << np.uint64(8)) | padded[k:k + n]
    _, ranks, sizes = np.unique(grams, return_inverse=True, return_counts=True)
    pointers = (np.cumsum(sizes) - sizes)[ranks]
    while depth < length:
        step = min(depth, length - depth)
        active = np.flatnonzero(np.bincount(pointers, minlength=n)[pointers] > 1)
        ahead = np.r_[pointers + 1, np.zeros(step, np.int64)][active + step]
        keys = pointers[active] * (n + 1) + ahead
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        old = pointers[active]
        pointers[active] = old + run_firsts(keys) - run_firsts(old)
        depth += step
    return pointers


def run_firsts(values: np.ndarray) -> np.ndarray:
    """For each value, where its run of equal neighbours starts."""
    starts = run_starts(values)
    return np.repeat(starts, np.diff(np.r_[starts, len(values)]))


def find_repeats(segments: list[bytes], ids: np.ndarray, hashes: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs (segment, first window, end) of the windows that also start in a segment of a smaller id.

    Windows can be equal only in segments with one of ``hashes`` in common.
    Equal segments are reduced to one; where a hash has several different
    ones, their suffixes are sorted.
    """
    known: dict[bytes, int] = {}
    same = np.array([known.setdefault(s, len(known)) for s in segments], np.int64)
    least = np.full(len(known), NO_ID)
    np.minimum.at(least, same, ids)
    owner = np.zeros(len(known), np.uint64)
    owner[same] = hashes
    _, group, sizes = np.unique(owner, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(sizes[group] > 1)
    texts = list(known)
    windows = {}
    if len(mixed):
        widths = np.array([len(texts[i]) for i in mixed])
        ends = np.cumsum(widths)
        buckets = refine_buckets(np.frombuffer(b"".join(texts[i] for i in mixed), np.uint8), length)
        inside = np.arange(ends[-1]) <= np.repeat(ends - length, widths)
        first = np.full(ends[-1], NO_ID)
        np.minimum.at(first, buckets[inside], np.repeat(least[mixed], widths)[inside])
        first = first[buckets]
        windows = {int(i): first[end - width:end - length + 1] for i, width, end in zip(mixed, widths, ends)}
    for k, (i, doc) in enumerate(zip(same.tolist(), ids.tolist())):
        if least[i] < doc:
            yield k, 0, len(texts[i]) - length + 1
        elif i in windows:
            repeated = np.r_[False, windows[i] < doc, False]
            edges = np.flatnonzero(repeated[1:] != repeated[:-1])
            yield from ((k, int(a), int(b)) for a, b in zip(edges[::2], edges[1::2]))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays in one compressed value."""
    import zstandard

    sizes = np.array([a.nbytes for a in arrays], np.int64)
    return zstandard.ZstdCompressor(level=1).compress(b"".join([sizes.tobytes(), *[a.tobytes() for a in arrays]]))


def unpack(data: bytes, *types: type) -> list[np.ndarray]:
    """The arrays of a value that ``pack`` made."""
    import zstandard

    body = zstandard.ZstdDecompressor().decompress(data)
    ends = np.cumsum(np.r_[8 * len(types), np.frombuffer(body, np.int64, len(types))])
    return [np.frombuffer(body[a:b], kind) for a, b, kind in zip(ends, ends[1:], types)]


def _ordered(block: pa.Table) -> tuple[list[int], np.ndarray, list[bytes]]:
    """A block's documents in an order that does not depend on how they arrived."""
    ids, texts = block["id"].to_pylist(), block["bytes"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    return order, np.array([ids[i] for i in order], np.int64), [texts[i] for i in order]


def _runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of windows with one hash: their starts and their hashes, evenly spread."""
    hashes = window_hashes(np.frombuffer(text, np.uint8), length)
    starts = run_starts(hashes)
    hashes = hashes[starts]
    return starts, _mix(hashes, hashes, 0xC2B2AE3D27D4EB4F)


def _codes(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """A hash's task and 32 of its bits: enough to find candidates, which are then compared as text."""
    return (hashes >> np.uint64(32)) % np.uint64(tasks) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _shared_text(text: bytes, length: int, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a text's windows, and how many bytes of it each would send."""
    starts, hashes = _runs(text, length)
    codes, places = np.unique(_codes(hashes, tasks), return_inverse=True)
    widths = np.diff(np.r_[starts, max(len(text) - length + 1, 0)]) + length - 1
    return codes, np.bincount(places, widths, len(codes))


def portions(codes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The places of ``codes`` in portions of about ``SORT_BYTES`` by ``sizes``, equal codes together."""
    order = np.argsort(codes, kind="stable")
    starts = run_starts(codes[order])
    of_code = np.add.reduceat(sizes[order].astype(np.int64), starts)
    number = (np.cumsum(of_code) - of_code) // SORT_BYTES
    return np.split(order, starts[run_starts(number)][1:])


def widen_to_characters(text: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """``covered`` with all bytes of each UTF-8 character of which it marks any."""
    begins = np.flatnonzero(np.r_[True, text[1:] & 0xC0 != 0x80])
    return np.repeat(np.logical_or.reduceat(covered, begins), np.diff(np.r_[begins, len(text)]))


def remove_repeats(documents: DataFrame, length: int = 50, keep: list | None = None, whole_characters: bool = False) -> DataFrame:
    """Per document: ``n_bytes`` of its text, ``starts`` and ``ends`` of the byte
    ranges removed, and ``kept``, the other bytes joined (binary).

    A byte is removed if a string of ``length`` bytes over it also starts in a
    document with a smaller ``doc_id``; matches never cross documents and
    overlaps count. Null texts are empty. A null id counts as the largest, so
    such documents lose what others hold and take nothing from them; rows that
    repeat an id take nothing from each other. ``keep`` are the columns to
    return before these (default: ``doc_id``). With ``whole_characters``, a
    character of which some bytes are removed goes whole, so ``kept`` is text.
    """
    text = F.coalesce("text", F.lit(""))
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tasks = max(1, math.ceil(total / BLOCK_BYTES))
    blocks = documents.select(
        F.struct(*(keep or ["doc_id"])).alias("row"), F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"),
        text.cast("binary").alias("bytes"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(tasks)).cast("int").alias("block"))

    def send_hashes(key: tuple, block: pa.Table) -> pa.Table:
        found, sizes = zip(*[_shared_text(t, length, tasks) for t in block["bytes"].to_pylist()])
        codes, places, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        sizes = np.minimum(np.bincount(places, np.concatenate(sizes), len(codes)), 2 ** 32 - 1).astype(np.uint32)
        to = (codes >> np.uint64(32)).astype(np.int32)
        cuts = np.r_[run_starts(to), len(to)]
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"task": pa.array([to[p.start] for p in parts], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "data": pa.array([pack(np.diff(codes[p].astype(np.uint32), prepend=np.uint32(0)), counts[p].astype(np.uint32), sizes[p])
                                           for p in parts], pa.binary())})

    def answer_hashes(key: tuple, sent: pa.Table) -> pa.Table:
        parts = [unpack(d, np.uint32, np.uint32, np.uint32) for d in sent["data"].to_pylist()]
        codes = [np.cumsum(part[0], dtype=np.uint32) for part in parts]
        _, places = np.unique(np.concatenate(codes), return_inverse=True)
        with_it, around = (np.bincount(places, np.concatenate([part[k] for part in parts]))[places] for k in (1, 2))
        cuts = np.cumsum([len(c) for c in codes])[:-1]
        chosen, common = np.split(with_it > 1, cuts), np.split(around > COMMON_BYTES, cuts)
        base = np.uint64(key[0].as_py()) << np.uint64(32)
        return pa.table({"block": sent["block"].cast(pa.int32()),
                         "data": pa.array([pack(c[s] | base, m[s]) for c, s, m in zip(codes, chosen, common)], pa.binary())})

    def send_segments(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        replies = [unpack(d, np.uint64, np.bool_) for d in answers["data"].to_pylist()]
        shared = np.concatenate([np.empty(0, np.uint64), *[codes for codes, _ in replies]])
        common = np.concatenate([np.empty(0, np.bool_), *[often for _, often in replies]])[np.argsort(shared)]
        shared = np.sort(shared)
        _, ids, texts = _ordered(block)
        seen: dict[bytes, int] = {}
        settled, sent = [], []
        for row, (doc, text) in enumerate(zip(ids.tolist(), texts)):
            starts, hashes = _runs(text, length)
            if not len(starts) or not len(shared):
                continue
            codes = _codes(hashes, tasks)
            at = np.minimum(np.searchsorted(shared, codes), len(shared) - 1)
            hit = np.flatnonzero(shared[at] == codes)
            ends = np.r_[starts[1:], len(text) - length + 1]
            for a, b, code, often in zip(starts[hit].tolist(), ends[hit].tolist(), codes[hit].tolist(), common[at[hit]].tolist()):
                for start, end in ((i, i + 1) for i in range(a, b)) if often else ((a, b),):
                    segment = text[start:end + length - 1]
                    if seen.setdefault(segment, doc) < doc:
                        settled.append((row, start, end))
                    else:
                        if often:
                            code = _content_code(segment, tasks)
                        sent.append((code, row, start, doc, segment))
        rows, starts, ends = np.array(settled, np.int32).reshape(-1, 3).T
        out = [(key[0].as_py(), True, pack(rows, starts, ends))] if settled else []
        codes = np.array([s[0] for s in sent], np.uint64)
        to = codes >> np.uint64(32)
        order = np.argsort(to, kind="stable")
        for part in np.split(order, run_starts(to[order])[1:]) if sent else []:
            mine = [sent[i] for i in part]
            out.append((int(to[part[0]]), False, pack(
                codes[part], np.array([s[1] for s in mine], np.int32), np.array([s[2] for s in mine], np.int32),
                np.array([s[3] for s in mine], np.int64), np.array([len(s[4]) for s in mine], np.int32),
                np.frombuffer(b"".join(s[4] for s in mine), np.uint8))))
        return pa.table({"task": pa.array([o[0] for o in out], pa.int32()), "settled": pa.array([o[1] for o in out], pa.bool_()),
                         "block": pa.array([key[0].as_py()] * len(out), pa.int32()),
                         "data": pa.array([o[2] for o in out], pa.binary())})

    def answer_segments(key: tuple, sent: pa.Table) -> pa.Table:
        out, parts = [], []
        for settled, block, data in zip(*(sent[c].to_pylist() for c in ("settled", "block", "data"))):
            if settled:
                out.append((block, data))
            else:
                parts.append((block, *unpack(data, np.uint64, np.int32, np.int32, np.int64, np.int32, np.uint8)))
        if parts:
            blocks_of = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
            codes, rows, starts, ids = (np.concatenate([p[k] for p in parts]) for k in range(1, 5))
            segments = []
            for part in parts:
                body, ends = part[6].tobytes(), np.cumsum(part[5])
                segments += [body[e - n:e] for e, n in zip(ends.tolist(), part[5].tolist())]
            found = [np.empty((0, 3), np.int64)]
            for some in portions(codes, np.concatenate([part[5] for part in parts])):
                runs = np.array(list(find_repeats([segments[i] for i in some], ids[some], codes[some], length)), np.int64).reshape(-1, 3)
                found.append(np.column_stack([some[runs[:, 0]], runs[:, 1:]]))
            found = np.concatenate(found)
            to = blocks_of[found[:, 0]]
            order = np.argsort(to, kind="stable")
            for chosen in np.split(order, run_starts(to[order])[1:]) if len(order) else []:
                k, a, b = found[chosen].T
                out.append((int(to[chosen[0]]), pack(rows[k], (starts[k] + a).astype(np.int32), (starts[k] + b).astype(np.int32))))
        return pa.table({"block": pa.array([o[0] for o in out], pa.int32()), "data": pa.array([o[1] for o in out], pa.binary())})

    def cut(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        order, _, texts = _ordered(block)
        spans = [unpack(d, np.int32, np.int32, np.int32) for d in answers["data"].to_pylist()]
        rows, starts, ends = (np.concatenate([np.empty(0, np.int32), *[s[k] for s in spans]]) for k in range(3))
        by_row = np.argsort(rows, kind="stable")
        bounds = np.searchsorted(rows[by_row], np.arange(len(texts) + 1))
        gone, kept = [], []
        for row, text in enumerate(texts):
            mine = by_row[bounds[row]:bounds[row + 1]]
            depth = np.zeros(len(text) + 1, np.int64)
            np.add.at(depth, starts[mine], 1)
            np.add.at(depth, ends[mine] + length - 1, -1)
            covered = np.cumsum(depth)[:-1] > 0
            if whole_characters and covered.any():
                covered = widen_to_characters(np.frombuffer(text, np.uint8), covered)
            edges = np.flatnonzero(np.diff(np.r_[False, covered, False].astype(np.int8)))
            gone.append((edges[::2], edges[1::2]))
            kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes() if len(edges) else text)
        return pa.table({"row": block["row"].take(pa.array(order, pa.int64())), "n_bytes": pa.array(map(len, texts), pa.int64()),
                         "starts": pa.array([g[0] for g in gone], pa.list_(pa.int64())),
                         "ends": pa.array([g[1] for g in gone], pa.list_(pa.int64())), "kept": pa.array(kept, pa.binary())})

    hashes = blocks.groupBy("block").applyInArrow(send_hashes, "task int, block int, data binary")
    candidates = hashes.groupBy("task").applyInArrow(answer_hashes, "block int, data binary")
    segments = blocks.groupBy("block").cogroup(candidates.groupBy("block")).applyInArrow(
        send_segments, "task int, settled boolean, block int, data binary")
    verdicts = segments.groupBy("task").applyInArrow(answer_segments, "block int, data binary")
    schema = (StructType().add("row", blocks.schema["row"].dataType).add("n_bytes", LongType())
              .add("starts", ArrayType(LongType())).add("ends", ArrayType(LongType())).add("kept", BinaryType()))
    return blocks.groupBy("block").cogroup(verdicts.groupBy("block")).applyInArrow(
        cut, schema).select("row.*", "n_bytes", "starts", "ends", "kept")


def _content_code(segment: bytes, tasks: int) -> int:
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest(segment)
    return (value >> 32) % tasks << 32 | value & 0xFFFFFFFF
