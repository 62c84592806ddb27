"""Near duplicates by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.graph import connected_components
from retail_analytics.llm.batches import map_texts
from retail_analytics.session import materialize

BITS = 64


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of the shingles of ``words`` words of a text (ASCII upper case lowered).

    A bit is set if over half of the shingles' XXH64 hashes have it set. A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    # For bytes, lower() changes A-Z alone and split() cuts at space and \t to \r.
    found = text.encode().lower().split()
    if not found:
        return 0
    last = max(len(found) - words + 1, 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(found[i:i + words]), 42) for i in range(last)), ">u8", last)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, last, 65_536):
        votes += np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > last).tobytes(), "big", signed=True)


def block_masks(distance: int) -> list[int]:
    """Masks of which two fingerprints agree on at least one if they differ in
    at most ``distance`` bits.

    The bits are split into ``distance`` + 5 blocks. The differing bits touch at
    most ``distance`` of them, so some five blocks agree in full.
    """
    blocks = np.array_split(np.arange(BITS), distance + 5)
    return [sum(1 << int(bit) for block in chosen for bit in block) for chosen in combinations(blocks, 5)]


def link_block(prints: np.ndarray, free: list[int], distance: int) -> np.ndarray:
    """For each of the distinct fingerprints of a block, the smallest one that it
    reaches over steps of at most ``distance`` bits within the block.

    ``free`` are the bits in which they can differ. Small blocks compare all
    pairs. Larger ones hold a label for each setting of the free bits and
    spread the smallest label ``distance`` bits far until nothing changes, so
    the work follows the size of the block, not its square.
    """
    prints = np.sort(prints)
    if len(prints) <= 512:
        # Of signed integers, NumPy counts the bits of the absolute value.
        near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= distance
        labels = np.arange(len(prints))
        while True:
            spread = np.where(near, labels[None, :], len(prints)).min(axis=1)
            if (spread == labels).all():
                return np.stack([prints, prints[labels]], axis=1)
            labels = spread
    place = np.zeros(len(prints), np.int64)
    for k, bit in enumerate(free):
        place |= ((prints >> np.int64(bit)) & 1) << k
    labels = np.full(1 << len(free), len(prints), np.int32)
    labels[place] = np.arange(len(prints), dtype=np.int32)
    while True:
        spread = labels
        for _ in range(distance):
            wider = spread.copy()
            for k in range(len(free)):
                np.minimum(wider.reshape(-1, 2, 1 << k), spread.reshape(-1, 2, 1 << k)[:, ::-1], out=wider.reshape(-1, 2, 1 << k))
            spread = wider
        found = spread[place]
        if (found == labels[place]).all():
            return np.stack([prints, prints[found]], axis=1)
        labels[place] = found


def near_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (``fingerprint``) that
    connect all those at most ``distance`` bits apart.

    Fingerprints meet in the blocks they share; there their distances are
    verified and each is linked to the smallest it reaches. A block fixes
    five of the ``distance`` + 5 parts, so it can hold no more than two to the
    power of the free bits (2**19 for a distance of 2), whatever the input.
    """
    masks = block_masks(distance)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared"))
                               for i, m in enumerate(masks)]))
    blocks = (prints.select("fingerprint", keys.alias("block")).groupBy("block")
              .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)
              .select(F.col("block.mask").alias("mask"), "prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for mask, members in zip(batch["mask"].to_pylist(), batch["prints"]):
                free = [bit for bit in range(BITS) if not masks[mask] >> bit & 1]
                links = link_block(members.values.to_numpy(), free, distance)
                found.append(links[links[:, 0] != links[:, 1]])
            a, b = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], names=["a", "b"])

    return blocks.mapInArrow(run, "a bigint, b bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def group_near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2, keep: list | None = None) -> DataFrame:
    """Per document: its ``fingerprint`` (a 64-bit integer), ``component_id``,
    the smallest ``doc_id`` that it reaches over fingerprints at most
    ``distance`` bits apart, itself included, and ``component``, the smallest
    fingerprint so reached, which tells groups apart whatever their ids.

    Documents with one fingerprint are reduced to one row before any are
    compared, so groups of exact copies cost nothing. Null and blank texts
    have fingerprint 0 and are linked like any other. A null id is returned
    as it is and never names a component unless its group has no other id.
    ``keep`` are further columns to return.
    """
    def run(texts: list[str]) -> dict:
        return {"fingerprint": pa.array([fingerprint(t, words) for t in texts], pa.int64())}

    prints = materialize(map_texts(documents, run, "fingerprint bigint", ["doc_id", *(keep or [])]))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reached = connected_components(near_prints(firsts.select("fingerprint"), distance))
    firsts = firsts.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    groups = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    found = firsts.join(groups, "component").select("fingerprint", "component_id", "component")
    return prints.join(found, "fingerprint").select(*prints.columns, "component_id", "component")


def drop_near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The document of smallest id of each near-duplicate group, with all its columns.

    One row stays of each group, also where its smallest id is repeated or all its ids are null.
    """
    groups = group_near_duplicates(documents, words, distance, keep=[F.struct("*").alias("row")])
    return groups.where("doc_id <=> component_id").dropDuplicates(["component"]).select("row.*")
