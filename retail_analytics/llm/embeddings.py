"""Near duplicates among embeddings by product quantisation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.graph import connected_components
from retail_analytics.llm.vectors import matrix_of
from retail_analytics.session import materialize

FIT_VECTORS = 20_000  # most vectors that the index is fitted on
# Cells of the coarse quantiser grow with the table up to MOST_CELLS; residuals are coded in SUBSPACES parts of CODES values.
CELL_VECTORS, LEAST_CELLS, MOST_CELLS = 1_000, 16, 512
SUBSPACES, CODES = 8, 64
BLOCK_VECTORS = 4_096  # vectors that a task looks for neighbours of
STEP_VECTORS = 256  # of these, how many are compared at once
SLACK = 1e-5  # rounding allowed for in distances of unit vectors


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centres = points[np.random.default_rng(3).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T * -2 + (centres ** 2).sum(1)).argmin(1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class VectorIndex:
    """Coarse centres, and for each subspace of the residuals its code vectors."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    def distances(self, units: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((units ** 2).sum(1)[:, None] - 2 * units @ self.centres.T + (self.centres ** 2).sum(1), 0))

    def probes(self, units: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and which cells may hold a neighbour of it within ``radius``.

        A neighbour in cell c lies on the far side of the plane between c and
        the vector's own centre, so its distance is at least that to the plane.
        """
        far = self.distances(units)
        own = far.argmin(1)
        squares = (self.centres ** 2).sum(1)
        apart = np.sqrt(np.maximum(squares[:, None] - 2 * self.centres @ self.centres.T + squares, 0))[own]
        to_plane = (far ** 2 - far[np.arange(len(far)), own][:, None] ** 2) / np.maximum(2 * apart, 1e-12)
        near = (to_plane <= radius + SLACK) | (apart < SLACK)
        near[np.arange(len(far)), own] = True
        return own, near

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        parts = np.array_split(residuals, len(self.codebooks), axis=1)
        return np.stack([(p @ b.T * -2 + (b ** 2).sum(1)).argmin(1) for p, b in zip(parts, self.codebooks)], 1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([b[codes[:, k]] for k, b in enumerate(self.codebooks)], axis=1)

    def any_near(self, queries: np.ndarray, cells: np.ndarray, codes: np.ndarray, errors: np.ndarray, radius: float) -> np.ndarray:
        """Which of the coded vectors may be within ``radius`` of a query.

        Distances are looked up in a table per query, cell and subspace. A code
        is off by ``errors``, which are known, so no true neighbour is missed.
        """
        found = np.zeros(len(codes), bool)
        for cell in np.unique(cells):
            mine = np.flatnonzero(cells == cell)
            parts = np.array_split(queries - self.centres[cell], len(self.codebooks), axis=1)
            tables = [(p ** 2).sum(1)[:, None] - 2 * p @ b.T + (b ** 2).sum(1) for p, b in zip(parts, self.codebooks)]
            for some in np.array_split(mine, 1 + len(mine) // BLOCK_VECTORS):
                total = sum(table[:, codes[some, k]] for k, table in enumerate(tables))
                found[some] |= (total <= (radius + errors[some] + SLACK) ** 2).any(axis=0)
        return found


def fit_index(vectors: DataFrame, width: int, cells: int, sample: int = FIT_VECTORS) -> VectorIndex:
    """Fit an index of at most ``cells`` cells on at most ``sample`` rows of ``vectors`` (``id``, ``embedding`` of length ``width``)."""
    rows = vectors.select("id", "embedding").orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").toArrow()
    points = rows.column(0).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    points = unit(points)
    centres = k_means(points, cells)
    index = VectorIndex(centres, [])
    residuals = points - centres[index.distances(points).argmin(1)]
    return VectorIndex(centres, [k_means(p, CODES) for p in np.array_split(residuals, min(SUBSPACES, width), axis=1)])


def unit(matrix: np.ndarray) -> np.ndarray:
    """Each row divided by its length; first by its largest component, so that no square overflows."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spread_labels(pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``labels`` of nodes once each node has the smallest label that it reaches over ``pairs``."""
    while True:
        new = labels.copy()
        np.minimum.at(new, pairs[:, 0], labels[pairs[:, 1]])
        np.minimum.at(new, pairs[:, 1], labels[pairs[:, 0]])
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def link_embeddings(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per vector: ``n_links``, the others of its label whose cosine with it is at
    least ``cosine``, and ``component_id``, the smallest ``vec_id`` it reaches by links.

    Equal vectors of a label are first reduced to one with a count. Each is filed
    in the cell of its nearest centre and coded by its residual. Codes, a few
    bytes each, are sent to every cell that can hold a neighbour; the few vectors
    whose coded distance to one there is small enough follow, and their cosines
    are computed in double precision. Large cells are split over tasks. Tasks
    return counts and a spanning set of links, never all pairs.

    Vectors without a label, without length, or with null or non-finite
    components link with nothing and form their own component. Vectors of
    different lengths link with none of each other; each length has an index of
    its own. Rows that repeat an id count as separate vectors.
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    usable = ("label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0) "
              "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    firsts = materialize(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
                         .withColumn("width", F.size("embedding")))
    none = rows.select(F.col("vec_id").alias("id"), F.lit(0).cast("bigint").alias("n"), F.col("vec_id").alias("to")).limit(0)
    found = none
    for width, total in sorted(tuple(r) for r in firsts.groupBy("width").count().collect()):  # few lengths occur in one table
        found = found.union(find_links(firsts.where(F.col("width") == width), width, total, cosine))
    found = materialize(found)
    links = found.groupBy("id").agg(F.sum("n").alias("links"))
    reached = connected_components(found.where("id <> to").select(F.col("id").alias("a"), F.col("to").alias("b")))
    firsts = (firsts.join(links, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return rows.join(firsts, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def find_links(vectors: DataFrame, width: int, total: int, cosine: float) -> DataFrame:
    """Links among ``total`` distinct vectors of length ``width`` (``label``, ``id``, ``n``, ``embedding``).

    Rows hold an ``id`` with ``n`` vectors linked to it, or with another id ``to``
    of its component; the latter connect each component.
    """
    index = fit_index(vectors, width, min(MOST_CELLS, max(LEAST_CELLS, total // CELL_VECTORS)))
    radius = math.sqrt(max(0.0, 2 - 2 * cosine))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = unit(matrix_of(batch["embedding"], width)[1])
            own, near = index.probes(units, radius)
            residuals = units - index.centres[own]
            codes = index.encode(residuals)
            errors = np.linalg.norm(residuals - index.decode(codes), axis=1)
            places = np.r_[0, np.cumsum(near.sum(1))]
            yield pa.record_batch({
                "label": batch["label"], "id": batch["id"], "n": batch["n"], "cell": pa.array(own, pa.int32()),
                "near": pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(np.nonzero(near)[1], pa.int32())),
                "code": packed(codes), "error": errors, "unit": packed(units)})

    filed = materialize(vectors.mapInArrow(file, "label bigint, id bigint, n bigint, cell int, near array<int>, code binary, error double, unit binary"))
    sizes = materialize(filed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    asking = filed.join(sizes, ["label", "cell"]).select("label", "cell", part.alias("part"), "id", "n", "unit")
    to = filed.select("label", F.explode("near").alias("cell"), "id", F.col("cell").alias("filed"), "code", "error").join(sizes, ["label", "cell"])
    lists = to.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    # Columns under new identities, as both sides of the groups below come from one table.
    asking = asking.select(*[F.col(c).alias(c) for c in asking.columns])
    block = ["label", "cell", "part"]

    def choose(key: tuple, queries: pa.Table, coded: pa.Table) -> pa.Table:
        units, codes = unpacked(queries["unit"], np.float64), unpacked(coded["code"], np.uint8)
        found, here = np.zeros(coded.num_rows, bool), np.isin(coded["id"].to_numpy(), queries["id"].to_numpy())
        for start in range(0, len(units), STEP_VECTORS):
            left = np.flatnonzero(~found & ~here)
            found[left] = index.any_near(units[start:start + STEP_VECTORS], coded["filed"].to_numpy()[left], codes[left], coded["error"].to_numpy()[left], radius)
        return coded.select([*block, "id"]).filter(pa.array(found))

    def compare(queries: pa.Table, sent: pa.Table) -> pa.Table:
        others = pa.concat_tables([t.select(["id", "n", "unit"]) for t in (queries, sent)])
        q_ids, ids, counts = queries["id"].to_numpy(), others["id"].to_numpy(), others["n"].to_numpy()
        units, q_units = unpacked(others["unit"], np.float64), unpacked(queries["unit"], np.float64)
        nodes, local = np.unique(np.r_[q_ids, ids], return_inverse=True)
        labels, links = np.arange(len(nodes)), np.zeros(len(q_ids), np.int64)
        for start in range(0, len(q_ids) if len(ids) else 0, STEP_VECTORS):
            near = np.argwhere(q_units[start:start + STEP_VECTORS] @ units.T >= cosine - 1e-15) + [start, 0]
            near = near[q_ids[near[:, 0]] != ids[near[:, 1]]]
            np.add.at(links, near[:, 0], counts[near[:, 1]])
            labels = spread_labels(np.stack([local[near[:, 0]], local[len(q_ids) + near[:, 1]]], 1), labels)
        linked, moved = np.flatnonzero(links), np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.table({"id": np.r_[q_ids[linked], nodes[moved]], "n": np.r_[links[linked], np.zeros(len(moved), np.int64)],
                         "to": np.r_[q_ids[linked], nodes[labels[moved]]]})

    wanted = asking.groupBy(*block).cogroup(lists.groupBy(*block)).applyInArrow(choose, "label bigint, cell int, part int, id bigint")
    others = wanted.join(filed.select("id", "n", "unit"), "id")
    return asking.groupBy(*block).cogroup(others.groupBy(*block)).applyInArrow(compare, "id bigint, n bigint, to bigint")


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row of ``matrix`` as its bytes."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], pa.binary())


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The matrix whose rows ``packed`` made bytes."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1) if rows else np.empty((0, 1), kind)
