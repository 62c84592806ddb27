"""Packing vectors of a table into blocks that tasks compute on together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_width(vectors: DataFrame) -> int:
    """The most frequent length of the column ``embedding``, the smaller of equally frequent ones; 0 if all are null or empty."""
    widths = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    first = widths.orderBy(F.desc("n"), "width").first()
    return first["width"] if first else 0


def matrix_of(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a list column are usable, and those as a matrix of doubles.

    Usable are those that are not null or empty, have ``width`` components
    and hold neither nulls nor non-finite numbers.
    """
    rows = column.to_pylist()
    good = np.array([bool(r) and len(r) == width and None not in r for r in rows], bool)
    matrix = np.array([r for r, ok in zip(rows, good) if ok], float).reshape(good.sum(), width)
    finite = np.isfinite(matrix).all(axis=1)
    good[good] = finite
    return good, matrix[finite]


def runs_of(keys: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """The places of each distinct row of ``keys``, at most ``most`` at a time."""
    if not len(keys):
        return
    _, group = np.unique(keys, axis=0, return_inverse=True)
    order = np.argsort(group.ravel(), kind="stable")
    cuts = np.flatnonzero(np.diff(group.ravel()[order])) + 1
    for places in np.split(order, cuts):
        yield from (places[i:i + most] for i in range(0, len(places), most))
