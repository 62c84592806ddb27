"""Running a function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Entries that a worker's memo of words holds before it starts anew.
MEMO_WORDS = 1_000_000
# Rows handed to a function at once; a batch of very long texts stays small.
BATCH_ROWS = 500
SLICE_BYTES = 8 << 20  # text in a slice of a batch


LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def split_words(text: str) -> list[str]:
    """``text`` cut at each space that a character other than white space follows.

    The space belongs to the word after it: words but the first start with one
    that is left out here.
    """
    return re.split(r" (?=\S)", text) if LOOSE_SPACE.search(text) else text.split(" ")


class Memo(dict):
    """A dict that makes missing values with ``make`` and stays bounded."""

    def __init__(self, make: Callable, limit: int = MEMO_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def map_texts(df: DataFrame, function: Callable[[list[str]], dict[str, pa.Array | list]], schema: str,
              keep: list | None = None, text: str = "text") -> DataFrame:
    """Apply ``function`` to the texts of ``df`` (null: empty), a batch of rows at a time.

    It returns the values of the new columns, declared in ``schema``. The
    result holds them after the columns ``keep`` (default: ``doc_id``); other
    columns are not read, so their names cannot clash.
    """
    kept = df.select(*(keep or ["doc_id"]))
    names = kept.columns
    fields = StructType([*kept.schema.fields, *StructType.fromDDL(schema).fields])
    rows = df.select(*(keep or ["doc_id"]), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                made = function(batch.column(len(names)).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(_array, made.values())],
                                                 names=[*names, *made])

    return rows.mapInArrow(run, fields)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that each part holds about ``SLICE_BYTES`` of text in its last column, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop
