"""Small DataFrame helpers: typed output projection and bounded broadcasts."""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bounds on a dimension that may be broadcast to every task: bytes of
# its input files, the number of those files, and rows when it has no files.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
BROADCAST_MAX_FILES = 1_000
BROADCAST_MAX_ROWS = 500_000


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """``"a bigint, b decimal(38,2)"`` -> ``[("a", "bigint"), ("b", "decimal(38,2)")]``."""
    parts = re.split(r",\s+(?=[A-Za-z_][A-Za-z_0-9]*\s)", spec.strip())
    out = []
    for part in parts:
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns of ``spec`` in order, each cast to its declared type."""
    return df.select([F.col(name).cast(dtype).alias(name) for name, dtype in parse_columns(spec)])


def _statuses(df: DataFrame, paths: list[str]) -> list:
    sc = df.sparkSession.sparkContext
    conf, found = sc._jsc.hadoopConfiguration(), []
    for name in paths:
        path = sc._jvm.org.apache.hadoop.fs.Path(name)
        found.append(path.getFileSystem(conf).getFileStatus(path))
    return found


def _input_bytes(df: DataFrame, max_files: int) -> int | None:
    """Total size of the files ``df`` reads, or None if it reads none or more
    than ``max_files``. Metadata only: no Spark job runs."""
    files = df.inputFiles()
    return sum(s.getLen() for s in _statuses(df, files)) if files and len(files) <= max_files else None


def input_state(*frames: DataFrame) -> str:
    """A digest of the files that ``frames`` read: names, sizes and times of change.

    It changes when files are added, removed or replaced. Of a table of very
    many files, all names but only the folders' times are looked at.
    """
    state = []
    for df in frames:
        files = sorted(df.inputFiles())
        paths = files if len(files) <= BROADCAST_MAX_FILES else sorted({name.rpartition("/")[0] for name in files})
        state.append([files, [(s.getLen(), s.getModificationTime()) for s in _statuses(df, paths)]])
    return hashlib.sha256(json.dumps(state).encode()).hexdigest()


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
                      max_rows: int = BROADCAST_MAX_ROWS, max_files: int = BROADCAST_MAX_FILES,
                      by_rows: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only if it is provably small.

    For a frame read from files the bound is the size of those files (the
    dimensions are projections, filters and aggregates of their scans, so
    they are never larger than their input); this is a metadata check. A
    frame with no input files (built in memory) is counted, stopping after
    ``max_rows + 1`` rows; so is any frame with ``by_rows``, for frames that
    hold many more or far fewer rows than their files. A larger frame is returned unmarked, so the join
    falls back to a shuffle join that adaptive execution can still convert
    at run time.
    """
    if not by_rows:
        size = _input_bytes(df, max_files)
        if size is not None:
            return F.broadcast(df) if size <= max_bytes else df
        if df.inputFiles():
            return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
