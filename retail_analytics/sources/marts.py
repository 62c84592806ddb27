"""Writing marts: new tables, replacements and appends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_MODES = {"errorifexists", "overwrite", "append"}


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def write_mart(df: DataFrame, target: str, mode: str = "errorifexists",
               partition_by: list[str] | None = None) -> None:
    """Save ``df`` as table ``target``: a path (Parquet) or a catalog name.

    ``errorifexists`` refuses to replace an existing table, ``overwrite``
    replaces it and ``append`` adds rows, matching columns by name.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {sorted(_MODES)}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: to a sibling first, then renamed over ``path``."""
    jvm = spark.sparkContext._jvm
    fs, target = _hadoop_fs(spark, path)
    sibling = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}")
    out = fs.create(sibling, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(
        fs.makeQualified(sibling), fs.makeQualified(target), options)


def get_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, target = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether a finished version of the table at path ``target`` exists."""
    return path_exists(spark, f"{target}/_current") or path_exists(spark, f"{target}/_SUCCESS")


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the table at ``target``, a path or a catalog name."""
    if not _is_path(target):
        return spark.table(target)
    version = get_text(spark, f"{target}/_current")
    return spark.read.parquet(f"{target}/_versions/{version}" if version else target)


def replace_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Replace table ``target`` so that readers always find a whole table.

    A catalog table is overwritten by the catalog in one commit. At a path,
    each version has a folder of its own, and the file ``_current`` names the
    one that ``read_mart`` reads. It is switched in one step once the new
    version is complete, so a stop at any point leaves the old table or the
    new one. Earlier versions stay for readers that still use them.
    """
    if not _is_path(target):
        write_mart(df, target, mode="overwrite", partition_by=partition_by)
        return
    target, version = target.rstrip("/"), uuid.uuid4().hex
    write_mart(df, f"{target}/_versions/{version}", partition_by=partition_by)
    use_version(df.sparkSession, target, version)


def use_version(spark: SparkSession, target: str, version: str) -> None:
    """Switch readers of the table at path ``target`` to a complete version of it."""
    put_text(spark, f"{target}/_current", version)
