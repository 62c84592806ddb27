"""Session settings the library relies on, and checkpoint handling."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job wants: adaptive execution (runtime coalescing and skew
# splitting of shuffles), UTC session time, and ANSI arithmetic left on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "retail_analytics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured.

    The folder comes from ``SparkContext.setCheckpointDir`` or from the
    ``spark.checkpoint.dir`` setting; when only the setting is present it is
    applied to the context so that ``DataFrame.checkpoint`` can use it.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    return None


# Folders that ``materialize`` has made in this process and not yet removed.
_written: list[str] = []


def remove_copies(spark: SparkSession) -> int:
    """Delete the copies that ``materialize`` has written in this process; returns their number.

    Call it once the results that were built on them have been written or
    collected: frames that still read a copy fail afterwards.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    count = len(_written)
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(conf).delete(path, True)
    return count


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table under the
    session's shared checkpoint folder and reading it back.

    Later uses read the written files, so the rows are computed once and
    stay fixed even if executors are lost. (An eager RDD checkpoint would
    compute them twice: once to count and once to write.) The files live in
    the checkpoint folder until ``remove_copies`` deletes them.

    Without a shared checkpoint folder the frame is returned unchanged and is
    recomputed by each action; every caller builds deterministic plans, so the
    result is the same either way.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        return df
    path = f"{base.rstrip('/')}/materialized/{uuid.uuid4().hex}"
    _written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
