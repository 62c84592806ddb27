"""Exact global row positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.session import materialize


def global_positions(df: DataFrame, order_cols: list[str], name: str = "position",
                     total_name: str | None = None, num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order of
    ``order_cols``, which must be unique per row.

    The rows are range-partitioned on the sort key (Spark samples the key to
    choose the bounds, so partitions are balanced even when many rows share
    one value of the first column). Each range is numbered locally and
    shifted by the number of rows in earlier ranges. Both uses of the
    range-partitioned rows read the same shuffle, so the counts and the rows
    always agree. Only one row per range reaches the offsets table.
    ``total_name``, if given, adds the number of rows to every row. When
    the session has a shared checkpoint folder the ranged rows are written
    there and read back, which also fixes them against recomputation.
    """
    spark = df.sparkSession
    extra = [c for c in df.columns if c not in order_cols]
    if extra:
        # Number the sort key alone, then join the other columns back on it:
        # with only key columns, both uses of the range shuffle need the same
        # columns, so column pruning cannot split it into two shuffles.
        keys = global_positions(df.select(*order_cols), order_cols, name, total_name, num_ranges)
        return df.join(keys, order_cols)
    parts = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_cols).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    local = Window.partitionBy("_range").orderBy(*order_cols)
    out = (ranged.join(F.broadcast(offsets), "_range")
           .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("bigint")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("bigint"))
    return out.drop("_range", "_offset", "_total")
