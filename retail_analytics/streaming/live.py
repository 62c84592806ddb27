"""Order lines as a stream: bronze ingest, validation, merges and live marts.

The source is a folder (or file) of Parquet order-line exports read with
the declared schema, in the order the files arrive. Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off; sinks are either Spark's exactly-once file sink or ``foreachBatch``
writes that are idempotent per micro-batch.

Marts that late and restated lines must correct (monthly profit, active
customers, store-day revenue, the sales overview) are kept by merging each
micro-batch into a line table partitioned by order month (latest version
wins) and recomputing only the months that batch touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from retail_analytics.functions import conform, month_start
from retail_analytics.operators import lines as L
from retail_analytics.operators import quality as Q
from retail_analytics.operators import retention as RT
from retail_analytics.operators import sales as S
from retail_analytics.operators.quality import utc_date
from retail_analytics.plans import jobs as J
from retail_analytics.plans import reports as R
from retail_analytics.schemas import ORDER_LINES
from retail_analytics.session import materialize
from retail_analytics.sources import read_table
from retail_analytics.sources.marts import path_exists

# What the tables of distinct rows are partitioned by: the micro-batch that
# wrote them and the UTC day on which the export took them.
BATCH_COLUMNS = [StructField("batch_id", LongType()), StructField("ingest_day", DateType())]


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines of ``source`` as a stream with the declared schema."""
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _source(location: str) -> str:
    # A one-character class turns the table's path into a glob, which the
    # file stream source accepts for a single file as well as for a folder
    # of exports.
    return f"{location.rstrip('/')}/order_line[s].parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _unseen(spark: SparkSession, batch: DataFrame, batch_id: int, tables: list[str]) -> DataFrame:
    """The distinct rows of ``batch`` that no other micro-batch has put in ``tables``.

    Equal rows share their ingestion day, so only the batch's own days are
    read; rows may arrive in any order and as late as they like. What an
    earlier try of the same batch wrote is left out, so it is written again.
    """
    day = utc_date(F.col("ingested_at"))
    # One value per ingestion day: bounded by the calendar.
    days = [r[0] for r in batch.select(day).distinct().collect()]
    rows = batch
    for table in tables:
        if path_exists(spark, table):
            stored = spark.read.schema(StructType([*ORDER_LINES.fields, *BATCH_COLUMNS])).parquet(table)
            same_day = F.col("ingest_day").isin([d for d in days if d is not None]) | F.col("ingest_day").isNull()
            rows = rows.subtract(stored.where((F.col("batch_id") != batch_id) & same_day).select(*batch.columns))
    return materialize(rows.distinct().withColumn("ingest_day", day))


def _write_batch(rows: DataFrame, batch_id: int, table: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ingest_day").parquet(
        f"{table}/batch_id={batch_id}")


def stream_order_lines_ingest(spark: SparkSession, location: str, target: str | None = None,
                              source: str | None = None) -> DataFrame:
    """Append distinct order-line rows to a bronze table as they arrive.

    Exact repeats are written once, however far apart they arrive; restated
    versions differ in content and are all kept. Each micro-batch owns a
    folder of the table and replaces it if it runs again, so a restart
    neither loses nor repeats rows. Returns the bronze table.
    """
    root = target or J.job_root(spark, "stream_order_lines_ingest")
    bronze, checkpoint = f"{root}/bronze_order_lines", f"{root}/_checkpoints/bronze"

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_unseen(spark, batch, batch_id, [bronze]), batch_id, bronze)

    query = (order_line_stream(spark, source or _source(location)).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(ORDER_LINES).parquet(bronze).select(*ORDER_LINES.fieldNames())


def stream_first_purchases(spark: SparkSession, location: str, target: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Keep each customer's first order date and cohort month as lines arrive.

    The mart holds each customer's first date per order month, of which a
    micro-batch rewrites the months it touches; the result is the least of
    them. A late line thus moves a customer earlier, and a restatement that
    changes a line's date or customer counts as its latest version says.
    """
    root = _month_marts(spark, "stream_first_purchases", location, target, source, {"first_by_month": lambda lines: (
        lines.groupBy("customer_id", month_start(F.col("order_date")).alias("ymd"))
        .agg(F.min("order_date").alias("first_buy_date")))})
    firsts = (spark.read.parquet(f"{root}/first_by_month").where("customer_id IS NOT NULL")
              .groupBy("customer_id").agg(F.min("first_buy_date").alias("first_buy_date")))
    return conform(firsts.withColumn("reg_date", month_start(F.col("first_buy_date"))), R.FIRST_PURCHASE_COLUMNS)


def _month_marts(spark: SparkSession, name: str, location: str, target: str | None, source: str | None,
                 marts: dict[str, Callable[[DataFrame], DataFrame]]) -> str:
    """Run the order-line stream into a line table and month-partitioned
    marts. ``marts`` maps a mart name to a function from the current lines
    of some months to the mart rows of those months (with a ``ymd``
    column). Returns the root folder."""
    root = target or J.job_root(spark, name)
    table, checkpoint = f"{root}/order_lines", f"{root}/_checkpoints/{name}"
    rows = order_line_stream(spark, source or _source(location))

    def merge(batch: DataFrame, batch_id: int) -> None:
        months = J.merge_lines(spark, batch, table)
        if months:
            lines = spark.read.parquet(table).where(J.in_months(months)).drop("ymd")
            for mart, build in marts.items():
                J.write_months(build(lines), f"{root}/{mart}", months)
        J.finish_merge(spark, table)

    query = (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
             .trigger(availableNow=True).start())
    _run(query)
    return root


def stream_upsert_order_lines(spark: SparkSession, location: str, target: str | None = None,
                              source: str | None = None) -> DataFrame:
    """Merge the order-line stream into a line table keyed by order and line,
    restated versions replacing earlier ones. Returns the line table."""
    root = _month_marts(spark, "stream_upsert_order_lines", location, target, source, {})
    return conform(spark.read.parquet(f"{root}/order_lines"), R.LINE_COLUMNS)


def stream_monthly_profit(spark: SparkSession, location: str, target: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Monthly profit kept current from the stream; late and restated lines
    rewrite the months they touch. Returns the mart."""
    products = read_table(spark, location, "products")

    def build(lines: DataFrame) -> DataFrame:
        sales = L.priced_lines(lines, products)
        return sales.groupBy("ymd").agg(F.sum("profit").alias("total_profit"))

    root = _month_marts(spark, "stream_monthly_profit", location, target, source, {"monthly_profit": build})
    mart = spark.read.parquet(f"{root}/monthly_profit")
    out = mart.select(F.year("ymd").alias("year"), F.month("ymd").alias("month"), "total_profit")
    return conform(out, R.MONTHLY_PROFIT_COLUMNS)


def stream_monthly_active_customers(spark: SparkSession, location: str, target: str | None = None,
                                    source: str | None = None) -> DataFrame:
    """Distinct known buying customers per month, kept current from the stream."""
    customers = read_table(spark, location, "customers")
    root = _month_marts(spark, "stream_monthly_active_customers", location, target, source,
                        {"monthly_active_customers": lambda lines: RT.monthly_active_customers(lines, customers)})
    return conform(spark.read.parquet(f"{root}/monthly_active_customers"), R.MAC_COLUMNS)


STORE_DAY_COLUMNS = ("store_id bigint, order_date date, total_revenue decimal(38,2), total_profit decimal(38,2), "
                     "total_quantity bigint, num_lines bigint")


def stream_store_daily_revenue(spark: SparkSession, location: str, target: str | None = None,
                               source: str | None = None) -> DataFrame:
    """Revenue, profit, units and lines per store and order day, kept current
    from the stream (priced lines of known stores; latest versions)."""
    products, stores = read_table(spark, location, "products"), read_table(spark, location, "stores")

    def build(lines: DataFrame) -> DataFrame:
        sales = L.priced_lines(lines, products).join(stores.select("store_id"), "store_id", "left_semi")
        return sales.groupBy("store_id", "order_date", "ymd").agg(
            F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit"),
            F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("num_lines"))

    root = _month_marts(spark, "stream_store_daily_revenue", location, target, source, {"store_daily": build})
    return conform(spark.read.parquet(f"{root}/store_daily"), STORE_DAY_COLUMNS)


def stream_sales_overview(spark: SparkSession, location: str, target: str | None = None,
                          source: str | None = None) -> DataFrame:
    """The dashboard mart kept current from the stream."""
    products, stores = read_table(spark, location, "products"), read_table(spark, location, "stores")
    root = _month_marts(spark, "stream_sales_overview", location, target, source,
                        {"sales_overview": lambda lines: S.sales_overview(lines, products, stores)})
    return conform(spark.read.parquet(f"{root}/sales_overview"), R.SALES_OVERVIEW_COLUMNS)


def stream_validate_order_lines(spark: SparkSession, location: str, target: str | None = None,
                                source: str | None = None) -> DataFrame:
    """Check each distinct arriving row and route rule breakers to a quarantine table.

    Rules apply to the row alone, in order: quantity not above 0, delivery
    before order, unknown customer, product or store (stream-static
    lookups). Valid rows go to the accepted table. A row that has arrived
    before, in either table, is not written again. Each micro-batch owns a
    folder of both tables and replaces it if it runs again after a restart.
    Returns the quarantine table.
    """
    root = target or J.job_root(spark, "stream_validate_order_lines")
    accepted, quarantine = f"{root}/accepted_order_lines", f"{root}/quarantine_order_lines"
    checkpoint = f"{root}/_checkpoints/validate"
    customers, products, stores = (read_table(spark, location, n) for n in ("customers", "products", "stores"))

    def route(batch: DataFrame, batch_id: int) -> None:
        fresh = _unseen(spark, batch, batch_id, [accepted, quarantine])
        checked = materialize(Q.line_rejections(fresh, customers, products, stores))
        _write_batch(checked.where("reason IS NULL").drop("reason"), batch_id, accepted)
        _write_batch(checked.where("reason IS NOT NULL"), batch_id, quarantine)

    query = (order_line_stream(spark, source or _source(location)).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(route).trigger(availableNow=True).start())
    _run(query)
    found = spark.read.schema(StructType([*ORDER_LINES.fields, StructField("reason", StringType())])).parquet(quarantine)
    return conform(found, R.QUARANTINE_COLUMNS)
