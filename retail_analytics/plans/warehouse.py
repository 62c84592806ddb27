"""Jobs that publish tables for the dashboard and check those already published.

Tables are saved and read as in ``plans.jobs``: Parquet folders under a target,
each replaced in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, conform, month_start
from retail_analytics.operators import calendar as CAL
from retail_analytics.operators import dimensions as D
from retail_analytics.operators import lines as L
from retail_analytics.operators import people as P
from retail_analytics.operators import retention as RT
from retail_analytics.operators import sales as S
from retail_analytics.plans import reports as R
from retail_analytics.plans.jobs import job_root
from retail_analytics.session import materialize
from retail_analytics.sources import load_tables, read_mart, replace_table, write_mart
from retail_analytics.sources.marts import table_exists, use_version

CUSTOMER_DIM_COLUMNS = ("customer_id bigint, name string, gender string, birthday date, city string, state_code string, "
                        "state string, zip_code string, country string, continent string")
PRODUCT_DIM_COLUMNS = ("product_id bigint, product_name string, brand string, color string, unit_cost_usd decimal(12,2), "
                       "unit_price_usd decimal(12,2), subcategory_id string, subcategory string, category_id string, category string")
STORE_DIM_COLUMNS = "store_id bigint, country string, state string, square_meters int, open_date date"
FACT_COLUMNS = ("order_id bigint, line_item int, order_date date, delivery_date date, customer_id bigint, product_id bigint, "
                "store_id bigint, quantity int, currency_code string, revenue decimal(38,2), profit decimal(38,2)")
STAR_COLUMNS = ("order_id bigint, line_item int, order_date date, customer_id bigint, product_id bigint, store_id bigint, "
                "customer_country string, gender string, store_country string, category string, quantity int, "
                "revenue decimal(38,2), profit decimal(38,2)")
RECONCILIATION_COLUMNS = ("mart string, month date, mart_total decimal(38,2), lines_total decimal(38,2), "
                          "difference decimal(38,2)")
ROLLUP_COLUMNS = ("ymd date, country string, category string, total_profit decimal(38,2), total_revenue decimal(38,2), "
                  "approx_orders bigint, approx_customers bigint")
PERSON_COLUMNS = "customer_id bigint, person_id bigint"
# Sketches of 2**14 registers: distinct counts are off by 0.8 % typically, so 5 % is over six times that.
SKETCH_PRECISION = 14


def publish_star_schema(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write the star schema: customer, product, store and calendar dimensions
    and the sales fact, which keeps every current order line.

    Dimensions are cleaned (outer white space, gender codes, countries spelled
    one way) and also cover ids found only on lines. Each table is replaced in
    one step, dimensions first, so a second run leaves the same tables. Returns
    the saved fact joined to its saved dimensions.
    """
    root = target or job_root(spark, "publish_star_schema")
    tables = load_tables(spark, location, "order_lines", "customers", "products", "stores")
    # The new fact is written first, as the dimensions look up its ids, but readers get it last.
    version, facts = uuid.uuid4().hex, f"{root}/fact_sales"
    write_mart(conform(D.sales_fact(L.latest_lines(tables["order_lines"]), tables["products"]), FACT_COLUMNS), f"{facts}/_versions/{version}")
    lines = spark.read.parquet(f"{facts}/_versions/{version}")
    spellings = materialize(D.country_spellings(tables["customers"], tables["stores"]))
    outputs = {
        "dim_customers": conform(D.customer_dimension(tables["customers"], lines, spellings), CUSTOMER_DIM_COLUMNS),
        "dim_products": conform(D.product_dimension(tables["products"], lines), PRODUCT_DIM_COLUMNS),
        "dim_stores": conform(D.store_dimension(tables["stores"], lines, spellings), STORE_DIM_COLUMNS),
        "dim_calendar": conform(CAL.calendar_from_sales(lines), R.CALENDAR_COLUMNS),
    }
    for name, rows in outputs.items():
        replace_table(rows, f"{root}/{name}")
    use_version(spark, facts, version)
    customers, products, stores, fact = (read_mart(spark, f"{root}/{n}") for n in ("dim_customers", "dim_products", "dim_stores", "fact_sales"))
    joined = (fact.join(bounded_broadcast(products.select("product_id", "category")), "product_id", "left")
              .join(bounded_broadcast(stores.select("store_id", F.col("country").alias("store_country"))), "store_id", "left")
              .join(customers.select("customer_id", "gender", F.col("country").alias("customer_country")), "customer_id", "left"))
    return conform(joined, STAR_COLUMNS)


def _missing_marts(spark: SparkSession, root: str, tables: dict[str, DataFrame], lines: DataFrame) -> None:
    sales = L.priced_lines(lines, tables["products"])
    builders = {
        "monthly_profits": lambda: conform(S.monthly_profit(sales), R.MONTHLY_PROFIT_COLUMNS),
        "sales_overview": lambda: conform(S.sales_overview(lines, tables["products"], tables["stores"]), R.SALES_OVERVIEW_COLUMNS),
        "cohort_analysis": lambda: conform(RT.cohort_analysis(lines, tables["customers"]), R.COHORT_COLUMNS),
    }
    for name, build in builders.items():
        if not table_exists(spark, f"{root}/{name}"):
            replace_table(build(), f"{root}/{name}")


def marts_reconciliation(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Compare the saved monthly profit, sales overview and cohort marts of
    ``target`` with the current order lines, month by month.

    Each mart's total of a month (profit, or active customers for the cohorts)
    stands beside the same figure computed from the lines; a month missing on
    one side counts as 0 there. Marts that exist are only read; a missing one is
    built first. A mart saved before lines arrived differs in their months.
    """
    root = target or job_root(spark, "marts_reconciliation")
    tables = load_tables(spark, location, "order_lines", "customers", "products", "stores")
    lines = materialize(L.latest_lines(tables["order_lines"]))
    _missing_marts(spark, root, tables, lines)

    def saved(name: str, month: Column, total: str) -> DataFrame:
        return read_mart(spark, f"{root}/{name}").select(F.lit(name).alias("mart"), month.alias("month"), F.col(total).cast("decimal(38,2)").alias("mart_total"))

    marts = (saved("monthly_profits", F.make_date("year", "month", F.lit(1)), "total_profit")
             .union(saved("sales_overview", F.col("ymd"), "total_profit"))
             .union(saved("cohort_analysis", F.col("ymd"), "num_active_customers")))
    # One pass over the lines leaves a row per customer and month, from which all three figures follow.
    stores = bounded_broadcast(tables["stores"].select("store_id", F.lit(True).alias("located")))
    profit = F.col("profit")
    months = materialize(D.sales_fact(lines, tables["products"]).join(stores, "store_id", "left").groupBy(
        month_start(F.col("order_date")).alias("month"), "customer_id").agg(
        F.sum(profit).alias("monthly_profits"), F.sum(F.when(F.col("located"), profit)).alias("sales_overview")))
    sums = months.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("monthly_profits", "sales_overview")])
    current = sums.unpivot("month", ["monthly_profits", "sales_overview"], "mart", "lines_total").dropna()
    active = months.join(tables["customers"].select("customer_id"), "customer_id", "left_semi").groupBy("month").count()
    current = current.select("mart", "month", "lines_total").union(active.select(F.lit("cohort_analysis"), "month", "count"))
    both = marts.groupBy("mart", "month").agg(F.sum("mart_total").alias("mart_total")).join(current, ["mart", "month"], "full")
    both = both.fillna(0, ["mart_total", "lines_total"])
    return conform(both.withColumn("difference", F.col("mart_total") - F.col("lines_total")), RECONCILIATION_COLUMNS)


def sales_overview_rollup(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save the sales overview with distinct counts that can be combined, and
    roll it up by month, store country and category from the saved mart alone.

    The mart holds sketches of the distinct orders and customers of each row.
    Sums of distinct counts would count an order once per category; a union of
    sketches counts it once. Counts are within 5 % of the exact ones. Null in one
    of the three columns stands for all its values.
    """
    mart = f"{target or job_root(spark, 'sales_overview_rollup')}/sales_overview_sketches"
    tables = load_tables(spark, location, "order_lines", "products", "stores")
    stores = bounded_broadcast(tables["stores"].select("store_id", "country", "state"))
    sales = L.sales_lines(tables["order_lines"], tables["products"]).join(stores, "store_id")
    replace_table(sales.groupBy("ymd", "product_name", "country", "state", "category", "subcategory").agg(
        F.sum("profit").alias("total_profit"), F.sum("revenue").alias("total_revenue"),
        F.hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers")), mart)
    return conform(roll_up(read_mart(spark, mart), ["ymd", "country", "category"]), ROLLUP_COLUMNS)


def roll_up(mart: DataFrame, by: list[str]) -> DataFrame:
    """Totals of a mart with sketches for every combination of the columns ``by``, down to one grand total."""
    totals = [F.sum("total_profit").alias("total_profit"), F.sum("total_revenue").alias("total_revenue")]
    sketches = [F.hll_union_agg(c).alias(c) for c in ("orders", "customers")]
    # The finest level is summed first, so that only its rows are repeated for the others.
    rows = mart.groupBy(*by).agg(*totals, *sketches).cube(*by).agg(*totals, *sketches)
    counts = [F.greatest(F.hll_sketch_estimate(c), F.lit(1)).alias(f"approx_{c}") for c in ("orders", "customers")]
    return rows.where("total_profit IS NOT NULL").select(*by, "total_profit", "total_revenue", *counts)


def merge_duplicate_customers(customers: DataFrame, target: str | None = None) -> DataFrame:
    """Give customer records that belong to one person one id, and save the
    table of record and person ids for other reports to join."""
    spark = customers.sparkSession
    table = f"{target or job_root(spark, 'merge_duplicate_customers')}/customer_persons"
    replace_table(conform(P.merge_duplicates(customers), PERSON_COLUMNS), table)
    return read_mart(spark, table)
