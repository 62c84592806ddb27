"""Checks of the raw exports: profiles, nulls, keys, orphans, late and
restated rows, code forms, price and customer record anomalies, and the
validation rules of the ingest job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, month_start, normalize_currency
from retail_analytics.functions.dates import as_date
from retail_analytics.schemas import DATE_COLUMNS, NATURAL_KEYS

# Validation rules of the ingest job, in the order they are checked.
REJECT_REASONS = ["bad_quantity", "delivery_before_order", "unknown_customer", "unknown_product",
                  "unknown_store"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and date coverage per raw table; one scan each."""
    rows = []
    for name, df in tables.items():
        col = DATE_COLUMNS.get(name)
        lo = F.min(col) if col else F.lit(None).cast("date")
        hi = F.max(col) if col else F.lit(None).cast("date")
        rows.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                           lo.cast("date").alias("min_date"), hi.cast("date").alias("max_date")))
    return _union(rows)


def raw_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and nulls per column of each raw table, with the column type; one
    aggregate per table."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_n{i}") for i, f in enumerate(fields)])
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   F.lit(f.dataType.simpleString()).alias("data_type"),
                                   F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(fields)])
        frames.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                    F.inline(cells)))
    return _union(frames).select("table_name", "column_name", "data_type", "row_count", "null_count")


def key_uniqueness_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys, repeated keys and exact repeat rows per table.

    Rows are first grouped on all columns (nulls equal), then on the key, so
    each table takes two aggregations and no join.
    """
    frames = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(*NATURAL_KEYS[name]).agg(F.sum("_copies").alias("_rows"),
                                                          F.count(F.lit(1)).alias("_forms"))
        frames.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("_rows") >= 2, 1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.col("_rows") - F.col("_forms")), F.lit(0)).alias("exact_repeat_rows")))
    return _union(frames)


def orphan_reference_report(lines: DataFrame, customers: DataFrame, products: DataFrame,
                            stores: DataFrame) -> DataFrame:
    """Lines whose customer, product or store is missing from its table, per
    reference and order month. Lines are counted per (id, month) before the
    anti join, so each join moves one row per id and month."""
    refs = [("customer", "customer_id", customers, False), ("product", "product_id", products, True),
            ("store", "store_id", stores, True)]
    frames = []
    for ref, key, table, small in refs:
        per_id = lines.groupBy(key, month_start(F.col("order_date")).alias("ymd")).agg(
            F.count(F.lit(1)).alias("_c"))
        ids = table.select(key)
        missing = per_id.join(bounded_broadcast(ids) if small else ids, key, "left_anti")
        frames.append(missing.groupBy("ymd").agg(F.sum("_c").alias("num_lines"),
                                                 F.count_distinct(key).alias("num_ids"))
                      .select(F.lit(ref).alias("reference"), "ymd", "num_lines", "num_ids"))
    return _union(frames)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals_report(order_lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Per UTC ingestion month, distinct rows, rows arriving ``late_days`` or
    more days after their order date, the greatest lag and the oldest late
    order date."""
    rows = order_lines.distinct()
    day = utc_date(F.col("ingested_at"))
    lag = F.datediff(day, F.col("order_date"))
    late = lag >= late_days
    return rows.groupBy(month_start(day).alias("ingest_month")).agg(
        F.count(F.lit(1)).alias("num_rows"), F.count(F.when(late, 1)).alias("num_late"),
        F.max(lag).alias("max_lag_days"), F.min(F.when(late, F.col("order_date"))).alias("oldest_order_date"))


def restated_lines_report(order_lines: DataFrame) -> DataFrame:
    """Lines exported more than once with different content: versions, first
    and last ingestion time and the quantities they carried."""
    rows = order_lines.distinct()
    return (rows.groupBy("order_id", "line_item").agg(
        F.count(F.lit(1)).alias("num_versions"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
        F.min_by("quantity", "ingested_at").alias("first_quantity"),
        F.max_by("quantity", "ingested_at").alias("last_quantity"))
        .where(F.col("num_versions") >= 2))


def profit_restatement_report(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Profit of each order month as it was known at the end of every month
    from then on, and how much the last month of arrivals changed it.

    Each version of a line counts from the month it arrived in until the next
    version's, so it adds its profit in one report month and takes it back in
    the other. Only the sums of these changes, a row per pair of months, are
    added up over time.
    """
    arrived = month_start(utc_date(F.col("ingested_at")))
    version = F.struct("ingested_at", "order_date", "product_id", "quantity")
    versions = (order_lines.groupBy("order_id", "line_item", arrived.alias("arrived"))
                .agg(F.max(version).alias("v")).select("order_id", "line_item", "arrived", "v.*"))
    replaced = F.lead("arrived").over(Window.partitionBy("order_id", "line_item").orderBy("arrived"))
    prices = bounded_broadcast(products.select("product_id", (F.col("unit_price_usd") - F.col("unit_cost_usd")).alias("margin")))
    month = month_start(F.col("order_date"))
    priced = (versions.withColumn("replaced", replaced).join(prices, "product_id")
              .select(month.alias("month"), "arrived", "replaced", (F.col("margin") * F.col("quantity")).alias("profit")))
    sides = F.array(F.struct(F.col("arrived").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")))
    changes = (priced.select("month", "profit", F.inline(sides)).where(F.col("at").isNotNull())
               .groupBy("month", F.greatest("at", "month").alias("report_month"))
               .agg(F.sum(F.col("profit") * F.col("sign")).alias("profit"), F.sum("sign").alias("lines")))

    last = order_lines.agg(F.max(arrived)).first()[0]
    reports = F.sequence("month", F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = (changes.where(F.col("month") <= F.lit(last).cast("date")).select("month").distinct()
            .select("month", F.explode(reports).alias("report_month")))
    over_time = Window.partitionBy("month").orderBy("report_month")
    known = grid.join(changes, ["month", "report_month"], "left").select(
        "month", "report_month", F.sum(F.coalesce("profit", F.lit(0))).over(over_time).alias("total_profit"),
        F.sum(F.coalesce("lines", F.lit(0))).over(over_time).alias("num_lines"))
    before = F.when(F.lag("num_lines").over(over_time) > 0, F.lag("total_profit").over(over_time))
    return known.withColumn("restated_by", F.col("total_profit") - before).where(F.col("num_lines") > 0)


def currency_code_report(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each stored currency code, its normalised form, its lines and whether
    any rate has that currency."""
    codes = lines.groupBy("currency_code").agg(F.count(F.lit(1)).alias("num_lines")).withColumn(
        "normalized_code", normalize_currency(F.col("currency_code")))
    known = rates.select(F.col("currency").alias("normalized_code")).distinct().withColumn("_has", F.lit(True))
    return (codes.join(bounded_broadcast(known), "normalized_code", "left")
            .select("currency_code", "normalized_code", "num_lines",
                    F.coalesce(F.col("_has"), F.lit(False)).alias("has_rates")))


def product_price_anomalies(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products priced at zero or below cost, or sharing a name (ignoring
    trailing blanks) with another product, with their lines and units."""
    name_key = F.regexp_replace(F.col("product_name"), r" +$", "")
    shared = (products.groupBy(name_key.alias("_name")).agg(F.count_distinct("product_id").alias("_ids"))
              .where(F.col("_ids") >= 2).select("_name", F.lit(True).alias("_shared")))
    flagged = (products.withColumn("_name", name_key).join(shared, "_name", "left")
               .withColumn("issue", F.when(F.col("unit_price_usd") == 0, F.lit("zero_price"))
                           .when(F.col("unit_price_usd") < F.col("unit_cost_usd"), F.lit("below_cost"))
                           .when(F.col("_shared"), F.lit("shared_name")))
               .where(F.col("issue").isNotNull()))
    exposure = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("num_lines"),
                                               F.sum("quantity").alias("units"))
    return (flagged.join(exposure, "product_id", "left")
            .select("product_id", "product_name", "unit_cost_usd", "unit_price_usd", "issue",
                    F.coalesce("num_lines", F.lit(0)).alias("num_lines"),
                    F.coalesce("units", F.lit(0)).alias("units")))


def customer_record_anomalies(customers: DataFrame, as_of) -> DataFrame:
    """One row per customer and issue: no or future birthday, gender code
    other than ``Female``/``Male``, name with surrounding blanks, country
    with blanks or in a case form that differs from another customer's
    mixed-case spelling of the same country."""
    trimmed = F.trim(F.col("country"))
    spellings = (customers.select(trimmed.alias("_t")).distinct()
                 .where(F.col("_t") != F.upper(F.col("_t")))
                 .groupBy(F.lower("_t").alias("_lk")).agg(F.collect_set("_t").alias("_forms")))
    with_forms = customers.join(bounded_broadcast(spellings), F.lower(trimmed) == F.col("_lk"), "left")
    other_form = F.coalesce(F.size(F.array_remove(F.col("_forms"), trimmed)) > 0, F.lit(False))
    checks = [
        ("no_birthday", F.col("birthday").isNull(), F.lit(None).cast("string")),
        ("future_birthday", F.col("birthday") > as_date(as_of), F.col("birthday").cast("string")),
        ("gender_code", ~F.coalesce(F.col("gender").isin("Female", "Male"), F.lit(False)), F.col("gender")),
        ("name_blanks", F.col("name") != F.trim(F.col("name")), F.col("name")),
        ("country_form", (F.col("country") != trimmed) | other_form, F.col("country")),
    ]
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)),
                              F.struct(F.lit(issue).alias("issue"), value.alias("value")))
                       for issue, cond, value in checks])
    return (with_forms.select("customer_id", F.explode(F.array_compact(issues)).alias("_i"))
            .select("customer_id", "_i.issue", "_i.value"))


def line_rejections(lines: DataFrame, customers: DataFrame, products: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """Lines with ``reason``: the first validation rule each breaks, or null.

    Rules in order: quantity not above 0, delivery before the order date, and
    a customer, product or store id missing from its table. Existence of
    products and stores is checked against broadcast keys; customers, which
    grow with the business, are joined by a shuffle join whose skewed keys
    adaptive execution splits.
    """
    def present(table: DataFrame, key: str, flag: str, small: bool) -> DataFrame:
        ids = table.select(key).distinct().withColumn(flag, F.lit(True))
        return bounded_broadcast(ids) if small else ids

    checked = (lines.join(present(customers, "customer_id", "_c", False), "customer_id", "left")
               .join(present(products, "product_id", "_p", True), "product_id", "left")
               .join(present(stores, "store_id", "_s", True), "store_id", "left"))
    reason = (F.when(F.col("quantity") <= 0, F.lit("bad_quantity"))
              .when(F.col("delivery_date") < F.col("order_date"), F.lit("delivery_before_order"))
              .when(F.col("_c").isNull(), F.lit("unknown_customer"))
              .when(F.col("_p").isNull(), F.lit("unknown_product"))
              .when(F.col("_s").isNull(), F.lit("unknown_store")))
    return checked.withColumn("reason", reason).drop("_c", "_p", "_s")


def clean_lines(rejections: DataFrame) -> DataFrame:
    """Lines that break no rule, with the currency code normalised."""
    return (rejections.where(F.col("reason").isNull()).drop("reason")
            .withColumn("currency_code", normalize_currency(F.col("currency_code"))))


def quarantined_lines(rejections: DataFrame) -> DataFrame:
    """Lines that break a rule, as stored, with the first rule broken."""
    return rejections.where(F.col("reason").isNotNull())
