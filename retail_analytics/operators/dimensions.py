"""Dimensions and fact of the dashboard's star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions import bounded_broadcast, normalize_currency

UNKNOWN = "Unknown"


def trimmed(text: Column) -> Column:
    """``text`` without outer white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit(""))


def full_gender(gender: Column) -> Column:
    """``Female`` or ``Male`` from the codes and words in use, else ``Unknown``."""
    code = F.lower(trimmed(gender))
    return F.when(code.isin("f", "female"), "Female").when(code.isin("m", "male"), "Male").otherwise(UNKNOWN)


def country_spellings(*tables: DataFrame) -> DataFrame:
    """How to write each country: as most rows of ``tables`` do, upper and lower
    case aside; the first in binary order if several ways are equally common."""
    names = reduce(DataFrame.union, [t.select(trimmed(F.col("country")).alias("country")) for t in tables]).dropna()
    counts = names.groupBy("country").count()
    return counts.groupBy(F.lower("country").alias("_country")).agg(
        F.min_by("country", F.struct(-F.col("count"), "country")).alias("_spelling"))


def spell_countries(table: DataFrame, spellings: DataFrame) -> DataFrame:
    """``table`` with each country as ``spellings`` write it, missing ones as ``Unknown``."""
    keyed = table.withColumn("_country", F.lower(trimmed(F.col("country"))))
    found = keyed.join(bounded_broadcast(spellings, by_rows=True), "_country", "left")
    return found.withColumn("country", F.coalesce("_spelling", F.lit(UNKNOWN))).select(*table.columns)


def with_inferred_rows(dimension: DataFrame, lines: DataFrame, key: str, unknown: list[str]) -> DataFrame:
    """``dimension`` plus a row for each id that only lines have.

    Such a row has ``Unknown`` in the columns ``unknown`` and null in all others,
    so that every line finds its row and none is lost in a join.
    """
    missing = lines.select(key).dropna().distinct().join(dimension.select(key), key, "left_anti")
    return dimension.unionByName(missing.withColumns({c: F.lit(UNKNOWN) for c in unknown}), allowMissingColumns=True)


def customer_dimension(customers: DataFrame, lines: DataFrame, spellings: DataFrame) -> DataFrame:
    clean = spell_countries(customers, spellings).withColumns(
        {"gender": full_gender(F.col("gender")), **{c: trimmed(F.col(c)) for c in ("name", "city", "state", "state_code", "zip_code", "continent")}})
    return with_inferred_rows(clean, lines, "customer_id", ["gender", "country"])


def product_dimension(products: DataFrame, lines: DataFrame) -> DataFrame:
    texts = ("product_name", "brand", "color", "subcategory_id", "subcategory", "category_id")
    clean = products.withColumns({"category": F.coalesce(trimmed(F.col("category")), F.lit(UNKNOWN)), **{c: trimmed(F.col(c)) for c in texts}})
    return with_inferred_rows(clean, lines, "product_id", ["category"])


def store_dimension(stores: DataFrame, lines: DataFrame, spellings: DataFrame) -> DataFrame:
    clean = spell_countries(stores, spellings).withColumn("state", trimmed(F.col("state")))
    return with_inferred_rows(clean, lines, "store_id", ["country"])


def sales_fact(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every current line with its exact revenue and profit, null without a product."""
    prices = bounded_broadcast(products.select("product_id", "unit_cost_usd", "unit_price_usd"))
    price, cost, units = F.col("unit_price_usd"), F.col("unit_cost_usd"), F.col("quantity")
    return lines.join(prices, "product_id", "left").withColumns(
        {"currency_code": normalize_currency(F.col("currency_code")), "revenue": price * units, "profit": (price - cost) * units})
