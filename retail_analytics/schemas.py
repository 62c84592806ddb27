"""Schemas of the five raw tables and of the CSV exports they come from."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_item", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("birthday", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("unit_cost_usd", T.DecimalType(12, 2)),
    T.StructField("unit_price_usd", T.DecimalType(12, 2)),
    T.StructField("subcategory_id", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category", T.StringType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("square_meters", T.IntegerType()),
    T.StructField("open_date", T.DateType()),
])

FX_RATES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("exchange_rate", T.DecimalType(10, 4)),
])

RAW_TABLES = {
    "order_lines": ORDER_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stores": STORES,
    "fx_rates": FX_RATES,
}

# Header line of each CSV export, in file order, as the source system writes
# it; position i of a header maps to field i of the table's schema (the
# export carries no ingestion time, so order_lines stops at currency_code).
CSV_HEADERS = {
    "order_lines": ["Order Number", "Line Item", "Order Date", "Delivery Date", "CustomerKey",
                    "StoreKey", "ProductKey", "Quantity", "Currency Code"],
    "customers": ["CustomerKey", "Gender", "Name", "City", "State Code", "State", "Zip Code",
                  "Country", "Continent", "Birthday"],
    "products": ["ProductKey", "Product Name", "Brand", "Color", "Unit Cost USD", "Unit Price USD",
                 "SubcategoryKey", "Subcategory", "CategoryKey", "Category"],
    "stores": ["StoreKey", "Country", "State", "Square Meters", "Open Date"],
    "fx_rates": ["Date", "Currency", "Exchange"],
}

# Natural key of each raw table.
NATURAL_KEYS = {
    "order_lines": ["order_id", "line_item"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "stores": ["store_id"],
    "fx_rates": ["date", "currency"],
}

# The date column that profiles a table's coverage; products have none.
DATE_COLUMNS = {
    "order_lines": "order_date",
    "customers": "birthday",
    "products": None,
    "stores": "open_date",
    "fx_rates": "date",
}


def csv_schema(table: str) -> T.StructType:
    """Schema of a CSV export: the table's fields that the export carries."""
    fields = RAW_TABLES[table].fields[:len(CSV_HEADERS[table])]
    return T.StructType(list(fields))
