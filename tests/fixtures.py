"""A small hand-built retail data set whose results are worked out by hand.

All names, dates and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retail_analytics.schemas import CUSTOMERS, FX_RATES, ORDER_LINES, PRODUCTS, STORES

D = dt.date.fromisoformat
INGESTED = dt.datetime(2021, 3, 5, 12, 0, 0)

PRODUCT_ROWS = [
    (1, "Desk A", "b", "c", Decimal("60.00"), Decimal("100.00"), "01", "Desktops", "01", "Computers"),
    (2, "Film A", "b", "c", Decimal("5.50"), Decimal("15.00"), "02", "Movie DVD", "02", "Media"),
    (3, "Desk B", "b", "c", Decimal("160.00"), Decimal("200.00"), "01", "Desktops", "01", "Computers"),
    (4, "Phone A", "b", "c", Decimal("30.00"), Decimal("50.00"), "03", "Smartphones", "03", "Phones"),
]
STORE_ROWS = [(0, "Online", "Online", None, D("2010-01-01")), (1, "DE", "Berlin", 10, D("2010-01-01")),
              (2, "US", "Utah", 20, D("2010-01-01"))]
CUSTOMER_ROWS = [
    (1, "Female", "n1", "c", "s", "DE", "z", "DE", "Europe", D("2003-02-28")),
    (2, "Male", "n2", "c", "s", "DE", "z", "DE", "Europe", D("2003-03-01")),
    (3, "Female", "n3", "c", "s", "US", "z", "US", "America", D("1965-02-28")),
    (4, "Male", "n4", "c", "s", "US", "z", "US", "America", D("1965-03-01")),
    (5, "Female", "n5", "c", "s", "US", "z", "US", "America", D("1995-02-28")),
    (6, "Male", "n6", "c", "s", "DE", "z", "DE", "Europe", D("1985-02-28")),
    (7, "Female", "n7", "c", "s", "DE", "z", "DE", "Europe", D("2000-02-29")),
]
# (order_id, line_item, order_date, delivery_date, customer, store, product, quantity, currency)
LINE_ROWS = [
    (100, 1, "2020-09-10", None, 5, 2, 1, 5, "USD"),
    (101, 1, "2020-10-31", None, 2, 1, 2, 2, "EUR"),
    (102, 1, "2020-11-01", "2020-11-05", 3, 0, 4, 1, "USD"),
    (103, 1, "2021-01-15", None, 3, 2, 1, 1, "USD"),
    (103, 2, "2021-01-15", None, 3, 2, 2, 1, "USD"),
    (103, 3, "2021-01-15", None, 3, 2, 3, 1, "USD"),
    (104, 1, "2021-01-20", "2021-01-25", 4, 0, 4, 1, "USD"),
    (105, 1, "2021-02-03", None, 1, 1, 1, 1, "EUR"),
    (105, 2, "2021-02-03", None, 1, 1, 2, 1, "EUR"),
    (106, 1, "2021-02-20", None, 2, 1, 4, 1, "EUR"),
    (107, 1, "2021-03-02", None, 7, 1, 2, 1, "EUR"),
]


def tables(spark) -> dict:
    lines = [(o, li, D(od), D(dd) if dd else None, c, s, p, q, cur, INGESTED)
             for o, li, od, dd, c, s, p, q, cur in LINE_ROWS]
    dates = sorted({r[2] for r in lines})
    rates = []
    for d in dates:
        rates.append((d, "USD", Decimal("1.0000")))
        rates.append((d, "EUR", Decimal("1.0000") if d == D("2020-10-31") else Decimal("0.8000")))
    return {
        "order_lines": spark.createDataFrame(lines, ORDER_LINES),
        "customers": spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        "products": spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        "stores": spark.createDataFrame(STORE_ROWS, STORES),
        "fx_rates": spark.createDataFrame(rates, FX_RATES),
    }
