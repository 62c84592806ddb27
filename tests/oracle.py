"""Comparison of a Spark result with reference SQL run in DuckDB over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

import retail_analytics

SQL_DIR = Path(retail_analytics.__file__).resolve().parent / "sql"
RAW = ["order_lines", "customers", "products", "stores", "fx_rates"]


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_duckdb(location: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.15g}") if v != v.to_integral_value() or abs(v) > 10**15 else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, location: str, name: str) -> None:
    """Assert that the Spark result equals the DuckDB result as a multiset of
    rows, with the same column names in the same order."""
    cols, expected = run_duckdb(location, name)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
