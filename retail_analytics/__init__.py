"""Retail sales analytics on Spark.

Every analysis is a plain function from DataFrames to a DataFrame, built from
Spark's own relational operators so that Catalyst plans it and it runs at
cluster scale:

- ``sources``: reading the raw tables, CSV exports and writing marts.
- ``functions``: column expressions shared by the operators (exact money
  arithmetic, ages, month keys, currency codes, bounded broadcasts).
- ``operators``: the analyses themselves (profit, growth, baskets, currency,
  demographics, retention, calendars, data quality, estimates, forecasts).
- ``plans``: named reports over a table location and the jobs that write
  marts (ingest, merge, refresh, report runs).
- ``streaming``: Structured Streaming versions of ingest and the live marts.
"""

__version__ = "0.1.0"
