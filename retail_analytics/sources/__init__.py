"""Readers of the raw tables and CSV exports, and writers of marts."""

from retail_analytics.sources.csv import read_retail_csv, write_retail_csv
from retail_analytics.sources.marts import read_mart, replace_table, write_mart
from retail_analytics.sources.tables import load_tables, read_table, validate_schema

__all__ = ["load_tables", "read_mart", "read_retail_csv", "read_table", "replace_table", "validate_schema",
           "write_mart", "write_retail_csv"]
