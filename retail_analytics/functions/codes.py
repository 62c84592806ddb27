"""Normalisation of coded text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_currency(code: Column) -> Column:
    """Currency code without surrounding blanks, in upper case; null stays null."""
    return F.upper(F.trim(code))
