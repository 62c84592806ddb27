"""Date keys and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the demographics report: (label, lowest age in the band).
AGE_BANDS = [("0-17", 0), ("18-25", 18), ("26-35", 26), ("36-45", 36), ("46-55", 46), ("56+", 56)]


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _yyyymmdd(col: Column) -> Column:
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def completed_years(birthday: Column, as_of: Column) -> Column:
    """Whole years from ``birthday`` to ``as_of``.

    Compares month and day as digits, so a 29 February birthday is reached on
    1 March in years without that day. Negative for a birthday after
    ``as_of``; null when either date is null.
    """
    diff = _yyyymmdd(as_of) - _yyyymmdd(birthday)
    return F.floor(diff / F.lit(10000)).cast("int")


def age_group(age: Column) -> Column:
    """Band label of an age; a null or negative age falls in the lowest band."""
    expr = None
    for label, low in reversed(AGE_BANDS[1:]):
        cond = age >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_BANDS[0][0]))
