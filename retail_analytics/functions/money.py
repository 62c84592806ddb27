"""Exact money arithmetic.

Money is decimal throughout. Quotients that are rounded to a fixed number of
places are computed with integral division on exact decimals, so a value
that lies just below a half is never pushed over it by an intermediate
rounding of the division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision for operands of exact quotients: wide enough for any sum
# the marts produce, narrow enough that products of two operands stay exact.
_WORK = "decimal(38,6)"


def round_half_away_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """``round(num / den, scale)`` half away from zero, exactly, as a long count
    of ``10**-scale`` units; null when ``den`` is null or zero."""
    n = num.cast(_WORK) * F.lit(10 ** scale)
    d = den.cast(_WORK)
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("bigint")).otherwise(signed)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is null or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / |previous| * 100`` as a double, null when the
    previous value is null or zero."""
    return safe_ratio((current - previous) * 100, F.abs(previous))
