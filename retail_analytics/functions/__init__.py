"""Column expressions and small DataFrame helpers shared by the operators."""

from retail_analytics.functions.codes import normalize_currency
from retail_analytics.functions.dates import AGE_BANDS, age_group, completed_years, month_start
from retail_analytics.functions.frames import bounded_broadcast, conform, parse_columns
from retail_analytics.functions.money import pct_change, round_half_away_ratio, safe_ratio

__all__ = [
    "AGE_BANDS", "age_group", "bounded_broadcast", "completed_years", "conform",
    "month_start", "normalize_currency", "parse_columns", "pct_change",
    "round_half_away_ratio", "safe_ratio",
]
