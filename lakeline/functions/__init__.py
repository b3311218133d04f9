"""Column expressions shared by every layer (parsing, normalizing, calendars)."""

from lakeline.functions.scalars import (
    day_of_week,
    lag_days,
    month_start,
    normalize_code,
    parse_date,
    parse_decimal,
    parse_long,
    ratio_half_up,
    utc_date,
    utc_hour,
    utc_text,
)

__all__ = [
    "day_of_week",
    "lag_days",
    "month_start",
    "normalize_code",
    "parse_date",
    "parse_decimal",
    "parse_long",
    "ratio_half_up",
    "utc_date",
    "utc_hour",
    "utc_text",
]
