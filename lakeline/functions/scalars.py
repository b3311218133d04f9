"""Scalar column functions.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation, never throw on bad input (the ``try_`` forms are
used throughout) and give the same answer whether ANSI mode is on or off.
Timestamps are instants; every calendar value derived from them is taken in
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event key text: optional outer white space, optional sign, digits, an optional
# fraction that is truncated toward zero.
ID_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
# Event day text: exactly yyyy-MM-dd, nothing around it.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Amount text: optional outer white space, sign, digits, fraction and exponent.
AMOUNT_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text to a 64-bit integer; the fraction is truncated, malformed text is null."""
    digits = F.regexp_extract(_col(c), ID_PATTERN, 1)
    return digits.try_cast("bigint")


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a date when it is exactly ``fmt`` naming a real day, else null.

    For the default ``yyyy-MM-dd`` the shape is checked by a regular expression
    and the calendar by a plain cast, which is cheaper than a pattern parser.
    """
    c = _col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))
    return F.try_to_date(c, fmt)


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Text to a decimal rounded half away from zero; malformed or too large is null."""
    number = F.regexp_extract(_col(c), AMOUNT_PATTERN, 1)
    return number.try_cast(f"decimal({precision},{scale})")


def normalize_code(c: Column | str) -> Column:
    """Upper-case by Unicode rules, then strip leading and trailing U+0020 spaces.

    Tabs, no-break spaces and inner spaces are kept, so they stay visible as
    distinct codes instead of silently merging.
    """
    return F.trim(F.upper(_col(c)))


def day_of_week(c: Column | str) -> Column:
    """Weekday of a date with Monday 0 through Sunday 6."""
    return F.weekday(_col(c))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour, independent of the session time zone."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def utc_text(ts: Column | str) -> Column:
    """An instant as UTC wall-clock text to the second, independent of the session time zone."""
    seconds = F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def month_start(c: Column | str) -> Column:
    """First day of a date's month."""
    return F.trunc(_col(c), "month")


def lag_days(ts: Column | str, day: Column | str) -> Column:
    """Whole days from a business day to the UTC day of an instant (may be negative)."""
    return F.datediff(utc_date(ts), _col(day))


def ratio_half_up(num: Column, den: Column, scale: int = 6, precision: int = 22) -> Column:
    """``num / den`` of two 2-place decimals, rounded half away from zero, exactly.

    Computed on integer cents so the result is rounded once, at ``scale``,
    never through an intermediate scale.  Null when ``den`` is 0 or null.
    """
    n = (num * 100).cast("decimal(38,0)")
    d = (den * 100).cast("decimal(38,0)")
    factor = F.lit(10**scale).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    top = (F.abs(n) * factor * 2 + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * 2).cast("decimal(38,0)")
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    out = (q * sign).cast("decimal(38,0)") / factor
    return F.when(d != 0, out.cast(f"decimal({precision},{scale})"))
