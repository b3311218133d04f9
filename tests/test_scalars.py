"""Edge cases of the parsers, one expression per rule."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeline.functions import (
    day_of_week,
    normalize_code,
    parse_date,
    parse_decimal,
    parse_long,
    ratio_half_up,
    utc_date,
    utc_hour,
    utc_text,
)


def _map(spark, fn, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return dict(df.select("s", fn(F.col("s")).alias("v")).collect())


def test_parse_long(spark):
    got = _map(spark, parse_long, [" 7 ", "007", "+7", "7.9", "-7.9", ".5", "1e3", "1_000", "0x10",
                                   "abc", "", "9223372036854775808", "bad-7", "7.", None, "\t15\t"])
    assert got == {" 7 ": 7, "007": 7, "+7": 7, "7.9": 7, "-7.9": -7, ".5": None, "1e3": None,
                   "1_000": None, "0x10": None, "abc": None, "": None, "9223372036854775808": None,
                   "bad-7": None, "7.": None, None: None, "\t15\t": 15}


def test_parse_decimal(spark):
    got = _map(spark, parse_decimal, ["1.005", "-1.005", "1e3", "2.5e+01", "1,000.00", "$5", "NaN",
                                      "n/a", "-", "null", "", " 43.64", "9999999999999999.995",
                                      "9999999999999999.99", "123456789012345678901234.5"])
    assert got["1.005"] == Decimal("1.01") and got["-1.005"] == Decimal("-1.01")
    assert got["1e3"] == Decimal("1000.00") and got["2.5e+01"] == Decimal("25.00")
    assert got[" 43.64"] == Decimal("43.64")
    assert got["9999999999999999.99"] == Decimal("9999999999999999.99")
    for bad in ["1,000.00", "$5", "NaN", "n/a", "-", "null", "", "9999999999999999.995",
                "123456789012345678901234.5"]:
        assert got[bad] is None, bad


def test_parse_date(spark):
    got = _map(spark, parse_date, ["2024-03-09", "2024-3-9", " 2024-03-09", "2024-03-09 10:00:00",
                                   "2024-02-31", "2024-02-29", "03/09/2024", "0000-00-00", "TBD", ""])
    assert got["2024-03-09"] == dt.date(2024, 3, 9)
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert [k for k, v in got.items() if v is not None] == ["2024-03-09", "2024-02-29"]


def test_normalize_code_keeps_tabs_and_is_idempotent(spark):
    values = ["eu-süd", " us-atlantic ", "\tUS-ATLANTIC", "", "US- X ", None]
    got = _map(spark, normalize_code, values)
    assert got == {"eu-süd": "EU-SÜD", " us-atlantic ": "US-ATLANTIC", "\tUS-ATLANTIC": "\tUS-ATLANTIC",
                   "": "", "US- X ": "US- X", None: None}
    twice = _map(spark, lambda c: normalize_code(normalize_code(c)), values)
    assert twice == got


def test_day_of_week_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(day_of_week("d")).collect()] == [0, 6]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_calendar_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP'2024-01-01 23:30:00 UTC' AS ts")
        row = df.select(utc_date("ts"), utc_text("ts"), utc_text(utc_hour("ts"))).first()
        assert row[0] == dt.date(2024, 1, 1)
        assert row[1] == "2024-01-01 23:30:00"
        assert row[2] == "2024-01-01 23:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ratio_half_up(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("3.00")), (Decimal("2.00"), Decimal("3.00")),
         (Decimal("-1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00"))],
        "n decimal(28,2), d decimal(28,2)",
    )
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.333333"), Decimal("0.666667"), Decimal("-0.125000"), None]


def test_utc_text_in_a_repeated_local_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.sql("SELECT timestamp_seconds(s) AS ts FROM VALUES (1730611800), (1730615400), (1710055800) AS t(s)")
        assert [r[0] for r in instants.select(utc_text("ts")).collect()] == [
            "2024-11-03 05:30:00", "2024-11-03 06:30:00", "2024-03-10 07:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
