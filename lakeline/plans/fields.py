"""Field-level jobs: the parsers and validation rules applied to all of Bronze.

The per-field mappings report one row per distinct raw text, so they show
every spelling the feeds sent and what typing made of it.  They are grouped
before parsing: each distinct text is parsed once, and the distinct step is a
partially aggregated shuffle, so a text sent millions of times costs one row
per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions import day_of_week as weekday
from lakeline.functions import normalize_code as normalize
from lakeline.functions import parse_date as to_day
from lakeline.functions import parse_decimal as to_decimal
from lakeline.functions import parse_long as to_long
from lakeline.operators.typing import (
    TYPED_DELIVERIES_SQL,
    rejected_rows,
    require,
    typed_projection as to_typed,
)
from lakeline.plans.medallion import SILVER_REBUILD_SQL, raw_deliveries, silver_rebuild


def _distinct_mapping(raw: DataFrame, column: str, fn, raw_name: str, out: str) -> DataFrame:
    return raw.select(F.col(column).alias(raw_name)).distinct().select(
        raw_name, fn(F.col(raw_name)).alias(out)
    )


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw delivery typed; failed conversions are null."""
    return to_typed(raw_deliveries(spark, folder))


def parse_long(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_mapping(raw_deliveries(spark, folder), "event_id", to_long, "event_id_raw", "event_id")


def parse_decimal(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_mapping(raw_deliveries(spark, folder), "amount_str", to_decimal, "amount_str", "amount")


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_mapping(
        raw_deliveries(spark, folder), "event_date", to_day, "event_date_raw", "event_date"
    )


def normalize_code(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_mapping(
        raw_deliveries(spark, folder), "region_code", normalize, "region_code_raw", "region_code"
    )


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday (Monday 0) of each distinct event day in Silver."""
    days = silver_rebuild(spark, folder).select("event_date").distinct()
    return days.select("event_date", weekday("event_date").alias("dow"))


def require_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed deliveries with a valid key and date, repeats kept."""
    return require(to_typed(raw_deliveries(spark, folder)))


def require_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deliveries whose key and date text are present, unchanged."""
    return require(raw_deliveries(spark, folder))


def silver_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw deliveries that validation drops, with the failing field."""
    return rejected_rows(raw_deliveries(spark, folder))


TYPED_PROJECTION_SQL = TYPED_DELIVERIES_SQL

PARSE_LONG_SQL = r"""
SELECT event_id AS event_id_raw,
  CASE WHEN regexp_full_match(event_id, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN try_cast(regexp_extract(event_id, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS event_id
FROM (SELECT DISTINCT event_id FROM raw_deliveries)
"""

PARSE_DECIMAL_SQL = r"""
SELECT amount_str,
  CASE WHEN regexp_full_match(amount_str, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
       THEN try_cast(trim(amount_str) AS DECIMAL(18,2)) END AS amount
FROM (SELECT DISTINCT amount_str FROM raw_deliveries)
"""

PARSE_DATE_SQL = r"""
SELECT event_date AS event_date_raw,
  CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(event_date, '%Y-%m-%d')::DATE END AS event_date
FROM (SELECT DISTINCT event_date FROM raw_deliveries)
"""

NORMALIZE_CODE_SQL = r"""
SELECT region_code AS region_code_raw, trim(upper(region_code), ' ') AS region_code
FROM (SELECT DISTINCT region_code FROM raw_deliveries)
"""

REQUIRE_TYPED_SQL = f"""
SELECT * FROM ({TYPED_DELIVERIES_SQL}) WHERE event_id IS NOT NULL AND event_date IS NOT NULL
"""

REQUIRE_RAW_SQL = """
SELECT * FROM raw_deliveries WHERE event_id IS NOT NULL AND event_date IS NOT NULL
"""

SILVER_REJECTED_ROWS_SQL = r"""
SELECT * FROM (
  SELECT r.*,
    CASE WHEN NOT coalesce(regexp_full_match(event_id, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*'), false)
              OR try_cast(regexp_extract(event_id, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) IS NULL
         THEN 'event_id'
         WHEN NOT coalesce(regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              OR try_strptime(event_date, '%Y-%m-%d') IS NULL
         THEN 'event_date' END AS reject_reason
  FROM raw_deliveries r)
WHERE reject_reason IS NOT NULL
"""

DAY_OF_WEEK_SQL = f"""
SELECT event_date, CAST(isodow(event_date) - 1 AS INTEGER) AS dow
FROM (SELECT DISTINCT event_date FROM ({SILVER_REBUILD_SQL}))
"""
