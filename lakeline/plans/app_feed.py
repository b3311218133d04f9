"""Jobs over the app feed: payload extraction, drift, and reports on nested fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions import normalize_code, utc_date, utc_hour
from lakeline.operators.typing import SILVER_COLUMNS
from lakeline.plans.medallion import LAYER_COMMENTS, SILVER_TABLE, raw_deliveries, rebuild_silver
from lakeline.sources import Lakehouse, read_input
from lakeline.sources.payload import LAYOUT_SQL, extract, layout, parse_body

EXTRACT_COLUMNS = (
    "record_id", "layout", "event_id", "event_date", "amount_str", "currency",
    "region_code", "device_os", "app_version", "tags",
)


def app_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "json_landing")


def extracted(spark: SparkSession, folder: str, keep=("record_id",)) -> DataFrame:
    return extract(app_lines(spark, folder), keep=keep)


def json_payload_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extracted(spark, folder).select(*EXTRACT_COLUMNS)


def payload_layout_profile(spark: SparkSession, folder: str) -> DataFrame:
    lines = app_lines(spark, folder)
    return lines.groupBy(
        utc_date("received_at").alias("received_date"),
        layout(F.col("body"), parse_body(F.col("body"))).alias("layout"),
    ).agg(F.count(F.lit(1)).alias("records"))


def app_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """App-feed lines shaped like raw deliveries, sourced as 'app_events'."""
    ex = extracted(spark, folder, keep=("received_at",))
    return ex.select(
        "event_id", "event_date", "amount_str", "region_code",
        F.col("received_at").alias("_ingested_at"), F.lit("app_events").alias("_source"),
    )


def multi_source_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rebuilt from file deliveries and app payloads together."""
    files = raw_deliveries(spark, folder).select(
        "event_id", "event_date", "amount_str", "region_code", "_ingested_at", "_source"
    )
    both = files.unionByName(app_deliveries(spark, folder))
    lake = Lakehouse.fresh(spark)
    rebuild_silver(lake, both)
    return lake.read("silver", SILVER_TABLE).select(*SILVER_COLUMNS)


def _nested(spark: SparkSession, folder: str, keep=("record_id",)) -> DataFrame:
    return extracted(spark, folder, keep=keep).where(F.col("layout") == "nested")


def app_currency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated currency per region against the region reference."""
    lines = _nested(spark, folder).select(
        normalize_code("region_code").alias("region_code"), "currency"
    )
    ref = read_input(spark, folder, "region_codes").select(
        "region_code", F.col("currency").alias("expected_currency")
    )
    counted = lines.groupBy("region_code", "currency").agg(F.count(F.lit(1)).alias("lines"))
    joined = counted.join(ref, "region_code", "left")
    status = (
        F.when(F.col("expected_currency").isNull(), "unknown_region")
        .when(F.col("currency").eqNullSafe(F.col("expected_currency")), "ok")
        .otherwise("mismatch")
    )
    return joined.select("region_code", "currency", "lines", "expected_currency", status.alias("status"))


def app_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    tags = _nested(spark, folder).select("event_id", F.explode("tags").alias("tag"))
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("event_id").alias("events")
    )


def event_instant(ts) -> F.Column:
    """The nested payload's ISO-8601 instant; text without a zone is read as UTC."""
    wall = F.regexp_replace(ts, r"(Z|[+-][0-9]{2}:?[0-9]{2})$", "")
    local = wall.try_cast("timestamp_ntz")
    explicit = F.when(ts.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), ts.try_cast("timestamp"))
    return F.coalesce(explicit, F.convert_timezone(F.lit("UTC"), F.current_timezone(), local).cast("timestamp"))


def app_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    lines = _nested(spark, folder, keep=("received_at",)).withColumn("_at", event_instant(F.col("_ts")))
    hours = lines.where(F.col("_at").isNotNull()).withColumn("hour", utc_hour("_at"))
    late = F.unix_micros("received_at") > F.unix_micros("hour") + F.lit(2 * 3_600_000_000)
    return hours.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("event_id").alias("events"),
        F.count_if(late).alias("late_lines"),
    )


PAYLOAD_LAYOUT_PROFILE_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, {LAYOUT_SQL} AS layout, count(*) AS records
FROM json_landing GROUP BY ALL
"""

_NESTED = """json_landing WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.id')"""
APP_CURRENCY_CHECK_SQL = f"""
WITH n AS (SELECT trim(upper(json_extract_string(body, '$.region')), ' ') AS region_code,
                  json_extract_string(body, '$.amount.currency') AS currency FROM {_NESTED}),
     c AS (SELECT region_code, currency, count(*) AS lines FROM n GROUP BY ALL)
SELECT c.region_code, c.currency, c.lines, r.currency AS expected_currency,
       CASE WHEN r.currency IS NULL THEN 'unknown_region'
            WHEN c.currency IS NOT DISTINCT FROM r.currency THEN 'ok' ELSE 'mismatch' END AS status
FROM c LEFT JOIN region_codes r ON c.region_code = r.region_code
"""
APP_TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS occurrences, count(DISTINCT event_id) AS events FROM (
  SELECT json_extract_string(body, '$.id') AS event_id, unnest(json_extract_string(body, '$.tags[*]')) AS tag
  FROM {_NESTED}) GROUP BY tag
"""
APP_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS lines, count(DISTINCT event_id) AS events,
       count(*) FILTER (WHERE received_at > date_trunc('hour', ts) + INTERVAL 2 HOUR) AS late_lines
FROM (SELECT json_extract_string(body, '$.id') AS event_id,
             try_cast(json_extract_string(body, '$.ts') AS TIMESTAMPTZ) AS ts, received_at FROM {_NESTED})
WHERE ts IS NOT NULL GROUP BY 1
"""
