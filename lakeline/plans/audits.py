"""Further reports in the same domain: weekly Gold, moved events, repeated landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.scalars import month_start, utc_date
from lakeline.operators.dedup import keep_latest, keep_latest_sql
from lakeline.operators.typing import TYPED_DELIVERIES_SQL, require, typed_projection
from lakeline.plans.medallion import SILVER_REBUILD_SQL, raw_deliveries, silver_rebuild
from lakeline.plans.upserts import history
from lakeline.sources import read_input


def week_start(day) -> F.Column:
    """Monday of the ISO week of a date."""
    return F.date_sub(day, F.weekday(day))


def gold_weekly_region_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rolled up per ISO week and region.

    The mean is taken over the week's non-null amounts, not over daily means;
    ``days`` counts the week's active days.  Null regions form their own group.
    """
    silver = silver_rebuild(spark, folder)
    return silver.groupBy(week_start(F.col("event_date")).alias("week_start"), "region_code").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count_distinct("event_date").alias("days"),
    )


def silver_region_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose first valid placement (day, region) differs from their current one."""
    versions = history(
        require(typed_projection(raw_deliveries(spark, folder))).where(F.col("_ingested_at").isNotNull())
    )
    place = F.struct("valid_from", "event_date", "region_code")
    per_event = versions.groupBy("event_id").agg(
        F.min_by(place, "valid_from").alias("first"), F.max_by(place, "valid_from").alias("last")
    )
    moved = ~(
        F.col("first.event_date").eqNullSafe(F.col("last.event_date"))
        & F.col("first.region_code").eqNullSafe(F.col("last.region_code"))
    )
    return per_event.where(moved).select(
        "event_id",
        F.col("first.valid_from").alias("first_ingested_at"),
        F.col("first.event_date").alias("first_event_date"),
        F.col("first.region_code").alias("first_region_code"),
        F.col("last.valid_from").alias("last_ingested_at"),
        F.col("last.event_date").alias("event_date"),
        F.col("last.region_code").alias("region_code"),
    )


def gold_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly regional figures as they stood at the end of each landing month.

    Each event enters its group in the month a delivery placed it there and
    leaves when a later month's delivery replaces it.  These changes are summed
    per group and month before they are accumulated, so the states themselves,
    one whole Silver per month, are never built.
    """
    typed = require(typed_projection(raw_deliveries(spark, folder))).withColumn(
        "landing_month", month_start(utc_date("_ingested_at"))
    )
    months = typed.select("landing_month").distinct()
    last = months.agg(F.max("landing_month")).first()[0]
    replaced = F.lead("landing_month").over(Window.partitionBy("event_id").orderBy("landing_month"))
    versions = keep_latest(typed, keys=("event_id", "landing_month")).withColumn("replaced", replaced)
    group = ["event_month", "region_code"]
    moves = versions.select(
        month_start("event_date").alias("event_month"),
        "region_code",
        "amount",
        F.inline(F.array(
            F.struct(F.col("landing_month").alias("month"), F.lit(1).alias("step")),
            F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("step")),
        )),
    ).where(F.col("month").isNotNull())
    changes = moves.groupBy(*group, "month").agg(
        F.sum("step").alias("events"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("step"))).alias("amounts"),
        F.sum(F.when(F.col("step") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("total"),
    )
    order = Window.partitionBy(*group).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.lit(last).cast("date"))
    states = changes.select(
        *group,
        F.sum("events").over(order).alias("event_count"),
        F.when(F.sum("amounts").over(order) > 0, F.sum("total").over(order)).cast("decimal(28,2)").alias("total_amount"),
        F.sequence("month", until, F.expr("interval 1 month")).alias("months"),
    ).where(F.col("event_count") > 0)
    return (
        states.withColumn("landing_month", F.explode("months"))
        .join(months, "landing_month", "left_semi")
        .select("landing_month", *group, "event_count", "total_amount")
    )


def landing_checksum_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose checksum is shared with another file name."""
    files = (
        read_input(spark, folder, "landed_files")
        .select("checksum", "file_name", "_source", "landed_at", "declared_rows")
        .distinct()
    )
    shared = (
        files.groupBy("checksum")
        .agg(F.count_distinct("file_name").alias("copies"))
        .where(F.col("copies") >= 2)
    )
    return files.join(shared, "checksum").select(
        "checksum", "file_name", "_source", "landed_at", "declared_rows", "copies"
    )


def feed_freshness(spark: SparkSession, folder: str, stale_hours: float = 24.0) -> DataFrame:
    """Per feed, its latest delivered instant and how many hours it lags the newest feed.

    The reference instant is the newest landing instant of any feed, so the
    report flags feeds that fell silent while others kept delivering.  Both
    maxima are map-side partial aggregates; the overall one is a single row,
    joined by broadcast.  A feed whose rows all lack an instant gets nulls.
    """
    rows = raw_deliveries(spark, folder).select("_source", "_ingested_at")
    per_feed = rows.groupBy("_source").agg(
        F.max("_ingested_at").alias("last_landed_at"), F.count(F.lit(1)).alias("rows")
    )
    newest = rows.agg(F.max("_ingested_at").alias("_newest")).withColumn("_one", F.lit(1))
    behind = (F.unix_micros(F.col("_newest")) - F.unix_micros(F.col("last_landed_at"))) / F.lit(
        3_600_000_000
    )
    return (
        per_feed.withColumn("_one", F.lit(1))
        .join(F.broadcast(newest), "_one")
        .select(
            "_source",
            "last_landed_at",
            "rows",
            behind.cast("double").alias("hours_behind"),
            (behind > F.lit(stale_hours)).alias("stale"),
        )
    )


GOLD_WEEKLY_REGION_METRICS_SQL = f"""
SELECT CAST(event_date - CAST(isodow(event_date) - 1 AS INTEGER) AS DATE) AS week_start, region_code,
       count(*) AS event_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST((sign(sum(amount)) * ((abs(sum(amount) * 100)::HUGEINT * 20000 + count(amount))
             // (2 * nullif(count(amount), 0))))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6) AS DECIMAL(22,6)) AS avg_amount,
       count(DISTINCT event_date) AS days
FROM ({SILVER_REBUILD_SQL}) GROUP BY ALL
"""
_VERSIONS = f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, _ingested_at ORDER BY event_date DESC NULLS LAST,
            amount DESC NULLS LAST, region_code DESC NULLS LAST, _source DESC NULLS LAST) AS _rank
  FROM ({TYPED_DELIVERIES_SQL}) WHERE event_id IS NOT NULL AND event_date IS NOT NULL AND _ingested_at IS NOT NULL)
WHERE _rank = 1
"""
SILVER_REGION_MOVES_SQL = f"""
SELECT event_id, f._ingested_at AS first_ingested_at, f.event_date AS first_event_date,
       f.region_code AS first_region_code, l._ingested_at AS last_ingested_at, l.event_date, l.region_code
FROM (SELECT event_id, arg_min(v, v._ingested_at) AS f, arg_max(v, v._ingested_at) AS l
      FROM (SELECT event_id, {{'_ingested_at': _ingested_at, 'event_date': event_date, 'region_code': region_code}} AS v
            FROM ({_VERSIONS})) GROUP BY event_id)
WHERE f.event_date IS DISTINCT FROM l.event_date OR f.region_code IS DISTINCT FROM l.region_code
"""
LANDING_CHECKSUM_DUPLICATES_SQL = """
WITH f AS (SELECT DISTINCT file_name, checksum, _source, landed_at, declared_rows FROM landed_files),
     s AS (SELECT checksum, count(DISTINCT file_name) AS copies FROM f GROUP BY checksum
           HAVING count(DISTINCT file_name) >= 2)
SELECT f.checksum, f.file_name, f._source, f.landed_at, f.declared_rows, s.copies FROM f JOIN s ON f.checksum = s.checksum
"""
FEED_FRESHNESS_SQL = """
WITH f AS (SELECT _source, max(_ingested_at) AS last_landed_at, count(*) AS rows
           FROM raw_deliveries GROUP BY _source),
     a AS (SELECT max(_ingested_at) AS newest FROM raw_deliveries)
SELECT f._source, f.last_landed_at, f.rows,
       (epoch_us(a.newest) - epoch_us(f.last_landed_at)) / 3600000000.0 AS hours_behind,
       (epoch_us(a.newest) - epoch_us(f.last_landed_at)) / 3600000000.0 > 24 AS stale
FROM f CROSS JOIN a
"""
_LANDED_SQL = f"""
SELECT *, CAST(date_trunc('month', _ingested_at) AS DATE) AS landed FROM ({TYPED_DELIVERIES_SQL})
WHERE event_id IS NOT NULL AND event_date IS NOT NULL
"""
_STATES_SQL = f"""
SELECT t.*, m.landing_month
FROM ({_LANDED_SQL}) t JOIN (SELECT DISTINCT landed AS landing_month FROM ({_LANDED_SQL})) m ON t.landed <= m.landing_month
"""
GOLD_VINTAGES_SQL = f"""
SELECT landing_month, CAST(date_trunc('month', event_date) AS DATE) AS event_month, region_code,
       count(*) AS event_count, sum(amount) AS total_amount
FROM ({keep_latest_sql(_STATES_SQL, key="event_id, landing_month")})
GROUP BY 1, 2, 3
"""
