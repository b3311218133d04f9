"""Monitoring jobs over Bronze and the landing manifest.

They count, per feed or per landing day, what arrived and how clean it was.
Grouping keys here are few and hot (four feeds, one busy region), so every
aggregate is one that Spark pre-aggregates on the map side: counts, sums,
sketches (approximate distinct counts and percentiles) and two-level distinct
counts.  No job gathers one feed's rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions import lag_days, month_start, normalize_code, parse_date, parse_decimal, parse_long, utc_date
from lakeline.operators.typing import (
    BRONZE_COLUMNS,
    SILVER_COLUMNS,
    TYPED_DELIVERIES_SQL,
    amount_sql,
    date_sql,
    id_sql,
    region_sql,
    require,
    typed_projection,
)
from lakeline.plans.medallion import LAYER_COMMENTS, SILVER_TABLE, raw_deliveries, rebuild_silver
from lakeline.sources import Lakehouse, read_input


def typed_valid(spark: SparkSession, folder: str) -> DataFrame:
    return require(typed_projection(raw_deliveries(spark, folder)))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The landing manifest with repeated entries counted once."""
    return read_input(spark, folder, "landed_files").dropDuplicates(["file_name"])


def delivery_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentile of delivery lag in days per feed.

    ``percentile_approx`` merges per-task sketches, with a rank error of at
    most rows / ``accuracy``.
    """
    lag = lag_days("_ingested_at", "event_date")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        typed_valid(spark, folder)
        .groupBy("_source")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "_source",
            "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def distinct_events_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct typed event ids per UTC landing day (HyperLogLog++)."""
    raw = raw_deliveries(spark, folder)
    return raw.groupBy(utc_date("_ingested_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(parse_long("event_id"), rsd).alias("approx_ids"),
    )


def landing_volume_by_source(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_deliveries(spark, folder)
    return raw.groupBy(utc_date("_ingested_at").alias("landing_date"), "_source").agg(
        F.count_distinct("_file_name").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )


def delivered_per_file(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.col("_file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("delivered_rows")
    )


def landing_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: declared against delivered rows, for files in either source."""
    listed = manifest(spark, folder).select("file_name", "status", "declared_rows")
    delivered = delivered_per_file(raw_deliveries(spark, folder))
    joined = listed.join(delivered, "file_name", "full_outer")
    count = F.coalesce("delivered_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        "status",
        "declared_rows",
        count.alias("delivered_rows"),
        F.coalesce(F.col("declared_rows") == count, F.lit(False)).alias("matches"),
    )


def source_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows failing key, date or amount typing, or carrying an unknown region."""
    raw = raw_deliveries(spark, folder)
    codes = read_input(spark, folder, "region_codes").select(
        F.col("region_code").alias("_known"), F.lit(True).alias("_is_known")
    ).distinct()
    norm = raw.withColumn("_norm", normalize_code("region_code"))
    flagged = norm.join(codes, norm["_norm"] == codes["_known"], "left")
    return flagged.groupBy("_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_long("event_id").isNull()).alias("bad_id"),
        F.count_if(parse_date("event_date").isNull()).alias("bad_date"),
        F.count_if(F.col("amount_str").isNull()).alias("null_amount"),
        F.count_if(F.col("amount_str").isNotNull() & parse_decimal("amount_str").isNull()).alias("bad_amount"),
        F.count_if(F.col("_norm").isNotNull() & F.col("_is_known").isNull()).alias("unknown_region"),
        F.count_if(F.col("region_code").isNull()).alias("null_region"),
    )


def region_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw region spellings, what each normalizes to, and how many share it."""
    spellings = (
        raw_deliveries(spark, folder)
        .where(F.col("region_code").isNotNull())
        .groupBy(F.col("region_code").alias("region_code_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalize_code("region_code_raw"))
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return spellings.select("region_code_raw", "normalized", "rows", shared.alias("spellings"))


def feed_arrival_gaps(spark: SparkSession, folder: str, hours: float = 6.0) -> DataFrame:
    """Gaps longer than ``hours`` between consecutive landed files of each feed.

    Consecutive instants are paired inside each (feed, UTC day) bucket; the
    first instant of a bucket is paired with the last instant of the feed's
    previous non-empty day, found on a per-day summary whose size is bounded
    by the calendar.  So no feed's full history is sorted in one task.
    """
    instants = (
        read_input(spark, folder, "landed_files")
        .select("_source", "landed_at")
        .distinct()
        .withColumn("_day", utc_date("landed_at"))
    )
    within = instants.withColumn(
        "_prev", F.lag("landed_at").over(Window.partitionBy("_source", "_day").orderBy("landed_at"))
    )
    days = instants.groupBy("_source", "_day").agg(F.max("landed_at").alias("_last"))
    carried = days.select(
        "_source",
        "_day",
        F.lag("_last").over(Window.partitionBy("_source").orderBy("_day")).alias("_prev_day_last"),
    )
    paired = within.join(carried, ["_source", "_day"]).select(
        "_source",
        F.coalesce("_prev", "_prev_day_last").alias("gap_start"),
        F.col("landed_at").alias("gap_end"),
    )
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000)
    return (
        paired.where(F.col("gap_start").isNotNull())
        .withColumn("gap_hours", gap.cast("double"))
        .where(F.col("gap_hours") > hours)
    )


def bronze_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, exact copies, distinct typed keys and rows without a key.

    Equal rows have equal keys, so rows dealt out by key once serve all counts.
    Rows without a key are spread by their content.
    """
    row = F.xxhash64(*BRONZE_COLUMNS)
    keyed = raw_deliveries(spark, folder).withColumn("_id", parse_long("event_id"))
    dealt = keyed.withColumn("_place", F.coalesce("_id", row)).repartition("_place")
    distinct_rows = dealt.groupBy("_place", "_id", *BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    ids = distinct_rows.groupBy("_place", "_id", "_source").agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_copies")
    )
    return ids.groupBy("_source").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_copies").alias("exact_copies"),
        F.count("_id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: deliveries early, on time (0-2 days), 3-30 days late, later."""
    lag = lag_days("_ingested_at", "event_date")
    return (
        typed_valid(spark, folder)
        .withColumn("_lag", lag)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("_lag") < 0).alias("early"),
            F.count_if(F.col("_lag").between(0, 2)).alias("on_time"),
            F.count_if(F.col("_lag").between(3, 30)).alias("late_3_30"),
            F.count_if(F.col("_lag") > 30).alias("late_over_30"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per landing month and normalized sales channel."""
    channel = F.lower(F.regexp_replace("channel", r"^\s+|\s+$", ""))
    channel = F.when(channel.isNull() | (channel == ""), F.lit("unknown")).otherwise(channel)
    raw = raw_deliveries(spark, folder)
    return raw.groupBy(
        month_start(utc_date("_ingested_at")).alias("landing_month"), channel.alias("channel")
    ).agg(F.count(F.lit(1)).alias("rows"))


def file_verdicts(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Why each landed file is held back, or null when it may go on to Silver."""
    delivered = delivered_per_file(raw)
    listed = files.select("file_name", "status", "declared_rows")
    return delivered.join(listed, "file_name", "left").select(
        "file_name",
        F.when(F.col("status").isNull(), "unlisted_file")
        .when(F.col("status") == "quarantined", "quarantined_file")
        .when(F.col("declared_rows") != F.col("delivered_rows"), "row_count_mismatch")
        .alias("reason"),
    )


def judged_rows(lake: Lakehouse, files: DataFrame, raw: DataFrame) -> DataFrame:
    """``raw`` with the ``reason`` why each row's file is held back, or null when it may go on to Silver.

    The names of the held files are written first.  They are far fewer than the
    rows, so rows are judged where they are read instead of being sorted by file.
    """
    lake.ensure_layer("bronze", LAYER_COMMENTS["bronze"])
    held = file_verdicts(files, raw).where(F.col("reason").isNotNull())
    lake.replace(held.withColumnRenamed("file_name", "_file_name"), "bronze", "held_file_names")
    return raw.join(lake.snapshot("bronze", "held_file_names"), "_file_name", "left").select(*raw.columns, "reason")


def manifest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Hold back rows of unlisted, quarantined or miscounted files; Silver gets the rest."""
    raw = raw_deliveries(spark, folder)
    lake = Lakehouse.fresh(spark)
    judged = judged_rows(lake, manifest(spark, folder), raw)
    lake.replace(judged.where(F.col("reason").isNotNull()), "bronze", "quarantine")
    rebuild_silver(lake, judged.where(F.col("reason").isNull()).drop("reason"))
    return lake.read("bronze", "quarantine")


RULES = ("id_present", "date_present", "amount_present", "region_known")


def expect(typed: DataFrame, codes: DataFrame, action: str = "warn",
           lake: Lakehouse | None = None) -> DataFrame:
    """Check the named row rules; count violations; warn, drop failing rows, or fail.

    A rule whose test is null counts as violated.  All rules are counted in
    one aggregation pass.
    """
    if action not in ("warn", "drop", "fail"):
        raise ValueError(f"unknown action {action!r}")
    known = codes.select(F.col("region_code").alias("_known")).distinct()
    checked = typed.join(known, typed["region_code"] == known["_known"], "left").select(
        *typed.columns,
        F.coalesce(F.col("event_id").isNotNull(), F.lit(False)).alias("id_present"),
        F.coalesce(F.col("event_date").isNotNull(), F.lit(False)).alias("date_present"),
        F.coalesce(F.col("amount").isNotNull(), F.lit(False)).alias("amount_present"),
        F.col("_known").isNotNull().alias("region_known"),
    )
    counts = checked.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(~F.col(r)).alias(r) for r in RULES]
    )
    report = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col("rows"), F.col(r).alias("violations")) for r in RULES])
        ).alias("_r")
    ).select("_r.*")
    if action == "fail":
        broken = [r["rule"] for r in report.where(F.col("violations") > 0).collect()]
        if broken:
            raise ValueError(f"expectations violated: {', '.join(broken)}")
    if action == "drop":
        if lake is None:
            raise ValueError("action 'drop' needs a lakehouse to write the passing rows to")
        passing = checked.where(F.col("id_present") & F.col("date_present") & F.col("amount_present") & F.col("region_known"))
        lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
        lake.replace(passing.select(*typed.columns), "silver", "events_expected")
    return report


def quality_expectations(spark: SparkSession, folder: str, action: str = "warn") -> DataFrame:
    typed = typed_projection(raw_deliveries(spark, folder))
    lake = Lakehouse.fresh(spark) if action == "drop" else None
    return expect(typed, read_input(spark, folder, "region_codes"), action, lake)


# ------------------------------------------------------------ reference SQL
_VALID = f"SELECT * FROM ({TYPED_DELIVERIES_SQL}) WHERE event_id IS NOT NULL AND event_date IS NOT NULL"
_LANDING_DAY = "CAST(timezone('UTC', _ingested_at) AS DATE)"
_LAG = f"date_diff('day', event_date, {_LANDING_DAY})"

LANDING_VOLUME_BY_SOURCE_SQL = f"""
SELECT {_LANDING_DAY} AS landing_date, _source, count(DISTINCT _file_name) AS files, count(*) AS rows
FROM raw_deliveries GROUP BY ALL
"""
LANDING_RECONCILE_SQL = """
WITH m AS (SELECT DISTINCT file_name, status, declared_rows FROM landed_files),
     d AS (SELECT _file_name AS file_name, count(*) AS delivered_rows FROM raw_deliveries GROUP BY 1)
SELECT coalesce(m.file_name, d.file_name) AS file_name, m.status, m.declared_rows,
       coalesce(d.delivered_rows, 0) AS delivered_rows,
       coalesce(m.declared_rows = coalesce(d.delivered_rows, 0), false) AS matches
FROM m FULL OUTER JOIN d ON m.file_name = d.file_name
"""
SOURCE_SCORECARD_SQL = f"""
WITH t AS (SELECT _source, amount_str, region_code AS raw_region, {id_sql()} AS event_id,
                  {date_sql()} AS event_date, {amount_sql()} AS amount, {region_sql()} AS region_code
           FROM raw_deliveries)
SELECT _source, count(*) AS rows,
  count(*) FILTER (WHERE event_id IS NULL) AS bad_id,
  count(*) FILTER (WHERE event_date IS NULL) AS bad_date,
  count(*) FILTER (WHERE amount_str IS NULL) AS null_amount,
  count(*) FILTER (WHERE amount_str IS NOT NULL AND amount IS NULL) AS bad_amount,
  count(*) FILTER (WHERE region_code IS NOT NULL AND region_code NOT IN (SELECT region_code FROM region_codes)) AS unknown_region,
  count(*) FILTER (WHERE raw_region IS NULL) AS null_region
FROM t GROUP BY _source
"""
REGION_SPELLINGS_SQL = """
SELECT region_code AS region_code_raw, trim(upper(region_code), ' ') AS normalized, count(*) AS rows,
       count(*) OVER (PARTITION BY trim(upper(region_code), ' ')) AS spellings
FROM raw_deliveries WHERE region_code IS NOT NULL GROUP BY region_code
"""
FEED_ARRIVAL_GAPS_SQL = """
SELECT _source, gap_start, gap_end, gap_hours FROM (
  SELECT _source, lag(landed_at) OVER (PARTITION BY _source ORDER BY landed_at) AS gap_start,
         landed_at AS gap_end,
         (epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (PARTITION BY _source ORDER BY landed_at))) / 3600000000.0 AS gap_hours
  FROM (SELECT DISTINCT _source, landed_at FROM landed_files))
WHERE gap_hours > 6
"""
BRONZE_DUPLICATE_PROFILE_SQL = f"""
WITH c AS (SELECT _source, sum(n - 1) AS exact_copies FROM (
             SELECT event_id, event_date, amount_str, region_code, channel, _ingested_at, _source, _file_name,
                    count(*) AS n FROM raw_deliveries GROUP BY ALL) GROUP BY _source),
     i AS (SELECT _source, count(*) AS rows, count(DISTINCT _id) AS distinct_ids,
                  count(*) FILTER (WHERE _id IS NULL) AS null_ids
           FROM (SELECT _source, {id_sql()} AS _id FROM raw_deliveries) GROUP BY _source)
SELECT i._source, i.rows, CAST(c.exact_copies AS BIGINT) AS exact_copies, i.distinct_ids, i.null_ids
FROM i JOIN c ON i._source = c._source
"""
LATE_ARRIVALS_SQL = f"""
SELECT event_date, count(*) AS deliveries,
  count(*) FILTER (WHERE lag < 0) AS early,
  count(*) FILTER (WHERE lag BETWEEN 0 AND 2) AS on_time,
  count(*) FILTER (WHERE lag BETWEEN 3 AND 30) AS late_3_30,
  count(*) FILTER (WHERE lag > 30) AS late_over_30,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT *, {_LAG} AS lag FROM ({_VALID})) GROUP BY event_date
"""
CHANNEL_MIX_SQL = f"""
SELECT date_trunc('month', {_LANDING_DAY})::DATE AS landing_month,
       coalesce(nullif(lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS channel,
       count(*) AS rows
FROM raw_deliveries GROUP BY ALL
"""
MANIFEST_QUARANTINE_SQL = """
WITH m AS (SELECT DISTINCT file_name, status, declared_rows FROM landed_files),
     d AS (SELECT _file_name, count(*) AS n FROM raw_deliveries GROUP BY 1),
     v AS (SELECT d._file_name,
             CASE WHEN m.file_name IS NULL THEN 'unlisted_file'
                  WHEN m.status = 'quarantined' THEN 'quarantined_file'
                  WHEN m.declared_rows <> d.n THEN 'row_count_mismatch' END AS reason
           FROM d LEFT JOIN m ON d._file_name = m.file_name)
SELECT r.*, v.reason FROM raw_deliveries r JOIN v ON r._file_name = v._file_name WHERE v.reason IS NOT NULL
"""
QUALITY_EXPECTATIONS_SQL = f"""
WITH t AS ({TYPED_DELIVERIES_SQL}),
     c AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE event_id IS NULL) AS id_present,
             count(*) FILTER (WHERE event_date IS NULL) AS date_present,
             count(*) FILTER (WHERE amount IS NULL) AS amount_present,
             count(*) FILTER (WHERE region_code IS NULL OR region_code NOT IN (SELECT region_code FROM region_codes)) AS region_known
           FROM t)
SELECT 'id_present' AS rule, rows, id_present AS violations FROM c
UNION ALL SELECT 'date_present', rows, date_present FROM c
UNION ALL SELECT 'amount_present', rows, amount_present FROM c
UNION ALL SELECT 'region_known', rows, region_known FROM c
"""
