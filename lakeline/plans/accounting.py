"""Accounting for deliveries between the layers, repairing their text, and profiling a new feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions import parse_date, parse_decimal, parse_long, utc_date
from lakeline.operators.dedup import keep_latest_sql
from lakeline.operators.typing import SILVER_COLUMNS, TYPED_DELIVERIES_SQL, amount_sql, date_sql, id_sql, typed_projection
from lakeline.plans.medallion import SILVER_REBUILD_SQL, SILVER_TABLE, raw_deliveries, rebuild_gold, rebuild_silver
from lakeline.sources import Lakehouse
from lakeline.sources.landing import LANDING_COLUMNS


# ------------------------------------------------------------- reconciliation
def account(typed: DataFrame, silver: DataFrame) -> DataFrame:
    """What became of every typed delivery, per feed and landing day.

    ``rejected`` ones lack a valid key or date, ``kept`` ones are Silver's rows,
    ``repeated`` ones landed at the same instant as their event's Silver row and
    ``outdated`` ones before it.  Deliveries are first counted per event, instant
    and feed, so an event delivered very often joins Silver as a few rows.
    """
    valid = F.col("event_id").isNotNull() & F.col("event_date").isNotNull()
    counted = (
        typed.select(F.when(valid, F.col("event_id")).alias("event_id"), "_ingested_at", "_source")
        .groupBy("event_id", "_ingested_at", "_source").agg(F.count(F.lit(1)).alias("n"))
    )
    newest = silver.select("event_id", F.col("_ingested_at").alias("newest"))
    place = ("_source", "landing_date")
    rejected = F.col("event_id").isNull()
    current = ~rejected & F.col("_ingested_at").eqNullSafe(F.col("newest"))
    sum_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    landed = (
        counted.join(newest, "event_id", "left")
        .groupBy("_source", utc_date("_ingested_at").alias("landing_date"))
        .agg(F.sum("n").alias("delivered"), sum_where(rejected).alias("rejected"),
             sum_where(~rejected & ~current).alias("outdated"), sum_where(current).alias("current"))
    )
    kept = silver.groupBy("_source", utc_date("_ingested_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("kept"), F.sum("amount").alias("kept_total")
    )
    on = [F.col(f"l.{c}").eqNullSafe(F.col(f"k.{c}")) for c in place]
    n_kept = F.coalesce("k.kept", F.lit(0))
    return landed.alias("l").join(kept.alias("k"), on[0] & on[1], "left").select(
        *[F.col(f"l.{c}") for c in place], "delivered", "rejected", "outdated",
        (F.col("current") - n_kept).alias("repeated"), n_kept.alias("kept"), "k.kept_total",
    )


def layer_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver and account for every delivery it was built from."""
    lake = Lakehouse.fresh(spark)
    raw = raw_deliveries(spark, folder)
    rebuild_silver(lake, raw)
    return account(typed_projection(raw), lake.read("silver", SILVER_TABLE))


# --------------------------------------------------------------------- repair
_TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
YEAR_FIRST = rf"^\s*([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_TIME}\s*$"
MONTH_FIRST = rf"^\s*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){_TIME}\s*$"
CURRENCY_SIGN = r"^\s*[$]([0-9+-])"
GROUPED_DIGITS = r"^\s*[+-]?[0-9]{1,3}(,[0-9]{3})+([^0-9,][^,]*)?$"


def repair_date(c: Column) -> Column:
    """A day written year-month-day or month/day/year, with or without a time, as yyyy-MM-dd; other text as it is."""
    def day(pattern: str, year: int, month: int, date: int) -> Column:
        part = lambda i: F.lpad(F.regexp_extract(c, pattern, i), 2, "0")
        return F.concat_ws("-", F.regexp_extract(c, pattern, year), part(month), part(date))

    return (
        F.when(c.rlike(YEAR_FIRST), day(YEAR_FIRST, 1, 2, 3))
        .when(c.rlike(MONTH_FIRST), day(MONTH_FIRST, 3, 1, 2))
        .otherwise(c)
    )


def repair_amount(c: Column) -> Column:
    """An amount without a leading dollar sign and without commas between groups of three digits; other text as it is."""
    bare = F.regexp_replace(c, CURRENCY_SIGN, "$1")
    return F.when(bare.rlike(GROUPED_DIGITS), F.replace(bare, F.lit(","), F.lit(""))).otherwise(bare)


def repaired(raw: DataFrame) -> DataFrame:
    """The deliveries with the text of day and amount repaired; every row and column stays."""
    return raw.withColumns({"event_date": repair_date(F.col("event_date")), "amount_str": repair_amount(F.col("amount_str"))})


def silver_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """New Silver rows whose event is new ('added') or has another value in any column ('changed').

    Both tables are dealt out by event as plain columns, each value once; they are compared after they meet.
    """
    values = SILVER_COLUMNS[1:]
    before = old.select("event_id", F.lit(True).alias("_known"), *[F.col(c).alias(f"_old_{c}") for c in values])
    joined = new.select(*SILVER_COLUMNS).join(before, "event_id", "left")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values])
    action = F.when(F.col("_known").isNull(), "added").when(~same, "changed")
    return joined.withColumn("action", action).where("action IS NOT NULL").select("event_id", "action", *values)


def silver_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver and Gold from repaired text and show what the repair changed.  Bronze stays as delivered."""
    lake = Lakehouse.fresh(spark)
    raw = raw_deliveries(spark, folder)
    rebuild_silver(lake, raw)
    old = lake.snapshot("silver", SILVER_TABLE)
    rebuild_silver(lake, repaired(raw))
    new = lake.snapshot("silver", SILVER_TABLE)
    rebuild_gold(lake, new)
    return silver_changes(old, new)


# -------------------------------------------------------------------- profile
BLANK = r"^[ \t\r\n]*\z"
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
TYPES = {"bigint": "n_integer", "date": "n_date", "decimal(18,2)": "n_decimal"}


def profile(feed: DataFrame, columns: Sequence[str], share: float = 0.95) -> DataFrame:
    """One row per text column: how many values are null, blank or convert to a type, and the type that fits.

    All columns are measured in one pass that keeps a few counters per task.  The
    number of distinct texts is estimated with a standard error of 1%.
    """
    def measures(name: str) -> Column:
        c = F.col(f"`{name}`")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(c.isNull()).alias("n_null"),
            F.count_if(c.rlike(BLANK)).alias("n_blank"),
            F.count_if(c.rlike(WHOLE_NUMBER) & parse_long(c).isNotNull()).alias("n_integer"),
            F.count_if(parse_date(c).isNotNull()).alias("n_date"),
            F.count_if(parse_decimal(c).isNotNull()).alias("n_decimal"),
            F.approx_count_distinct(c, 0.01).alias("distinct_values"),
            F.count(F.lit(1)).alias("n"),
        )

    rows = feed.agg(F.array(*[measures(c) for c in columns]).alias("found")).select(F.inline("found"))
    filled = F.col("n") - F.col("n_null") - F.col("n_blank")
    fits = [F.when((filled > 0) & (F.col(n) >= share * filled), F.lit(t)) for t, n in TYPES.items()]
    return rows.withColumn("suggested_type", F.coalesce(*fits, F.lit("string"))).drop("n")


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile(raw_deliveries(spark, folder), LANDING_COLUMNS)


# ------------------------------------------------------------- reference SQL
LAYER_RECONCILE_SQL = f"""
WITH silver AS ({SILVER_REBUILD_SQL}),
landed AS (
  SELECT t._source, CAST(timezone('UTC', t._ingested_at) AS DATE) AS landing_date, count(*) AS delivered,
         count(*) FILTER (t.event_id IS NULL OR t.event_date IS NULL) AS rejected,
         count(*) FILTER (t.event_id IS NOT NULL AND t.event_date IS NOT NULL AND t._ingested_at < s._ingested_at) AS outdated
  FROM ({TYPED_DELIVERIES_SQL}) t LEFT JOIN silver s ON t.event_id = s.event_id GROUP BY ALL),
kept AS (
  SELECT _source, CAST(timezone('UTC', _ingested_at) AS DATE) AS landing_date, count(*) AS kept, sum(amount) AS kept_total
  FROM silver GROUP BY ALL)
SELECT _source, landing_date, delivered, rejected, outdated,
       delivered - rejected - outdated - coalesce(kept, 0) AS repeated, coalesce(kept, 0) AS kept, kept_total
FROM landed LEFT JOIN kept USING (_source, landing_date)
"""
_REPAIRED_SQL = rf"""
SELECT * REPLACE (
  CASE WHEN regexp_full_match(event_date, '\s*[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{_TIME}\s*')
       THEN regexp_replace(regexp_replace(regexp_extract(event_date, '[0-9]{{4}}-[0-9]+-[0-9]+'), '-([0-9])(-|$)', '-0\1\2'), '-([0-9])$', '-0\1')
       WHEN regexp_full_match(event_date, '\s*[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_TIME}\s*')
       THEN regexp_extract(event_date, '/([0-9]{{4}})', 1) || '-' || lpad(regexp_extract(event_date, '([0-9]+)/', 1), 2, '0')
            || '-' || lpad(regexp_extract(event_date, '/([0-9]+)/', 1), 2, '0')
       ELSE event_date END AS event_date,
  CASE WHEN regexp_full_match(amount_str, '\s*[$]?[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([^0-9,][^,]*)?')
       THEN replace(regexp_replace(amount_str, '^\s*[$]', ''), ',', '')
       ELSE regexp_replace(amount_str, '^\s*[$]([0-9+-])', '\1') END AS amount_str)
FROM raw_deliveries
"""
_REPAIRED_SILVER_SQL = keep_latest_sql(
    "SELECT * FROM (" + TYPED_DELIVERIES_SQL.replace("FROM raw_deliveries", f"FROM ({_REPAIRED_SQL})")
    + ") WHERE event_id IS NOT NULL AND event_date IS NOT NULL"
)
SILVER_REPAIR_SQL = f"""
SELECT n.event_id, CASE WHEN o.event_id IS NULL THEN 'added' ELSE 'changed' END AS action,
       n.event_date, n.amount, n.region_code, n._ingested_at, n._source
FROM ({_REPAIRED_SILVER_SQL}) n LEFT JOIN ({SILVER_REBUILD_SQL}) o ON n.event_id = o.event_id
WHERE o.event_id IS NULL OR (n.event_date, n.amount, n.region_code, n._ingested_at, n._source)
      IS DISTINCT FROM (o.event_date, o.amount, o.region_code, o._ingested_at, o._source)
"""
# Exact distinct counts, where the job estimates them.
SOURCE_PROFILE_SQL = " UNION ALL ".join(
    rf"""
SELECT *, CASE WHEN filled > 0 AND n_integer >= 0.95 * filled THEN 'bigint' WHEN filled > 0 AND n_date >= 0.95 * filled THEN 'date'
               WHEN filled > 0 AND n_decimal >= 0.95 * filled THEN 'decimal(18,2)' ELSE 'string' END AS suggested_type
FROM (SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS n_null,
             count(*) FILTER (regexp_full_match({c}, '[ \t\r\n]*')) AS n_blank,
             count(*) FILTER (regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') AND {id_sql(c)} IS NOT NULL) AS n_integer,
             count({date_sql(c)}) AS n_date, count({amount_sql(c)}) AS n_decimal, count(DISTINCT {c}) AS distinct_values,
             count({c}) FILTER (NOT regexp_full_match({c}, '[ \t\r\n]*')) AS filled
      FROM raw_deliveries)"""
    for c in LANDING_COLUMNS
)
