"""Business reports over Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions import month_start, ratio_half_up
from lakeline.operators.metrics import daily_metrics
from lakeline.plans.medallion import (
    GOLD_DAILY_METRICS_SQL,
    SILVER_REBUILD_SQL,
    gold_daily_metrics,
    silver_rebuild,
)
from lakeline.sources import read_input

def _zero():
    return F.lit(0).cast("decimal(28,2)")


def refund_report(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds (negative amounts) against sales per event month and region."""
    silver = silver_rebuild(spark, folder)
    refunds = F.when(F.col("amount") < 0, F.col("amount"))
    sales = F.when(F.col("amount") > 0, F.col("amount"))
    grouped = (
        silver.groupBy(month_start("event_date").alias("month"), "region_code")
        .agg(
            F.count("amount").alias("_amounts"),
            F.count(refunds).alias("refund_count"),
            F.coalesce(F.sum(refunds), _zero()).alias("refund_total"),
            F.coalesce(F.sum(sales), _zero()).alias("sales_total"),
        )
        .where(F.col("_amounts") > 0)
    )
    return grouped.select(
        "month",
        "region_code",
        "refund_count",
        F.col("refund_total").cast("decimal(28,2)").alias("refund_total"),
        F.col("sales_total").cast("decimal(28,2)").alias("sales_total"),
        ratio_half_up(-F.col("refund_total"), F.col("sales_total")).alias("refund_share"),
    )


def amount_outliers_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per region, an approximate 99th percentile amount and the events above it.

    The percentile is a mergeable sketch (rank error at most events /
    ``accuracy``); the per-region thresholds, one row per region, are then
    joined back for the exact count above them.
    """
    rows = silver_rebuild(spark, folder).where(
        F.col("region_code").isNotNull() & F.col("amount").isNotNull()
    )
    return outliers(rows, accuracy)


def outliers(rows: DataFrame, accuracy: int) -> DataFrame:
    """``events``, ``p99_amount`` and ``over_p99`` per region of rows without nulls.

    The sketch works in doubles, which round large amounts.  The greatest amount
    that rounds to its value is reported, so it is always one of the rows'.
    """
    amount = F.col("amount").cast("double")
    p99 = rows.groupBy("region_code").agg(F.percentile_approx(amount, 0.99, accuracy).alias("p99"))
    return rows.join(p99, "region_code").groupBy("region_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.when(amount == F.col("p99"), F.col("amount"))).cast("decimal(18,2)").alias("p99_amount"),
        F.count_if(amount > F.col("p99")).alias("over_p99"),
    )


def region_month_top(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` regions by total amount in each event month."""
    silver = silver_rebuild(spark, folder).where(F.col("region_code").isNotNull())
    groups = (
        silver.groupBy(month_start("event_date").alias("month"), "region_code")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("event_count"))
        .where(F.col("total_amount").isNotNull())
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.col("total_amount").desc(), F.col("region_code").asc())
    )
    return (
        groups.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("month", "rank", "region_code", "total_amount", "event_count")
    )


def region_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and Gold day: running total, trailing 7-day total, previous active day.

    Windows are partitioned by region over Gold rows, one per active day, so
    each task holds at most one region's calendar.
    """
    gold = gold_daily_metrics(spark, folder).where(F.col("region_code").isNotNull())
    amount = F.coalesce(F.col("total_amount"), _zero())
    by_day = Window.partitionBy("region_code").orderBy("event_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.partitionBy("region_code").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    return gold.select(
        "region_code",
        "event_date",
        "total_amount",
        F.sum(amount).over(running).cast("decimal(38,2)").alias("running_total"),
        F.sum(amount).over(trailing).cast("decimal(38,2)").alias("trailing_7d_total"),
        F.lag("event_date").over(by_day).alias("prev_event_date"),
    )


def unknown_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver region codes the reference lacks, null included, with counts and totals."""
    silver = silver_rebuild(spark, folder)
    codes = read_input(spark, folder, "region_codes").select("region_code")
    missing = silver.join(codes, "region_code", "left_anti")
    return missing.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("total_amount")
    )


def silver_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Silver joined to the region reference, keeping events without a known region."""
    silver = silver_rebuild(spark, folder)
    codes = read_input(spark, folder, "region_codes").select(
        "region_code", "region_name", "country_code", "currency", "is_active"
    )
    return silver.join(codes, "region_code", "left").select(
        *silver.columns, "region_name", "country_code", "currency", "is_active"
    )


# ------------------------------------------------------------ reference SQL
_MONTH = "date_trunc('month', event_date)::DATE"
REFUND_REPORT_SQL = f"""
SELECT month, region_code, refund_count, refund_total, sales_total,
  CASE WHEN sales_total <> 0 THEN CAST(
    (sign(-refund_total) * ((abs(refund_total * 100)::HUGEINT * 2000000 + (sales_total * 100)::HUGEINT)
      // (2 * (sales_total * 100)::HUGEINT)))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6) AS DECIMAL(22,6)) END
    AS refund_share
FROM (
  SELECT {_MONTH} AS month, region_code,
    count(*) FILTER (WHERE amount < 0) AS refund_count,
    CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS refund_total,
    CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS sales_total
  FROM ({SILVER_REBUILD_SQL}) GROUP BY ALL HAVING count(amount) > 0)
"""
REGION_MONTH_TOP_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, region_code, total_amount, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, region_code ASC) AS rank
  FROM (SELECT {_MONTH} AS month, region_code, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
               count(*) AS event_count
        FROM ({SILVER_REBUILD_SQL}) WHERE region_code IS NOT NULL GROUP BY ALL HAVING sum(amount) IS NOT NULL))
WHERE rank <= 5
"""
REGION_RUNNING_TOTALS_SQL = f"""
SELECT region_code, event_date, total_amount,
  CAST(sum(coalesce(total_amount, 0)) OVER (PARTITION BY region_code ORDER BY event_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total,
  CAST(sum(coalesce(total_amount, 0)) OVER (PARTITION BY region_code ORDER BY event_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS trailing_7d_total,
  lag(event_date) OVER (PARTITION BY region_code ORDER BY event_date) AS prev_event_date
FROM ({GOLD_DAILY_METRICS_SQL}) WHERE region_code IS NOT NULL
"""
UNKNOWN_REGIONS_SQL = f"""
SELECT region_code, count(*) AS events, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ({SILVER_REBUILD_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM region_codes r WHERE r.region_code = s.region_code)
GROUP BY region_code
"""
SILVER_ENRICH_SQL = f"""
SELECT s.*, r.region_name, r.country_code, r.currency, r.is_active
FROM ({SILVER_REBUILD_SQL}) s LEFT JOIN region_codes r ON s.region_code = r.region_code
"""
