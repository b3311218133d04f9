"""Keeping a published Silver table current: upserts, incremental batches, history.

All of these key on the typed ``event_id``.  Every shuffle here is on that key,
which is spread evenly (no single event dominates); null keys never take part
in a keyed step, so they cannot pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions import utc_date
from lakeline.operators.dedup import TIEBREAK, keep_latest, keep_latest_sql
from lakeline.operators.metrics import GOLD_KEYS, daily_metrics, daily_metrics_sql
from lakeline.operators.typing import (
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    TYPED_DELIVERIES_SQL,
    require,
    typed_projection,
)
from lakeline.operators.upsert import merge_latest, update_conflicts, upsert_newer
from lakeline.plans.medallion import (
    GOLD_TABLE,
    LAYER_COMMENTS,
    SILVER_REBUILD_SQL,
    SILVER_TABLE,
    land,
    raw_deliveries,
    rebuild_silver,
    validate,
)
from lakeline.sources import Lakehouse, read_input
from lakeline.sources.buckets import add_by_key, fold_by_key, merge_by_key, store_by_key

BATCHES_TABLE = "merged_batches"


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "silver_snapshot").select(*SILVER_COLUMNS)


def publish_snapshot(lake: Lakehouse, snap: DataFrame) -> str:
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    return store_by_key(lake, snap, "silver", SILVER_TABLE)


def upsert_silver(lake: Lakehouse, batch: DataFrame) -> None:
    """Validate a raw batch and merge it into the existing Silver table."""
    merge_by_key(lake, validate(batch).select(*SILVER_COLUMNS), "silver", SILVER_TABLE, upsert_newer)


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge Silver rebuilt from Bronze into the published snapshot."""
    lake = Lakehouse.fresh(spark)
    publish_snapshot(lake, snapshot(spark, folder))
    upsert_silver(lake, raw_deliveries(spark, folder))
    return lake.read("silver", SILVER_TABLE)


def incremental(lake: Lakehouse, batch: DataFrame) -> DataFrame:
    """Append a batch to Bronze, upsert it into Silver, rebuild Gold from Silver."""
    land(lake, batch)
    upsert_silver(lake, batch)
    lake.ensure_layer("gold", LAYER_COMMENTS["gold"])
    lake.replace(daily_metrics(lake.read("silver", SILVER_TABLE)), "gold", GOLD_TABLE)
    return lake.read("gold", GOLD_TABLE)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    publish_snapshot(lake, snapshot(spark, folder))
    return incremental(lake, raw_deliveries(spark, folder))


def gold_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Gold groups that the new batch added, removed or changed."""
    old = daily_metrics(snapshot(spark, folder)).alias("o")
    new = incremental_refresh(spark, folder).alias("n")
    on = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in GOLD_KEYS]
    joined = old.join(new, on[0] & on[1], "full_outer")
    present_o, present_n = F.col("o.event_count").isNotNull(), F.col("n.event_count").isNotNull()
    differs = ~(
        F.col("o.event_count").eqNullSafe(F.col("n.event_count"))
        & F.col("o.total_amount").eqNullSafe(F.col("n.total_amount"))
        & F.col("o.avg_amount").eqNullSafe(F.col("n.avg_amount"))
    )
    return joined.where(~present_o | ~present_n | differs).select(
        *[F.when(present_o, F.col(f"o.{k}")).otherwise(F.col(f"n.{k}")).alias(k) for k in GOLD_KEYS],
        F.col("o.event_count").alias("old_count"),
        F.col("n.event_count").alias("new_count"),
        F.col("o.total_amount").alias("old_total"),
        F.col("n.total_amount").alias("new_total"),
    )


def upsert_conflict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot keys that several strictly newer typed deliveries would update."""
    source = require(typed_projection(raw_deliveries(spark, folder)))
    return update_conflicts(snapshot(spark, folder), source)


def snapshot_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Key-by-key comparison of the snapshot with a fresh rebuild.

    Of rows that repeat a snapshot key, the latest is compared.
    """
    snap = keep_latest(snapshot(spark, folder).where(F.col("event_id").isNotNull())).alias("s")
    lake = Lakehouse.fresh(spark)
    rebuild_silver(lake, raw_deliveries(spark, folder))
    fresh = lake.read("silver", SILVER_TABLE).alias("r")
    joined = snap.join(fresh, F.col("s.event_id") == F.col("r.event_id"), "full_outer")
    same = None
    for c in SILVER_COLUMNS[1:]:
        eq = F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}"))
        same = eq if same is None else same & eq
    in_s, in_r = F.col("s.event_id").isNotNull(), F.col("r.event_id").isNotNull()
    status = (
        F.when(~in_r, "only_snapshot").when(~in_s, "only_rebuild").when(same, "same").otherwise("differs")
    )
    return joined.select(
        F.coalesce("s.event_id", "r.event_id").alias("event_id"),
        status.alias("status"),
        F.col("s._ingested_at").alias("snapshot_ingested_at"),
        F.col("r._ingested_at").alias("rebuild_ingested_at"),
    )


# ------------------------------------------------------- incremental Silver
def maintain_silver(
    lake: Lakehouse,
    raw: DataFrame,
    batches_per_commit: int = 31,
    max_commits: int | None = None,
) -> int:
    """Merge raw deliveries into Silver one landing day (batch) after another.

    Batches are the UTC calendar days of ``_ingested_at``, taken in ascending
    order.  Pending batches are merged in commits of up to
    ``batches_per_commit`` consecutive days (``1`` merges strictly one day per
    commit).  Every commit adds its rows to Silver and then records its days and
    their deliveries in ``merged_batches``, so a job stopped at any point resumes
    with the first day not recorded.  The rows of all commits are folded into
    Silver's buckets together, at the end.  A day that has grown since
    is merged again; that changes nothing but for its new rows, because the
    merge settles ties as a rebuild does.  Returns the number of commits made.
    """
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    if not lake.exists("silver", SILVER_TABLE):
        store_by_key(lake, lake.spark.createDataFrame([], SILVER_SCHEMA), "silver", SILVER_TABLE)
    if not lake.exists("silver", BATCHES_TABLE):
        lake.reset("silver", BATCHES_TABLE, "landing_date date, deliveries bigint, merged_at timestamp")
    days = raw.groupBy(utc_date("_ingested_at").alias("landing_date")).agg(F.count(F.lit(1)).alias("deliveries"))
    done = lake.read("silver", BATCHES_TABLE).groupBy("landing_date").agg(F.max("deliveries").alias("merged"))
    grown = days.join(done, "landing_date", "left").where(F.col("deliveries") > F.coalesce("merged", F.lit(0)))
    sizes = {r.landing_date: r.deliveries for r in grown.collect()}
    pending = sorted(sizes)
    commits = 0
    for start in range(0, len(pending), max(1, batches_per_commit)):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = pending[start : start + batches_per_commit]
        # The instant range is pushed into the scan (row groups outside it are
        # skipped); the day test then keeps exactly the chunk's days.
        lo = dt.datetime.combine(chunk[0], dt.time(), dt.timezone.utc)
        hi = dt.datetime.combine(chunk[-1] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        in_range = (F.col("_ingested_at") >= F.lit(lo)) & (F.col("_ingested_at") < F.lit(hi))
        batch = raw.where(in_range & utc_date("_ingested_at").isin(chunk))
        incoming = validate(batch).select(*SILVER_COLUMNS)
        add_by_key(lake, incoming, "silver", SILVER_TABLE)
        record = lake.spark.createDataFrame(
            [(d, sizes[d], dt.datetime.now(dt.timezone.utc)) for d in chunk],
            "landing_date date, deliveries bigint, merged_at timestamp",
        )
        lake.append(record, "silver", BATCHES_TABLE)
        commits += 1
    fold_by_key(lake, "silver", SILVER_TABLE)
    return commits


def silver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    maintain_silver(lake, raw_deliveries(spark, folder))
    return lake.read("silver", SILVER_TABLE)


# ------------------------------------------------------------------ history
def history(typed_valid: DataFrame) -> DataFrame:
    """Every version of each event with its validity interval.

    One row per (event_id, instant): the row a rebuild would pick among that
    instant's deliveries.  ``valid_to`` is the next instant of the key.
    """
    versions = keep_latest(typed_valid, keys=("event_id", "_ingested_at"))
    nxt = F.lead("_ingested_at").over(Window.partitionBy("event_id").orderBy("_ingested_at"))
    return versions.select(
        "event_id",
        F.col("_ingested_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "event_date",
        "amount",
        "region_code",
        "_source",
    ).withColumn("is_current", F.col("valid_to").isNull())


def silver_history(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    typed = require(typed_projection(raw_deliveries(spark, folder))).where(
        F.col("_ingested_at").isNotNull()
    )
    lake.replace(history(typed), "silver", "events_history")
    return lake.read("silver", "events_history")


# --------------------------------------------------------- conflict reports
def tie_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest deliveries share one instant yet disagree.

    Aggregations only, each pre-aggregated on the map side: exact copies of a
    (key, instant, payload) collapse to one counted row, each (key, instant)
    is summarised, and each key keeps the summary of its greatest instant.  A
    key delivered a great many times never meets in one task as raw rows.
    """
    typed = require(typed_projection(raw_deliveries(spark, folder)))
    per_instant = (
        typed.where(F.col("_ingested_at").isNotNull())
        .groupBy("event_id", "_ingested_at", *TIEBREAK)
        .count()
        .groupBy("event_id", "_ingested_at")
        .agg(F.sum("count").alias("tied_rows"), F.count(F.lit(1)).alias("variants"))
    )
    latest = per_instant.groupBy("event_id").agg(
        F.max_by(F.struct("tied_rows", "variants"), "_ingested_at").alias("_top")
    )
    return latest.select("event_id", "_top.tied_rows", "_top.variants").where(
        F.col("variants") >= 2
    )


def _values(c: str):
    """Distinct values of ``c``, a null counting as one value."""
    return F.count_distinct(F.struct(c))


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered at several instants and which fields the redeliveries changed.

    Counting distinct values takes a copy of each row per counted field, so events
    delivered at one instant alone are left out before.
    """
    typed = require(typed_projection(raw_deliveries(spark, folder))).repartition("event_id")
    event = Window.partitionBy("event_id")
    again = typed.withColumn("_again", F.min("_ingested_at").over(event) < F.max("_ingested_at").over(event)).where("_again")
    return (
        again.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("_ingested_at").alias("instants"),
            _values("amount").alias("amount_values"),
            _values("event_date").alias("date_values"),
            _values("region_code").alias("region_values"),
            _values("_source").alias("source_values"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )


# ------------------------------------------------------- partitioned Gold
def refresh_gold_days(lake: Lakehouse, old_silver: DataFrame, new_silver: DataFrame,
                      changed_keys: DataFrame) -> list:
    """Rewrite only the Gold days whose metrics ``changed_keys`` changed, and return them.

    A day is touched when an event of those keys sat on it before the merge or
    sits on it after.  The touched days (bounded by the calendar, not by data
    volume) are collected and their metrics recomputed once from the new Silver.
    Days whose metrics come out as they were keep their files.
    """
    keys = changed_keys.select("event_id").distinct()
    touched = (
        old_silver.join(keys, "event_id", "left_semi").select("event_date")
        .union(new_silver.join(keys, "event_id", "left_semi").select("event_date"))
        .distinct()
    )
    days = [r[0] for r in touched.collect()]
    if not days:
        return []
    touched_table = f"{GOLD_TABLE}_touched"
    lake.replace(daily_metrics(new_silver.where(F.col("event_date").isin(days))), "gold", touched_table)
    fresh = lake.read("gold", touched_table)
    before = lake.read("gold", GOLD_TABLE).where(F.col("event_date").isin(days)).select(*fresh.columns)
    differing = before.exceptAll(fresh).unionAll(fresh.exceptAll(before)).select("event_date").distinct()
    changed = sorted(r[0] for r in differing.collect())
    lake.refresh_partitions(fresh.where(F.col("event_date").isin(changed)), "gold", GOLD_TABLE, "event_date", changed)
    return changed


def gold_partition_refresh(spark: SparkSession, folder: str,
                           cutoff: str = "2024-10-01 00:00:00+00:00") -> DataFrame:
    """Gold stored by day; a second batch rewrites only the days it changed."""
    raw = raw_deliveries(spark, folder)
    cut = F.lit(cutoff).cast("timestamp")
    first, second = raw.where(F.col("_ingested_at") < cut), raw.where(F.col("_ingested_at") >= cut)
    lake = Lakehouse.fresh(spark)
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    store_by_key(lake, validate(first).select(*SILVER_COLUMNS), "silver", SILVER_TABLE)
    silver1 = lake.snapshot("silver", SILVER_TABLE)
    lake.ensure_layer("gold", LAYER_COMMENTS["gold"])
    lake.replace(daily_metrics(silver1), "gold", GOLD_TABLE, partition_by=["event_date"])
    batch = merge_by_key(lake, validate(second).select(*SILVER_COLUMNS), "silver", SILVER_TABLE, merge_latest)
    silver2 = lake.snapshot("silver", SILVER_TABLE)
    refresh_gold_days(lake, silver1, silver2, batch)
    return lake.read("gold", GOLD_TABLE).select(*daily_metrics(silver1).columns)


# ------------------------------------------------------------ reference SQL
_TYPED_VALID = (
    f"SELECT * FROM ({TYPED_DELIVERIES_SQL}) WHERE event_id IS NOT NULL AND event_date IS NOT NULL"
)
SILVER_UPSERT_SQL = f"""
WITH s AS ({SILVER_REBUILD_SQL}), t AS (SELECT * FROM silver_snapshot)
SELECT t.* FROM t LEFT JOIN s ON t.event_id = s.event_id
WHERE NOT coalesce(t._ingested_at IS NOT NULL AND s._ingested_at > t._ingested_at, false)
UNION ALL
SELECT s.* FROM s JOIN t ON t.event_id = s.event_id
WHERE t._ingested_at IS NOT NULL AND s._ingested_at > t._ingested_at
UNION ALL
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.event_id = s.event_id)
"""
INCREMENTAL_REFRESH_SQL = daily_metrics_sql(SILVER_UPSERT_SQL)
SILVER_INCREMENTAL_SQL = SILVER_REBUILD_SQL
GOLD_PARTITION_REFRESH_SQL = daily_metrics_sql(SILVER_REBUILD_SQL)
UPSERT_CONFLICT_CHECK_SQL = f"""
SELECT t.event_id, count(*) AS newer_rows
FROM ({_TYPED_VALID}) s JOIN (SELECT event_id, min(_ingested_at) AS _ingested_at FROM silver_snapshot GROUP BY event_id) t
  ON s.event_id = t.event_id
WHERE s._ingested_at > t._ingested_at
GROUP BY t.event_id HAVING count(*) >= 2
"""
SNAPSHOT_COMPARE_SQL = f"""
WITH s AS ({keep_latest_sql("SELECT * FROM silver_snapshot WHERE event_id IS NOT NULL")}), r AS ({SILVER_REBUILD_SQL})
SELECT coalesce(s.event_id, r.event_id) AS event_id,
  CASE WHEN r.event_id IS NULL THEN 'only_snapshot' WHEN s.event_id IS NULL THEN 'only_rebuild'
       WHEN s.event_date IS NOT DISTINCT FROM r.event_date AND s.amount IS NOT DISTINCT FROM r.amount
        AND s.region_code IS NOT DISTINCT FROM r.region_code
        AND s._ingested_at IS NOT DISTINCT FROM r._ingested_at AND s._source IS NOT DISTINCT FROM r._source
       THEN 'same' ELSE 'differs' END AS status,
  s._ingested_at AS snapshot_ingested_at, r._ingested_at AS rebuild_ingested_at
FROM s FULL OUTER JOIN r ON s.event_id = r.event_id
"""
SILVER_HISTORY_SQL = f"""
SELECT event_id, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY event_id ORDER BY _ingested_at) AS valid_to,
       event_date, amount, region_code, _source,
       lead(_ingested_at) OVER (PARTITION BY event_id ORDER BY _ingested_at) IS NULL AS is_current
FROM ({keep_latest_sql(_TYPED_VALID + " AND _ingested_at IS NOT NULL", key="event_id, _ingested_at")})
"""
TIE_CONFLICTS_SQL = f"""
SELECT event_id, count(*) AS tied_rows,
       count(DISTINCT (event_date, amount, region_code, _source)) AS variants
FROM (SELECT *, max(_ingested_at) OVER (PARTITION BY event_id) AS m FROM ({_TYPED_VALID}))
WHERE _ingested_at = m GROUP BY event_id
HAVING count(DISTINCT (event_date, amount, region_code, _source)) >= 2
"""
REDELIVERY_CHANGES_SQL = f"""
SELECT event_id, count(*) AS deliveries, count(DISTINCT _ingested_at) AS instants,
  count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS amount_values,
  count(DISTINCT event_date) + max(CASE WHEN event_date IS NULL THEN 1 ELSE 0 END) AS date_values,
  count(DISTINCT region_code) + max(CASE WHEN region_code IS NULL THEN 1 ELSE 0 END) AS region_values,
  count(DISTINCT _source) + max(CASE WHEN _source IS NULL THEN 1 ELSE 0 END) AS source_values,
  min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM ({_TYPED_VALID}) GROUP BY event_id HAVING count(DISTINCT _ingested_at) >= 2
"""
GOLD_RESTATEMENT_SQL = f"""
WITH o AS ({daily_metrics_sql("SELECT * FROM silver_snapshot")}), n AS ({INCREMENTAL_REFRESH_SQL})
SELECT coalesce(o.event_date, n.event_date) AS event_date,
       CASE WHEN o.event_count IS NOT NULL THEN o.region_code ELSE n.region_code END AS region_code,
       o.event_count AS old_count, n.event_count AS new_count,
       o.total_amount AS old_total, n.total_amount AS new_total
FROM o FULL OUTER JOIN n
  ON o.event_date IS NOT DISTINCT FROM n.event_date AND o.region_code IS NOT DISTINCT FROM n.region_code
WHERE o.event_count IS NULL OR n.event_count IS NULL
   OR o.event_count IS DISTINCT FROM n.event_count OR o.total_amount IS DISTINCT FROM n.total_amount
   OR o.avg_amount IS DISTINCT FROM n.avg_amount
"""
