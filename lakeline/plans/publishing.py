"""Changing published tables safely: audited publication, withdrawal of files, and one refresh for all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.operators.metrics import daily_metrics
from lakeline.operators.typing import SILVER_COLUMNS, typed_projection
from lakeline.plans.app_feed import app_lines
from lakeline.plans.medallion import (
    BRONZE_TABLE,
    GOLD_TABLE,
    LAYER_COMMENTS,
    SILVER_TABLE,
    land,
    raw_deliveries,
    rebuild_gold,
    rebuild_silver,
    validate,
)
from lakeline.plans.monitoring import judged_rows, manifest
from lakeline.plans.upserts import refresh_gold_days
from lakeline.sources import Lakehouse, read_input
from lakeline.sources.payload import extract

CHECKS = ("repeated_key", "lost_key", "older_version", "gold_count")
TABLES = "validated_metrics"  # Silver and Gold under one publication


# ------------------------------------------------------------- publication
def audit(published: DataFrame, silver: DataFrame, gold: DataFrame) -> dict[str, int]:
    """Violations per check of a candidate Silver and Gold against the published Silver."""
    old = published.where("event_id IS NOT NULL").groupBy("event_id").agg(F.max("_ingested_at").alias("old_at"), F.lit(True).alias("was"))
    new = silver.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"), F.min("_ingested_at").alias("new_at"))
    found = new.join(old, "event_id", "full").agg(
        F.count_if(F.col("copies") > 1).alias("repeated_key"),
        F.count_if(F.col("was") & F.col("copies").isNull()).alias("lost_key"),
        F.count_if(F.col("new_at") < F.col("old_at")).alias("older_version"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
    ).first()
    counted = gold.agg(F.coalesce(F.sum("event_count"), F.lit(0))).first()[0]
    return {c: found[c] for c in CHECKS[:3]} | {"gold_count": abs(counted - found["rows"])}


def publish_audited(lake: Lakehouse, bronze: DataFrame, required: tuple[str, ...]) -> tuple[dict[str, int], bool]:
    """Build Silver and Gold aside and publish both if the required checks find nothing.

    Returns the violations per check and whether the tables were published.
    """
    draft = lake.draft(TABLES, SILVER_TABLE, validate(bronze).select(*SILVER_COLUMNS))
    silver = lake.read_draft(draft, SILVER_TABLE)
    draft |= lake.draft(TABLES, GOLD_TABLE, daily_metrics(silver))
    violations = audit(lake.published(TABLES, SILVER_TABLE), silver, lake.read_draft(draft, GOLD_TABLE))
    passed = not any(violations[c] for c in required)
    if passed:
        lake.publish(TABLES, draft)
    return violations, passed


def audited_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a rebuild over the snapshot, first with all checks required, then with two; a row per run and check."""
    lake = Lakehouse.fresh(spark)
    snapshot = read_input(spark, folder, "silver_snapshot").select(*SILVER_COLUMNS)
    lake.publish(TABLES, lake.draft(TABLES, SILVER_TABLE, snapshot) | lake.draft(TABLES, GOLD_TABLE, daily_metrics(snapshot)))
    rows = []
    for run, required in enumerate((CHECKS, ("repeated_key", "gold_count")), start=1):
        violations, passed = publish_audited(lake, raw_deliveries(spark, folder), required)
        kept = lake.published(TABLES, SILVER_TABLE).count()
        rows += [(run, c, c in required, violations[c], passed, kept) for c in CHECKS]
    return spark.createDataFrame(
        rows, "run int, check_name string, required boolean, violations bigint, published boolean, silver_rows bigint"
    )


# -------------------------------------------------------------- withdrawal
def withdraw_files(lake: Lakehouse, files: DataFrame) -> DataFrame:
    """Take back what the named files delivered, and return the events whose Silver row changed.

    ``files`` has ``file_name``.  Only events that such a file delivered are
    ranked anew, from their deliveries in other files; only the Gold days they
    leave or enter are rewritten.  Bronze keeps every row.
    """
    bronze, old = lake.read("bronze", BRONZE_TABLE), lake.snapshot("silver", SILVER_TABLE)
    withdrawn = files.select(F.col("file_name").alias("_file_name")).distinct()
    keys = typed_projection(bronze.join(withdrawn, "_file_name", "left_semi")).select("event_id").distinct()
    remaining = validate(bronze.join(withdrawn, "_file_name", "left_anti"))
    restored = remaining.join(keys, "event_id", "left_semi").select(*SILVER_COLUMNS)
    lake.replace(old.join(keys, "event_id", "left_anti").select(*SILVER_COLUMNS).unionByName(restored), "silver", SILVER_TABLE)
    new = lake.snapshot("silver", SILVER_TABLE)

    before = old.join(keys, "event_id", "left_semi").select("event_id", F.struct(*SILVER_COLUMNS).alias("before"))
    after = new.join(keys, "event_id", "left_semi").select("event_id", F.struct(*SILVER_COLUMNS).alias("after"))
    changes = before.join(after, "event_id", "left").where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "event_id",
        F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("before._ingested_at").alias("withdrawn_ingested_at"),
        *[F.col(f"after.{c}").alias(c) for c in SILVER_COLUMNS if c != "event_id"],
    )
    lake.replace(changes, "silver", "withdrawn_events")
    changes = lake.read("silver", "withdrawn_events")
    refresh_gold_days(lake, old, new, changes)
    return changes


def file_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw the files that the manifest marks quarantined after everything was published."""
    lake = Lakehouse.fresh(spark)
    land(lake, raw_deliveries(spark, folder))
    rebuild_silver(lake, lake.read("bronze", BRONZE_TABLE))
    lake.ensure_layer("gold", LAYER_COMMENTS["gold"])
    lake.replace(daily_metrics(lake.read("silver", SILVER_TABLE)), "gold", GOLD_TABLE, partition_by=["event_date"])
    return withdraw_files(lake, read_input(spark, folder, "landed_files").where("status = 'quarantined'"))


# --------------------------------------------------------------- all feeds
def all_feeds_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and Gold from file deliveries and app lines; what is held back goes to tables of its own."""
    lake = Lakehouse.fresh(spark)
    refresh_feeds(lake, raw_deliveries(spark, folder), manifest(spark, folder), app_lines(spark, folder))
    return lake.read("gold", GOLD_TABLE)


def refresh_feeds(lake: Lakehouse, raw: DataFrame, files: DataFrame, lines: DataFrame) -> None:
    """Route each row to Silver's sources or to ``held_files`` or ``held_app_lines``, then rebuild Silver and Gold."""
    judged = judged_rows(lake, files, raw)
    lake.replace(judged.where("reason IS NOT NULL"), "bronze", "held_files")
    extracted = extract(lines, keep=tuple(lines.columns))
    lake.replace(extracted.where("layout = 'invalid'").select(*lines.columns), "bronze", "held_app_lines")
    columns = ["event_id", "event_date", "amount_str", "region_code", "_ingested_at", "_source"]
    app = extracted.where("layout <> 'invalid'").withColumns({"_ingested_at": F.col("received_at"), "_source": F.lit("app_events")})
    rebuild_silver(lake, judged.where("reason IS NULL").select(*columns).unionByName(app.select(*columns)))
    rebuild_gold(lake, lake.read("silver", SILVER_TABLE))
