"""Publication, withdrawal, promotion, and features as they were known, on the small odd tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeline.operators.metrics import daily_metrics
from lakeline.operators.typing import require, typed_projection
from lakeline.plans import forecasting, medallion, monitoring, publishing, upserts
from lakeline.sources import Lakehouse, read_input


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_features_equal_a_rebuild_for_every_day(spark, odd):
    raw = medallion.raw_deliveries(spark, odd)
    utc_us = F.unix_micros("_ingested_at")
    rows = require(typed_projection(raw)).withColumn("at", utc_us).collect()
    low = lambda v: (v is not None, v)  # nulls come last in descending order
    rows.sort(key=lambda r: (r["at"], low(r["event_date"]), low(r["amount"]), low(r["region_code"]), low(r["_source"])))
    found = {(r["event_date"], r["region_code"]): r for r in forecasting.forecast_features(spark, odd).collect()}
    epoch, silver, done = dt.date(1970, 1, 1), {}, 0
    for day in sorted({d for d, _ in found}):
        midnight = (day - epoch).days * 86_400_000_000
        while done < len(rows) and rows[done]["at"] < midnight:
            silver[rows[done]["event_id"]] = rows[done]
            done += 1
        counts, totals = Counter(), defaultdict(Decimal)
        for r in silver.values():
            for span in (7, 28):
                if 1 <= (day - r["event_date"]).days <= span:
                    counts[r["region_code"], span] += 1
                    totals[r["region_code"], span] += r["amount"] or 0
        for (d, region), r in found.items():
            if d == day:
                assert (r["dow"], r["count_7d"], r["total_7d"], r["count_28d"], r["total_28d"]) == (
                    day.weekday(), counts[region, 7], totals[region, 7], counts[region, 28], totals[region, 28])
    assert any(r["count_7d"] for r in found.values())
    assert len(found) == medallion.gold_daily_metrics(spark, odd).na.drop("any").count()


def test_a_publication_that_stops_half_way_leaves_the_old_pair(spark, odd):
    lake = Lakehouse.fresh(spark)
    silver = medallion.validate(medallion.raw_deliveries(spark, odd))
    for part in (silver.where("event_id % 2 = 0"), silver):
        draft = lake.draft("pair", "silver", part)
        if part is silver:
            break  # the job stops before Gold is written
        lake.publish("pair", draft | lake.draft("pair", "gold", daily_metrics(part)))
    later = Lakehouse(spark, lake.namespace)
    assert later.published("pair", "silver").where("event_id % 2 = 1").isEmpty()
    assert same(later.published("pair", "gold"), daily_metrics(later.published("pair", "silver")))


def test_audits_decide_what_is_published(spark, odd):
    found = {(r["run"], r["check_name"]): r for r in publishing.audited_publish(spark, odd).collect()}
    assert len(found) == 8 and all(found[1, c]["required"] for c in publishing.CHECKS)
    snapshot = read_input(spark, odd, "silver_snapshot")
    silver = medallion.validate(medallion.raw_deliveries(spark, odd))
    lost = snapshot.where("event_id IS NOT NULL").select("event_id").distinct().join(silver, "event_id", "left_anti").count()
    assert found[1, "lost_key"]["violations"] == lost > 0
    assert not found[1, "lost_key"]["published"] and found[1, "lost_key"]["silver_rows"] == snapshot.count()
    assert found[2, "lost_key"]["published"] and found[2, "lost_key"]["silver_rows"] == silver.count()
    assert found[2, "repeated_key"]["violations"] == found[2, "gold_count"]["violations"] == 0


def test_withdrawal_equals_a_rebuild_without_the_files(spark, odd):
    raw = medallion.raw_deliveries(spark, odd)
    files = raw.select(F.col("_file_name").alias("file_name")).distinct().where("crc32(file_name) % 5 = 0")
    lake = Lakehouse.fresh(spark)
    medallion.land(lake, raw)
    medallion.rebuild_silver(lake, raw)
    old = lake.snapshot("silver", medallion.SILVER_TABLE)
    lake.replace(daily_metrics(old), "gold", medallion.GOLD_TABLE, partition_by=["event_date"])
    changes = publishing.withdraw_files(lake, files.union(files))
    left = medallion.validate(raw.join(files, raw["_file_name"] == files["file_name"], "left_anti"))
    assert same(lake.read("silver", medallion.SILVER_TABLE), left)
    assert same(lake.read("gold", medallion.GOLD_TABLE), daily_metrics(left))
    actions = {r["action"]: r["count"] for r in changes.groupBy("action").count().collect()}
    assert actions["restored"] > 0 and old.count() - actions["removed"] == left.count()
    assert lake.read("bronze", medallion.BRONZE_TABLE).count() == raw.count()
    assert publishing.withdraw_files(lake, files).isEmpty()


def test_days_with_equal_metrics_keep_their_files(spark):
    columns = "event_id bigint, event_date date, amount decimal(18,2), region_code string, _ingested_at timestamp, _source string"
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    row = lambda key, day, amount, source="a": (key, dt.date(2024, 4, day), Decimal(amount), "EU", at, source)
    old = spark.createDataFrame([row(1, 1, 5), row(2, 2, 5), row(3, 3, 5)], columns)
    new = spark.createDataFrame([row(1, 1, 5, "b"), row(2, 2, 6), row(3, 4, 5)], columns)
    lake = Lakehouse.fresh(spark)
    lake.replace(daily_metrics(old), "gold", medallion.GOLD_TABLE, partition_by=["event_date"])
    places = lambda: lake.recall(f"gold.{medallion.GOLD_TABLE}")["places"]
    before = places()
    assert [d.day for d in upserts.refresh_gold_days(lake, old, new, new)] == [2, 3, 4]
    after = places()
    assert after["2024-04-01"] == before["2024-04-01"] and after["2024-04-02"] != before["2024-04-02"]
    assert set(after) == {"2024-04-01", "2024-04-02", "2024-04-04"} and same(lake.read("gold", medallion.GOLD_TABLE), daily_metrics(new))


def test_every_delivery_is_held_back_or_available(spark, odd):
    lake = Lakehouse.fresh(spark)
    raw, lines = medallion.raw_deliveries(spark, odd), read_input(spark, odd, "json_landing")
    publishing.refresh_feeds(lake, raw, monitoring.manifest(spark, odd), lines)
    held = lake.read("bronze", "held_files")
    assert same(held, monitoring.manifest_quarantine(spark, odd))
    silver, gold = lake.read("silver", medallion.SILVER_TABLE), lake.read("gold", medallion.GOLD_TABLE)
    assert gold.agg(F.sum("event_count")).first()[0] == silver.count()
    assert silver.where("_source = 'app_events'").count() > 0
    available = raw.exceptAll(held.drop("reason").select(*raw.columns))
    assert available.count() + held.count() == raw.count()


def test_drift_of_hand_worked_cases(spark):
    day = dt.date
    rows = [(day(2024, 5, 1), 0, 0, 1), (day(2024, 5, 2), 0, 1, 2), (day(2024, 5, 3), 1, 2, 3), (day(2024, 5, 4), 1, 3, 4)]
    rows += [(day(2024, 7, d), *r[1:]) for d, r in enumerate(rows[:4], start=1)]
    rows += [(day(2024, 8, 1), 0, 0, 2), (day(2024, 8, 2), 5, 0, 9)]
    features = spark.createDataFrame(rows, "event_date date, region_cat int, dow int, event_count bigint")
    found = {(r["month"].month, r["feature"]): (r["n_rows"], r["drift"]) for r in forecasting.drift(features).collect()}
    assert all(found[7, c] == (4, 0.0) for c in ("region_cat", "dow", "event_count"))
    assert found[8, "region_cat"] == (2, 0.5) and found[8, "dow"] == (2, 0.75) and found[8, "event_count"] == (2, 0.5)
    assert {r["drift"] for r in forecasting.drift(features, "2024-01-01").collect()} == {None}


def test_one_model_is_in_use(spark, odd):
    lake = Lakehouse.fresh(spark)
    models = [{"version": v, "path": v, "test_r2": r} for v, r in (("a", 0.5), ("b", 0.5), ("c", 0.6), ("d", None))]
    current = None
    for model, expected in zip(models, "aacc"):
        current = forecasting.promote(lake, current, model)
        assert current["version"] == lake.recall("model_in_use")["version"] == expected
    found = {r["model"]: r for r in forecasting.model_promotion(spark, odd).collect()}
    assert set(found) == {"current", "challenger"} and sum(r["promoted"] for r in found.values()) == 1
    assert found["challenger"]["promoted"] == (found["challenger"]["test_r2"] > found["current"]["test_r2"])
    assert found["current"]["n_train"] < found["challenger"]["n_train"] and found["current"]["n_test"] == found["challenger"]["n_test"]


def test_all_feeds_judge_rows_by_the_list_of_held_files(spark, odd):
    lake = Lakehouse.fresh(spark)
    publishing.refresh_feeds(lake, medallion.raw_deliveries(spark, odd), monitoring.manifest(spark, odd), read_input(spark, odd, "json_landing"))
    listed = lake.read("bronze", "held_file_names")
    assert same(listed, lake.read("bronze", "held_files").select(*listed.columns).distinct())
