"""The batch chain on hand-made inputs: the sample batch and dirty deliveries."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeline.operators.metrics import daily_metrics, sorted_report
from lakeline.plans import medallion
from lakeline.plans.medallion import (
    BRONZE_TABLE,
    GOLD_TABLE,
    SILVER_TABLE,
    as_raw,
    land,
    rebuild_gold,
    rebuild_silver,
    stamp,
    validate,
)
from lakeline.plans.sql_route import latest_raw, merge_built_silver
from lakeline.sources import Lakehouse
from tests.fixtures import BRONZE_DDL, DIRTY, RAW_DDL, SAMPLE, T1

SAMPLE_GOLD = {
    (dt.date(2023, 5, 2), "NORTH", 2, Decimal("20.00"), Decimal("10.000000")),
    (dt.date(2023, 5, 9), "SOUTH", 1, None, None),
}


def test_sample_batch_twice(spark):
    lake = Lakehouse.fresh(spark, "test")
    batch = spark.createDataFrame(SAMPLE, RAW_DDL)
    for run in (1, 2):
        land(lake, stamp(batch, "inline_sample"))
        bronze = lake.read("bronze", BRONZE_TABLE)
        assert bronze.count() == len(SAMPLE) * run
        rebuild_silver(lake, bronze)
        assert lake.read("silver", SILVER_TABLE).count() == 3
        rebuild_gold(lake, lake.read("silver", SILVER_TABLE))
        assert {tuple(r) for r in lake.read("gold", GOLD_TABLE).collect()} == SAMPLE_GOLD


@pytest.mark.parametrize("rows, same", [(DIRTY + DIRTY[:3] + [(None,) * 4 + (T1, "b1")], False), ([], True)])
def test_replay_lands_the_batch_once_per_run(spark, tmp_path, monkeypatch, rows, same):
    spark.createDataFrame(rows, BRONZE_DDL).write.parquet(f"{tmp_path}/raw_deliveries.parquet")
    landings = []
    monkeypatch.setattr(medallion, "land", lambda *a: landings.append(a) or land(*a))
    silver = validate(spark.createDataFrame(rows, BRONZE_DDL))
    assert {tuple(r) for r in medallion.bronze_replay(spark, str(tmp_path)).collect()} == {
        ("bronze", 2 * len(rows), same), ("silver", silver.count(), True), ("gold", daily_metrics(silver).count(), True)}
    assert len(landings) == 2


def test_stamp_shares_one_instant(spark):
    batch = spark.createDataFrame(SAMPLE, RAW_DDL)
    stamped = stamp(batch, "src")
    assert stamped.select("_ingested_at").distinct().count() == 1
    fixed = stamp(batch, "src", T1)
    assert {r[0] for r in fixed.select("_ingested_at").collect()} == {T1.replace(tzinfo=None)}


def test_schema_evolution_adds_column_last(spark):
    lake = Lakehouse.fresh(spark, "test")
    land(lake, stamp(spark.createDataFrame(SAMPLE, RAW_DDL), "a", T1))
    extra = spark.createDataFrame([("4", "2024-01-17", "1.00", "web")],
                                  "event_id string, event_date string, amount_str string, channel string")
    land(lake, stamp(extra, "b", T1), evolve=True)
    bronze = lake.read("bronze", BRONZE_TABLE)
    assert bronze.columns[-1] == "channel"
    assert bronze.where("channel IS NULL").count() == len(SAMPLE)
    assert bronze.where("event_id = '4'").first()["region_code"] is None
    rebuild_silver(lake, bronze)
    assert lake.read("silver", SILVER_TABLE).columns == [
        "event_id", "event_date", "amount", "region_code", "_ingested_at", "_source"]


def test_schema_evolution_rejects_type_conflict(spark):
    lake = Lakehouse.fresh(spark, "test")
    land(lake, spark.createDataFrame([("1", 1)], "event_id string, n int"))
    with pytest.raises(TypeError):
        land(lake, spark.createDataFrame([("1", "x")], "event_id string, n string"), evolve=True)
    with pytest.raises(ValueError):
        land(lake, spark.createDataFrame([("1", 1, 2)], "event_id string, n int, m int"))


def test_dirty_deliveries_notebook_route(spark):
    bronze = spark.createDataFrame(DIRTY, BRONZE_DDL)
    silver = validate(bronze)
    assert sorted(r[0] for r in silver.select("event_id").collect()) == [10, 11, 12, 13, 14, 15, 16]
    by_id = {r["event_id"]: r for r in silver.collect()}
    assert by_id[10]["amount"] == Decimal("2.00") and by_id[10]["region_code"] == "NORTH"
    assert by_id[11]["amount"] == Decimal("1.01")
    assert by_id[15]["amount"] == Decimal("4.00")
    gold = {(r[0], r[1]): tuple(r[2:]) for r in daily_metrics(silver).collect()}
    assert gold == {
        (dt.date(2023, 3, 6), "NORTH"): (3, Decimal("3.01"), Decimal("1.505000")),
        (dt.date(2023, 3, 7), None): (1, Decimal("5.00"), Decimal("5.000000")),
        (dt.date(2023, 3, 7), "EAST"): (2, Decimal("3.00"), Decimal("1.500000")),
        (dt.date(2023, 3, 12), "SOUTH"): (1, None, None),
    }


def test_dirty_deliveries_sql_route(spark):
    bronze = spark.createDataFrame(DIRTY, BRONZE_DDL)
    ranked = latest_raw(bronze)
    assert sorted(r[0] for r in ranked.select("event_id_raw").collect()) == [
        "015", "10", "11", "12", "13", "14", "15", "16.9", "x"]
    row11 = ranked.where("event_id_raw = '11'").first()
    assert row11["event_date"] is None and row11["amount"] == Decimal("9.00")
    lake = Lakehouse.fresh(spark, "test")
    merge_built_silver(lake, bronze)
    silver = lake.read("silver", SILVER_TABLE)
    assert silver.count() == 9
    assert silver.where("event_id IS NULL").count() == 1
    assert silver.where("event_id = 15").count() == 2


def test_ties_break_on_remaining_columns(spark):
    rows = [("7", "2024-01-01", "1.00", "A", T1, "s"), ("7", "2024-01-02", "1.00", "A", T1, "s"),
            ("7", "2024-01-02", "2.00", None, T1, "s"), ("7", "2024-01-02", "2.00", "B", T1, "s")]
    for order in (rows, list(reversed(rows))):
        got = validate(spark.createDataFrame(order, BRONZE_DDL).repartition(3)).first()
        assert (str(got["event_date"]), got["amount"], got["region_code"]) == ("2024-01-02", Decimal("2.00"), "B")


def test_raw_source_round_trip(spark):
    rows = [(5, dt.date(2024, 1, 2), Decimal("-0.05"), "X", T1, "s"), (None, dt.date(2024, 1, 3), None, None, None, "s")]
    from tests.fixtures import silver_rows

    typed = silver_rows(spark, rows)
    text = as_raw(typed)
    assert [r[0] for r in text.orderBy("event_date").select("amount").collect()] == ["-0.05", None]
    assert text.where("event_id = '5'").first()["_ingested_at"] == "2024-02-01 00:00:00"
    back = text.select(
        F.col("event_id").cast("bigint"), F.col("event_date").cast("date"),
        F.col("amount").cast("decimal(18,2)"), "region_code",
        F.to_timestamp("_ingested_at"), "_source")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, typed.collect()), key=str)


def test_sorted_report_positions(spark):
    gold = daily_metrics(validate(spark.createDataFrame(DIRTY, BRONZE_DDL))).repartition(3)
    rows = sorted_report(gold).collect()
    assert [r["position"] for r in rows] == [1, 2, 3, 4]
    assert [(str(r["event_date"]), r["region_code"]) for r in rows] == [
        ("2023-03-06", "NORTH"), ("2023-03-07", None), ("2023-03-07", "EAST"), ("2023-03-12", "SOUTH")]
