"""Streams restart from their checkpoints without duplicating or losing rows."""

import os

import pytest
from pyspark.sql import functions as F

from lakeline.plans import medallion
from lakeline.sources import Lakehouse
from lakeline.streaming import jobs


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_ingest_restart_adds_nothing(spark):
    lake = Lakehouse.fresh(spark, "test")
    source = os.path.join(_odd(), "json_landing.parquet")
    name = jobs.ingest_stream(lake, source)
    first = spark.table(name).count()
    jobs.ingest_stream(lake, source)
    jobs.ingest_stream(lake, source)
    assert spark.table(name).count() == first == spark.read.parquet(source).count()


def test_streamed_silver_and_gold_equal_rebuild(spark):
    raw = medallion.raw_deliveries(spark, _odd())
    lake = Lakehouse.fresh(spark, "test")
    path = jobs._landed_bronze(lake, raw)
    jobs.silver_stream(lake, path, with_gold=True, files_per_trigger=2, name="g")
    jobs.silver_stream(lake, path, with_gold=True, files_per_trigger=2, name="g")
    silver = medallion.validate(raw)
    gold = medallion.daily_metrics(silver)
    s = lake.read("silver", medallion.SILVER_TABLE)
    g = lake.read("gold", medallion.GOLD_TABLE).select(*gold.columns)
    assert s.exceptAll(silver).count() == 0 and silver.exceptAll(s).count() == 0
    assert g.exceptAll(gold).count() == 0 and gold.exceptAll(g).count() == 0


def _delivery(event, day, amount, instant):
    return (event, day, amount, "R1", instant, "feed", f"file-{instant}")


def _land(spark, lake, *rows):
    columns = "event_id string, event_date string, amount_str string, region_code string, at string, _source string, _file_name string"
    batch = spark.createDataFrame(list(rows), columns).withColumn("_ingested_at", F.col("at").cast("timestamp")).drop("at")
    return jobs._landed_bronze(lake, batch)


def test_stream_continues_in_a_new_session(spark):
    lake = Lakehouse.fresh(spark, "test")
    path = _land(spark, lake, _delivery("1", "2024-01-01", "5.00", "2024-01-02 00:00:00"))
    jobs.silver_stream(lake, path, with_gold=True)
    lake.forget()
    again = Lakehouse(spark, lake.namespace)
    _land(spark, again, _delivery("2", "2024-01-03", "7.00", "2024-01-04 00:00:00"))
    jobs.silver_stream(again, path, with_gold=True)
    assert {r.event_id for r in again.read("silver", medallion.SILVER_TABLE).collect()} == {1, 2}
    assert {(str(r.event_date), r.event_count) for r in again.read("gold", medallion.GOLD_TABLE).collect()} == {
        ("2024-01-01", 1), ("2024-01-03", 1)}
    assert again.read("bronze", medallion.BRONZE_TABLE).count() == 2


def test_stop_between_silver_and_gold_leaves_no_old_day(spark, monkeypatch):
    lake = Lakehouse.fresh(spark, "test")
    path = _land(spark, lake, _delivery("1", "2024-01-01", "5.00", "2024-01-02 00:00:00"))
    jobs.silver_stream(lake, path, with_gold=True)
    _land(spark, lake, _delivery("1", "2024-02-01", "5.00", "2024-02-02 00:00:00"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "refresh_gold_days", stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.silver_stream(lake, path, with_gold=True)
    jobs.silver_stream(lake, path, with_gold=True)
    assert [str(r.event_date) for r in lake.read("gold", medallion.GOLD_TABLE).collect()] == ["2024-02-01"]


def test_gold_days_are_refreshed_once_for_many_batches(spark, monkeypatch):
    lake = Lakehouse.fresh(spark, "test")
    for day in (1, 2, 3):
        path = _land(spark, lake, _delivery("1", f"2024-01-0{day}", "5.00", f"2024-02-0{day} 00:00:00"))
    refreshed = []
    refresh = jobs.refresh_gold_days
    monkeypatch.setattr(jobs, "refresh_gold_days", lambda *given: refreshed.append(refresh(*given)))
    for _ in range(2):
        jobs.silver_stream(lake, path, with_gold=True, files_per_trigger=1)
    assert [[str(day) for day in days] for days in refreshed] == [["2024-01-03"]]
    assert [str(r.event_date) for r in lake.read("gold", medallion.GOLD_TABLE).collect()] == ["2024-01-03"]
