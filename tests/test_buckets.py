"""Merging into a table stored by key."""

import datetime as dt

import pytest

from lakeline.operators.upsert import merge_latest, upsert_newer
from lakeline.sources import Lakehouse
from lakeline.sources.buckets import BUCKET, add_by_key, fold_by_key, merge_by_key, store_by_key, with_bucket
from tests.fixtures import T1, T2, T3, silver_rows

DAY = dt.date(2024, 1, 5)


def row(key, at, region="NORTH"):
    return (key, DAY, None, region, at, "feed")


def stored(spark, rows, buckets=8):
    lake = Lakehouse.fresh(spark)
    lake.ensure_layer("silver")
    store_by_key(lake, silver_rows(spark, rows), "silver", "events", buckets=buckets)
    return lake


def test_only_touched_buckets_get_new_files(spark):
    lake = stored(spark, [row(k, T1) for k in range(200)])
    before = lake.recall("silver.events")["places"]
    batch = silver_rows(spark, [row(7, T2, "SOUTH"), row(1000, T2)])
    touched = {str(r[0]) for r in with_bucket(batch, ["event_id"], 8).select(BUCKET).collect()}
    merge_by_key(lake, batch, "silver", "events", upsert_newer)
    after = lake.recall("silver.events")["places"]
    assert {b for b in after if after[b] != before.get(b)} == touched
    rows = {r.event_id: r.region_code for r in lake.read("silver", "events").collect()}
    assert len(rows) == 201 and rows[7] == "SOUTH" and rows[8] == "NORTH"
    # The catalog's table, which SQL users read, follows.
    assert spark.table(lake.name("silver", "events")).drop(BUCKET).exceptAll(lake.read("silver", "events")).isEmpty()


def test_batch_is_computed_once(spark):
    runs = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            runs.add(len(frame))
            yield frame

    lake = stored(spark, [row(1, T1)])
    batch = silver_rows(spark, [row(1, T2), row(2, T2), row(3, T2)])
    merge_by_key(lake, batch.mapInPandas(count, batch.schema), "silver", "events", upsert_newer)
    assert runs.value == 3
    assert lake.read("silver", "events").count() == 3


def test_failed_merge_changes_nothing(spark):
    lake = stored(spark, [row(1, T1), row(2, T1)])
    old = lake.recall("silver.events")
    with pytest.raises(Exception, match="merge conflict"):
        merge_by_key(lake, silver_rows(spark, [row(1, T2), row(1, T3)]), "silver", "events", upsert_newer)
    assert lake.recall("silver.events") == old


def test_null_keys_empty_batches_and_empty_tables(spark):
    lake = stored(spark, [])
    assert lake.read("silver", "events").count() == 0
    merge_by_key(lake, silver_rows(spark, []), "silver", "events", upsert_newer)
    merge_by_key(lake, silver_rows(spark, [row(None, T1), row(None, T1), row(4, None)]), "silver", "events", upsert_newer)
    merge_by_key(lake, silver_rows(spark, [row(None, T2)]), "silver", "events", upsert_newer)
    assert sorted(str(r.event_id) for r in lake.read("silver", "events").collect()) == ["4", "None", "None", "None"]


def test_earlier_version_stays_readable_and_sessions_find_the_table(spark):
    lake = stored(spark, [row(1, T1)])
    old = lake.snapshot("silver", "events")
    merge_by_key(lake, silver_rows(spark, [row(1, T2, "SOUTH")]), "silver", "events", merge_latest)
    lake.forget()
    again = Lakehouse(spark, lake.namespace)
    merge_by_key(again, silver_rows(spark, [row(2, T2)]), "silver", "events", merge_latest)
    assert {(r.event_id, r.region_code) for r in again.read("silver", "events").collect()} == {(1, "SOUTH"), (2, "NORTH")}
    assert [r.region_code for r in old.collect()] == ["NORTH"]


def test_added_rows_count_at_once_and_are_folded_in_together(spark):
    lake = stored(spark, [row(1, T1), row(2, T3)])
    places = lake.recall("silver.events")["places"]
    add_by_key(lake, silver_rows(spark, [row(1, T2, "SOUTH"), row(3, T1)]), "silver", "events")
    add_by_key(lake, silver_rows(spark, [row(2, T2, "SOUTH")]), "silver", "events")
    assert lake.recall("silver.events")["places"] == places
    expected = {(1, "SOUTH"), (2, "NORTH"), (3, "NORTH")}
    assert {(r.event_id, r.region_code) for r in lake.read("silver", "events").collect()} == expected
    fold_by_key(lake, "silver", "events")
    assert not lake.recall("silver.events")["added"]
    assert {(r.event_id, r.region_code) for r in spark.table(lake.name("silver", "events")).collect()} == expected
