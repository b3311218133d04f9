"""Upsert semantics case by case, and the merge that ends equal to a rebuild."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeline.operators.upsert import merge_latest, update_conflicts, upsert_newer
from lakeline.plans.upserts import maintain_silver
from lakeline.sources import Lakehouse
from tests.fixtures import BRONZE_DDL, T1, silver_rows

D = dt.date(2024, 1, 1)
t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))


def row(key, amount, version):
    return (key, D, None if amount is None else Decimal(amount), "R", version, "s")


TARGET = [row(1, "10", t1), row(2, "20", t2), row(3, "30", t2), row(4, "40", t1), row(6, "60", t1),
          row(7, "70", None), row(8, "80", t2), row(None, "1", t1)]
SOURCE = [row(1, "11", t2), row(2, "21", t2), row(3, "31", t1), row(5, "50", t1), row(6, None, t2),
          row(7, "71", t2), row(8, "81", t1), row(8, "82", t1), row(9, "90", t1), row(9, "91", t2),
          row(None, "2", t2)]


def _result(df):
    return sorted(((r["event_id"], str(r["amount"]), r["_ingested_at"]) for r in df.collect()), key=str)


def test_upsert_cases(spark):
    merged = upsert_newer(silver_rows(spark, TARGET), silver_rows(spark, SOURCE))
    want = sorted([
        (1, "11.00", t2), (2, "20.00", t2), (3, "30.00", t2), (4, "40.00", t1), (5, "50.00", t1),
        (6, "None", t2), (7, "70.00", None), (8, "80.00", t2), (9, "90.00", t1), (9, "91.00", t2),
        (None, "1.00", t1), (None, "2.00", t2),
    ], key=str)
    assert _result(merged) == want


def test_upsert_is_idempotent(spark):
    target, source = silver_rows(spark, TARGET), silver_rows(spark, SOURCE[:8])
    once = upsert_newer(target, source)
    twice = upsert_newer(once, source)
    assert _result(once) == _result(twice)


def test_two_updates_for_one_row_fail(spark):
    target = silver_rows(spark, [row(10, "100", t1)])
    source = silver_rows(spark, [row(10, "101", t2), row(10, "102", t3)])
    with pytest.raises(Exception, match="merge conflict"):
        upsert_newer(target, source).collect()
    conflicts = update_conflicts(target, source).collect()
    assert [(r["event_id"], r["newer_rows"]) for r in conflicts] == [(10, 2)]


def test_merge_latest_equals_rebuild_in_any_grouping(spark):
    rows = [row(k % 5, str(k), dt.datetime(2024, 1, 1 + k % 3)) for k in range(30)]
    all_rows = silver_rows(spark, rows)
    from lakeline.operators.dedup import keep_latest

    rebuilt = _result(keep_latest(all_rows))
    current = silver_rows(spark, [])
    for part in (rows[:7], rows[7:20], rows[20:]):
        current = merge_latest(current, silver_rows(spark, part))
    assert _result(current) == rebuilt
    again = merge_latest(current, all_rows.where(F.col("event_id") < 3))
    assert _result(again) == rebuilt


def test_repeated_target_keys_are_judged_row_by_row(spark):
    target = silver_rows(spark, [row(1, "10", t1), row(1, "30", t3), row(2, "20", None), row(2, "21", t1)])
    source = silver_rows(spark, [row(1, "20", t2), row(2, "22", t2)])
    assert _result(upsert_newer(target, source)) == sorted(
        [(1, "20.00", t2), (1, "30.00", t3), (2, "20.00", None), (2, "22.00", t2)], key=str)


def _merge_by_hand(target, source):
    """MERGE semantics spelled out row by row, for comparison."""
    out = []
    for t in target:
        if t[0] is None:
            out.append(t)
            continue
        newer = [s for s in source
                 if s[0] == t[0] and t[4] is not None and s[4] is not None and s[4] > t[4]]
        if len(newer) > 1:
            return None
        out.append(newer[0] if newer else t)
    target_keys = {t[0] for t in target if t[0] is not None}
    out += [s for s in source if s[0] is None or s[0] not in target_keys]
    return out


def test_upsert_matches_row_by_row_merge_with_a_hot_key(spark):
    import random

    rng = random.Random(7)
    times = [None, t1, t2, t3]
    checked = 0
    for _ in range(6):
        target = [row(rng.choice([None, 1, 2, 3, 4]), str(rng.randint(0, 9)), rng.choice(times))
                  for _ in range(6)]
        source = [row(rng.choice([None, 2, 3, 5, 6]), str(rng.randint(0, 9)), rng.choice(times))
                  for _ in range(8)]
        # Key 7 is new and arrives as a large group of copies plus distinct rows.
        source += [row(7, "5", t2)] * 40 + [row(7, str(k), t3) for k in range(10)]
        want = _merge_by_hand(target, source)
        merged = upsert_newer(silver_rows(spark, target), silver_rows(spark, source))
        if want is None:
            with pytest.raises(Exception, match="merge conflict"):
                merged.collect()
            continue
        expected = sorted(((r[0], str(Decimal(r[2]).quantize(Decimal("0.01"))), r[4]) for r in want),
                          key=str)
        assert _result(merged) == expected
        checked += 1
    assert checked > 0


def test_upsert_of_repeated_keys_matches_row_by_row_merge(spark):
    import random

    rng = random.Random(3)
    times = [None, t1, t2, t3]
    target, source, want = [], [], []
    for key in range(400):
        old, new = ([row(key, rng.choice([None, "1", "2"]), rng.choice(times)) for _ in range(rng.randint(0, 3))] for _ in "ab")
        merged = _merge_by_hand(old, new)
        if merged is not None:  # conflicting keys would fail the job
            target, source, want = target + old, source + new, want + merged
    # One key repeated on both sides, of which a single source row is newer.
    target += [row(900, "1", t2)] * 500
    source += [row(900, "2", t1)] * 500 + [row(900, "3", t3)]
    want += [row(900, "3", t3)] * 500
    assert _result(upsert_newer(silver_rows(spark, target), silver_rows(spark, source))) == _result(silver_rows(spark, want))


def test_upsert_counts_source_versions_without_their_rows(spark):
    merged = upsert_newer(silver_rows(spark, TARGET), silver_rows(spark, SOURCE))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # Whole rows in a grouping would be sorted first and dealt out twice more.
    assert "any_value" not in plan and "SortAggregate" not in plan


def test_upsert_plan_pre_aggregates_the_source(spark):
    merged = upsert_newer(silver_rows(spark, TARGET), silver_rows(spark, SOURCE))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # The source reaches the per-key window as partial counts per (key, version),
    # and new keys are found by an anti join rather than inside the window.
    assert "partial_count" in plan
    assert "LeftAnti" in plan


def test_rows_landed_later_on_a_merged_day_are_merged(spark):
    lake = Lakehouse.fresh(spark, "test")
    first = spark.createDataFrame([("1", "2023-05-02", "1.00", "north", T1, "b1")], BRONZE_DDL)
    # Event 1 comes again at the same instant; the greater amount wins as in a rebuild.
    more = [("1", "2023-05-02", "4.00", "north", T1, "b1"), ("2", "2023-05-02", "2.00", "north", T1, "b1")]
    both = first.unionAll(spark.createDataFrame(more, BRONZE_DDL))
    assert maintain_silver(lake, first) == 1
    assert maintain_silver(lake, both) == 1
    assert maintain_silver(lake, both) == 0
    assert {(r.event_id, str(r.amount)) for r in lake.read("silver", "events_validated").collect()} == {(1, "4.00"), (2, "2.00")}


def test_repeated_target_keys_count_each_newer_row_once(spark):
    target = silver_rows(spark, [row(5, "1", t1), row(5, "1", t1)])
    source = silver_rows(spark, [row(5, "2", t2), row(5, "3", t3)])
    assert [tuple(r) for r in update_conflicts(target, source).collect()] == [(5, 2)]
