"""Plans that keep memory and shuffled data in proportion to the input."""

from pyspark.sql import functions as F

from lakeline.operators.dedup import keep_latest
from lakeline.plans.medallion import raw_deliveries, same_rows
from lakeline.plans.monitoring import bronze_duplicate_profile, judged_rows, manifest
from lakeline.plans.upserts import redelivery_changes
from lakeline.sources import Lakehouse
from tests.fixtures import T1, T2, silver_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_are_ranked_only_after_they_are_dealt_out_by_key(spark):
    rows = silver_rows(spark, [(1, None, None, "NORTH", T1, "feed"), (1, None, None, "SOUTH", T2, "feed")])
    latest = keep_latest(rows)
    reading = plan(latest).rsplit("Exchange", 1)[1]
    assert "Sort" not in reading and "Window" not in reading
    assert [r.region_code for r in latest.collect()] == ["SOUTH"]


def test_same_rows_counts_repeats_and_nulls(spark):
    a, b = (1, None, None, None, T1, "feed"), (2, None, None, "NORTH", T1, None)
    table = silver_rows(spark, [a, a, b])
    assert same_rows(table, silver_rows(spark, [b, a, a]))
    assert not same_rows(table, silver_rows(spark, [a, b, b]))
    assert not same_rows(table, table.where(F.lit(False)))


def test_duplicate_profile_reads_and_deals_out_the_rows_once(spark, small):
    found = plan(bronze_duplicate_profile(spark, small))
    assert found.count("FileScan") == 1
    assert "Aggregate" not in found.rsplit("Exchange", 1)[1]


def test_only_redelivered_events_are_copied_to_count_distinct_values(spark, small):
    found = plan(redelivery_changes(spark, small))
    assert 0 < found.index("Expand") < found.index("Window")


def test_rows_of_held_files_are_found_without_sorting_all_rows(spark, small):
    raw = raw_deliveries(spark, small)
    judged = judged_rows(Lakehouse.fresh(spark, "test"), manifest(spark, small), raw)
    found = plan(judged)
    assert "BroadcastHashJoin" in found and "Sort" not in found and "hashpartitioning" not in found
    assert judged.count() == raw.count()
