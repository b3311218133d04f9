"""Laws of the jobs on the small tables with nulls, repeats and repeated keys."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lakeline.plans import audits, business, fields, medallion, monitoring, sql_route, upserts
from lakeline.operators.typing import SILVER_COLUMNS


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def silver(spark, odd):
    return medallion.silver_rebuild(spark, odd).cache()


def test_silver_keys_unique_and_gold_sums(spark, odd, silver):
    assert silver.where("event_id IS NULL OR event_date IS NULL").count() == 0
    assert silver.count() == silver.select("event_id").distinct().count()
    gold = medallion.gold_daily_metrics(spark, odd)
    g = gold.agg(F.sum("event_count"), F.sum("total_amount")).first()
    s = silver.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert tuple(g) == tuple(s)


def test_rejected_plus_kept_is_everything(spark, odd):
    raw = medallion.raw_deliveries(spark, odd).count()
    assert fields.require_typed(spark, odd).count() + fields.silver_rejected_rows(spark, odd).count() == raw


def test_silver_independent_of_layout(spark, odd, silver):
    raw = medallion.raw_deliveries(spark, odd)
    shuffled = medallion.validate(raw.repartition(7, "_source").sortWithinPartitions(F.rand(3)))
    assert shuffled.exceptAll(silver).count() == 0 and silver.exceptAll(shuffled).count() == 0


def test_route_diff_explains_the_routes(spark, odd, silver):
    sql = sql_route.silver_merge_sql(spark, odd)
    diff = sql_route.silver_route_diff(spark, odd)
    notebook_only = diff.where("side = 'notebook'").drop("side")
    sql_only = diff.where("side = 'sql'").drop("side")
    assert silver.exceptAll(sql).exceptAll(notebook_only).count() == 0
    assert sql.exceptAll(silver).exceptAll(sql_only).count() == 0


def test_upsert_again_changes_nothing(spark, odd):
    from lakeline.plans.upserts import publish_snapshot, snapshot, upsert_silver
    from lakeline.sources import Lakehouse

    lake = Lakehouse.fresh(spark, "test")
    publish_snapshot(lake, snapshot(spark, odd))
    raw = medallion.raw_deliveries(spark, odd)
    upsert_silver(lake, raw)
    once = lake.snapshot("silver", medallion.SILVER_TABLE)
    upsert_silver(lake, raw)
    twice = lake.read("silver", medallion.SILVER_TABLE)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_incremental_resumes_and_equals_rebuild(spark, odd, silver):
    from lakeline.sources import Lakehouse

    lake = Lakehouse.fresh(spark, "test")
    raw = medallion.raw_deliveries(spark, odd)
    assert upserts.maintain_silver(lake, raw, batches_per_commit=40, max_commits=2) == 2
    upserts.maintain_silver(lake, raw, batches_per_commit=97)
    final = lake.read("silver", medallion.SILVER_TABLE).select(*SILVER_COLUMNS)
    assert final.exceptAll(silver).count() == 0 and silver.exceptAll(final).count() == 0
    assert upserts.maintain_silver(lake, raw) == 0


def test_history_current_rows_are_silver(spark, odd, silver):
    hist = upserts.silver_history(spark, odd)
    current = hist.where("is_current").select(
        "event_id", "event_date", "amount", "region_code", F.col("valid_from").alias("_ingested_at"), "_source")
    assert current.exceptAll(silver).count() == 0 and silver.exceptAll(current).count() == 0
    assert hist.where("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0


def _exact_rank_ok(values, reported, q, tolerance):
    values = sorted(values)
    n = len(values)
    lo = next(i for i, v in enumerate(values) if v >= reported)
    hi = max(i for i, v in enumerate(values) if v <= reported) + 1
    target = q * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_lag_quantiles_within_rank_bound(spark, odd):
    result = {r["_source"]: r for r in monitoring.delivery_lag_quantiles(spark, odd).collect()}
    typed = fields.require_typed(spark, odd).select(
        "_source", F.datediff(F.to_date(F.col("_ingested_at")), "event_date").alias("lag"))
    for source, r in result.items():
        lags = [x["lag"] for x in typed.where(F.col("_source") == source).collect()]
        assert r["rows"] == len(lags)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _exact_rank_ok(lags, r[name], q, 0.01), (source, name)


def test_distinct_events_within_five_percent(spark, odd):
    from lakeline.functions import parse_long, utc_date

    approx = {r["landing_date"]: r for r in monitoring.distinct_events_approx(spark, odd).collect()}
    raw = medallion.raw_deliveries(spark, odd)
    exact = raw.groupBy(utc_date("_ingested_at").alias("d")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(parse_long("event_id")).alias("ids"))
    for r in exact.collect():
        a = approx[r["d"]]
        assert a["rows"] == r["rows"]
        assert abs(a["approx_ids"] - r["ids"]) <= math.ceil(0.05 * r["ids"])


def test_amount_p99_within_rank_bound(spark, odd, silver):
    result = business.amount_outliers_approx(spark, odd).collect()
    rows = silver.where("region_code IS NOT NULL AND amount IS NOT NULL")
    for r in result:
        amounts = [x[0] for x in rows.where(F.col("region_code") == r["region_code"]).select("amount").collect()]
        assert r["events"] == len(amounts)
        assert r["over_p99"] == sum(1 for a in amounts if a > r["p99_amount"])
        assert _exact_rank_ok(amounts, r["p99_amount"], 0.99, 0.01)


def test_feed_freshness_by_hand(spark, odd):
    raw = medallion.raw_deliveries(spark, odd).select("_source", "_ingested_at").collect()
    last, rows = {}, {}
    for r in raw:
        rows[r["_source"]] = rows.get(r["_source"], 0) + 1
        if r["_ingested_at"] is not None:
            last[r["_source"]] = max(last.get(r["_source"], r["_ingested_at"]), r["_ingested_at"])
    newest = max(last.values())
    got = {r["_source"]: r for r in audits.feed_freshness(spark, odd).collect()}
    assert set(got) == set(rows)
    for source, r in got.items():
        assert r["rows"] == rows[source]
        assert r["last_landed_at"] == last.get(source)
        if source in last:
            hours = (newest - last[source]).total_seconds() / 3600
            assert math.isclose(r["hours_behind"], hours, abs_tol=1e-9)
            assert r["stale"] == (hours > 24)
    assert min(r["hours_behind"] for r in got.values() if r["hours_behind"] is not None) == 0
