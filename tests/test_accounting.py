"""Accounting between the layers, text repair and feed profiles."""

import os

import pytest
from pyspark.sql import functions as F

from lakeline.operators.metrics import daily_metrics
from lakeline.operators.typing import typed_projection
from lakeline.plans import accounting
from lakeline.plans.medallion import validate
from tests.conftest import data_root
from tests.fixtures import BRONZE_DDL, DIRTY, T1, T2, silver_rows
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (accounting.layer_reconcile, accounting.LAYER_RECONCILE_SQL),
    (accounting.silver_repair, accounting.SILVER_REPAIR_SQL),
])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_deliveries_add_up(spark):
    raw = spark.createDataFrame(DIRTY * 2, BRONZE_DDL)
    silver = validate(raw)
    rows = accounting.account(typed_projection(raw), silver).collect()
    assert all(r.delivered == r.rejected + r.outdated + r.repeated + r.kept for r in rows)
    assert sum(r.delivered for r in rows) == 2 * len(DIRTY)
    gold = daily_metrics(silver).agg(F.sum("event_count"), F.sum("total_amount")).first()
    assert (sum(r.kept for r in rows), sum(r.kept_total or 0 for r in rows)) == tuple(gold)
    assert accounting.account(typed_projection(raw.limit(0)), validate(raw.limit(0))).count() == 0


def test_silver_changes_deal_out_each_value_once(spark):
    same, empty = (1, None, None, None, T1, None), (2, None, None, "NORTH", T1, "feed")
    filled, new = (2, None, None, None, T1, "feed"), (3, None, None, None, T2, None)
    found = accounting.silver_changes(silver_rows(spark, [same, empty, empty]), silver_rows(spark, [same, filled, new]))
    assert sorted((r.event_id, r.action, r.region_code) for r in found.collect()) == [
        (2, "changed", None), (2, "changed", None), (3, "added", None)]
    assert "struct(" not in found._jdf.queryExecution().executedPlan().toString()


DATES = {
    "2024-3-5": "2024-03-05", " 2024-03-05 ": "2024-03-05", "2024-03-05 23:59:59": "2024-03-05",
    "3/5/2024": "2024-03-05", "12/31/2024 00:00:00": "2024-12-31", "2024-03-05T10:00:00": "2024-03-05T10:00:00",
    "2024-03-05  10:00:00": "2024-03-05  10:00:00", "3/5/24": "3/5/24", "": "", None: None,
}
AMOUNTS = {
    "$5": "5", "$-5.20": "-5.20", "1,234,567.89": "1234567.89", " $1,234": "1234", "+1,234": "+1234",
    "12,34": "12,34", "1234,567": "1234,567", "1,234.5,6": "1,234.5,6", "$$5": "$$5", "-$5": "-$5", "$ 5": "$ 5",
    "1,2345": "1,2345", "": "", None: None,
}


@pytest.mark.parametrize("repair, cases", [(accounting.repair_date, DATES), (accounting.repair_amount, AMOUNTS)])
def test_repaired_text(spark, repair, cases):
    frame = spark.createDataFrame([(t,) for t in cases], "t string")
    once = frame.select("t", repair(F.col("t")).alias("once"))
    for r in once.select("*", repair(F.col("once")).alias("twice")).collect():
        assert (r.once, r.twice) == (cases[r.t], cases[r.t])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profile_matches_exact_counts(spark, scale):
    folder = os.path.join(data_root(), scale)
    names, rows = duckdb_rows(folder, accounting.SOURCE_PROFILE_SQL)
    exact = {r[0]: dict(zip(names, r)) for r in rows}
    found = [r.asDict() for r in accounting.source_profile(spark, folder).collect()]
    assert len(found) == len(exact)
    for r in found:
        want = exact[r["column_name"]]
        assert abs(r["distinct_values"] - want["distinct_values"]) <= 0.05 * want["distinct_values"]
        assert all(r[k] == want[k] for k in r if k != "distinct_values"), (r, want)


def test_profile_of_an_empty_feed(spark):
    rows = accounting.profile(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert [(r.column_name, r.n_null, r.suggested_type) for r in rows] == [("a", 0, "string"), ("b", 0, "string")]
