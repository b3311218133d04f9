"""Backtests that know only the past, and tuning that never sees the test rows."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakeline.models.features import KEYS, complete_rows
from lakeline.models.training import score
from lakeline.operators.metrics import daily_metrics
from lakeline.operators.typing import require, typed_projection
from lakeline.plans import forecasting
from lakeline.plans.medallion import raw_deliveries, silver_gold, validate
from lakeline.plans.training import Training
from lakeline.plans.upserts import history
from lakeline.sources import Lakehouse
from tests.conftest import data_root


@pytest.mark.parametrize("month", [dt.date(2024, 3, 1), dt.date(2024, 9, 1), None])
def test_known_gold_equals_a_rebuild_from_what_had_landed(spark, month):
    raw = raw_deliveries(spark, os.path.join(data_root(), "odd"))
    changes = forecasting.known_changes(history(require(typed_projection(raw))))
    landed = raw if month is None else raw.where(F.col("_ingested_at") < F.lit(f"{month} 00:00:00+00:00").cast("timestamp"))
    rebuilt = complete_rows(daily_metrics(validate(landed))).select(*KEYS, "total_amount")
    rows = lambda df: sorted((r.event_date, r.region_code, r.total_amount) for r in df.collect())
    found = rows(forecasting.gold_known(changes, month))
    assert found and found == rows(rebuilt)


def silver_history(spark, totals):
    """One event a day for one region, each landed on the day after it."""
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    at = lambda i: dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc) + dt.timedelta(i)
    rows = [(i, at(i), None, day(i), "N", total) for i, total in enumerate(totals)]
    return spark.createDataFrame(rows, "event_id bigint, valid_from timestamp, valid_to timestamp, event_date date, region_code string, a double").withColumn(
        "amount", F.col("a").cast("decimal(18,2)"))


def test_months_are_forecast_from_earlier_ones(spark):
    rows = forecasting.backtest(Lakehouse.fresh(spark), silver_history(spark, [10.0 + i % 7 for i in range(75)]))
    assert [r[:3] for r in rows] == [(dt.date(2024, 1, 1), 0, 31), (dt.date(2024, 2, 1), 30, 29), (dt.date(2024, 3, 1), 59, 15)]
    assert rows[0][3] is None  # nothing had landed before the first month
    # Totals depend on the weekday alone, which the forest learns and a plain average cannot.
    assert rows[2][3] > 0.8 > rows[2][4]


def test_tuning_chooses_one_candidate_without_the_test_rows(spark, small):
    lake = Lakehouse.fresh(spark)
    run = Training(lake, silver_gold(lake, raw_deliveries(spark, small)))
    few = dict(trees=(3, 5), depths=(1, 2), folds=2)
    rows = forecasting.tune(run, **few)
    assert [r[:2] for r in rows] == [(3, 1), (5, 1), (3, 2), (5, 2)]
    chosen = [r for r in rows if r[4]]
    assert len(chosen) == 1 and chosen[0][3] == max(r[3] for r in rows) and chosen[0][5] is not None
    assert all(r[5] is None for r in rows if not r[4])
    runs = lake.read("gold", "training_runs").collect()
    assert len(runs) == 4
    path, = [r.model_path for r in runs if r.model_path]
    assert score(PipelineModel.load(path), run.complete).count() == run.complete.count()
    run.split = run.split.withColumn("label", F.when(F.col("split") == "test", -1e9).otherwise(F.col("label")))
    assert [r[3:5] for r in forecasting.tune(run, **few)] == [r[3:5] for r in rows]
