"""Features, split, scores, forest and the saved model."""

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from lakeline.models.features import category_coder, complete_rows, feature_rows, split
from lakeline.models.training import fit_forest, predict_features, r2, score
from lakeline.plans import medallion, training


@pytest.fixture(scope="module")
def gold(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return medallion.gold_daily_metrics(spark, folder).cache()


@pytest.fixture(scope="module")
def features(gold):
    complete = complete_rows(gold)
    return feature_rows(complete, category_coder(complete)).cache()


def test_empty_gold_fails(spark):
    empty = spark.createDataFrame([], "event_date date, region_code string, event_count bigint, "
                                      "total_amount decimal(28,2), avg_amount decimal(22,6)")
    with pytest.raises(ValueError, match="Gold table is empty"):
        complete_rows(empty)


def test_category_codes_sorted_by_code_point(spark, gold):
    complete = complete_rows(gold)
    labels = list(category_coder(complete).labels)
    assert labels == sorted(labels)
    assert labels == sorted({r[0] for r in complete.select("region_code").collect()})


def test_split_exact_disjoint_and_stable(spark, features):
    n = features.count()
    a = split(features)
    b = split(features.repartition(5).orderBy(F.rand(1)))
    assert a.where("split = 'test'").count() == math.ceil(0.25 * n)
    keyed = lambda df: {(r[0], r[1], r[2]) for r in df.select("event_date", "region_code", "split").collect()}
    assert keyed(a) == keyed(b)
    other = keyed(split(features, seed=7))
    assert other != keyed(a)


def test_r2_matches_evaluator_and_edge_cases(spark):
    rows = [("a", 1.0, 1.5), ("a", 2.0, 1.5), ("a", 4.0, 3.0), ("b", 3.0, 3.0), ("c", 2.0, 2.0), ("c", 2.0, 1.0)]
    df = spark.createDataFrame(rows, "split string, label double, prediction double")
    got = {r["split"]: r["r2"] for r in r2(df).collect()}
    want = RegressionEvaluator(metricName="r2").evaluate(df.where("split = 'a'"))
    assert abs(got["a"] - want) < 1e-12
    assert got["b"] is None
    assert got["c"] == 0.0


def test_forest_fit_and_roundtrip(spark, tmp_path, gold, features):
    complete = complete_rows(gold)
    coder = category_coder(complete)
    parts = split(features)
    train = parts.where("split = 'train'")
    model = fit_forest(train, coder)
    scored = predict_features(model, parts)
    scores = {r["split"]: r for r in r2(scored).collect()}
    assert 0 < scores["train"]["r2"] <= 1
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    path = str(tmp_path / "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    a = score(model, complete).select("event_date", "region_code", F.col("prediction").alias("a"))
    b = score(loaded, complete).select("event_date", "region_code", F.col("prediction").alias("b"))
    assert a.join(b, ["event_date", "region_code"]).where("a <> b").count() == 0
    unseen = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "NEW-REGION", 3), (dt.date(2024, 1, 1), None, 3)],
        "event_date date, region_code string, event_count bigint")
    cats = [r["region_cat"] for r in score(loaded, unseen).collect()]
    assert cats == [len(coder.labels)] * 2


def test_second_run_continues_from_the_first(spark, small):
    rows = {(r.run, r.table_name): r.row_count for r in training.namespace_refresh(spark, small).collect()}
    raw = medallion.raw_deliveries(spark, small)
    assert (rows[1, "runs"], rows[2, "runs"]) == (1, 2)
    assert rows[1, "bronze"] < rows[2, "bronze"] == raw.count()
    silver = medallion.validate(raw)
    assert rows[2, "silver"] == silver.count()
    assert rows[2, "gold"] == medallion.daily_metrics(silver).count()
