"""Fit, score, save and record the Gold regression forest.

The forest is Spark ML's ``RandomForestRegressor``: 50 trees of depth at most
4, seed 42, every feature considered at each split.  The saved artifact is a
``PipelineModel`` holding the category coding together with the forest, so
scoring later codes regions exactly as training did and maps unseen regions
(and a null region) to ``k``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.models.features import FEATURES, LABEL, code_cast

FOREST_PARAMS = {"n_estimators": 50, "max_depth": 4, "random_state": 42}
RUN_NAME = "medallion-gold-baseline"
RUNS_SCHEMA = (
    "experiment string, run_name string, run_id string, params map<string,string>, "
    "n_train bigint, n_test bigint, train_r2 double, test_r2 double, model_path string, "
    "started_at timestamp"
)


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def forest(trees: int = 50, depth: int = 4, seed: int = 42) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol="prediction",
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy="all",
    )


def fit_forest(train: DataFrame, coder, trees: int = 50, depth: int = 4, seed: int = 42,
               features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit the forest on coded feature rows; return coding + assembler + forest as one model."""
    vec = assembler(features)
    fitted = forest(trees, depth, seed).fit(vec.transform(train))
    return PipelineModel(stages=[coder, code_cast(), vec, fitted])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predict for Gold-shaped rows (region_code, event_date, event_count)."""
    from lakeline.functions import day_of_week

    prepared = rows.withColumn("dow", day_of_week("event_date")).withColumn(
        "event_count", F.col("event_count").cast("bigint")
    )
    if "region_cat" in prepared.columns:
        prepared = prepared.drop("region_cat")
    return model.transform(prepared).drop("features")


def predict_features(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict for rows that already carry region_cat, dow and event_count."""
    forest = model.stages[-1]
    return forest.transform(assembler().transform(features)).drop("features")


def r2(scored: DataFrame, label: str = LABEL, prediction: str = "prediction", by: str = "split") -> DataFrame:
    """Coefficient of determination per group: 1 - SSE/SST around the group's own mean.

    Null below two rows; for a constant label, 1 when the predictions are
    exact and 0 otherwise.  Two aggregation passes: the group means (one row
    per group) are joined back for the centred sum of squares.
    """
    means = scored.groupBy(by).agg(F.avg(label).alias("_mean"))
    sums = (
        scored.join(F.broadcast(means), by)
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum((F.col(label) - F.col(prediction)) ** 2).alias("sse"),
            F.sum((F.col(label) - F.col("_mean")) ** 2).alias("sst"),
        )
    )
    value = (
        F.when(F.col("n_rows") < 2, F.lit(None).cast("double"))
        .when(F.col("sst") == 0, F.when(F.col("sse") == 0, 1.0).otherwise(0.0))
        .otherwise(1 - F.col("sse") / F.col("sst"))
    )
    return sums.select(by, "n_rows", "sse", "sst", value.alias("r2"))


def run_row(spark: SparkSession, experiment: str, scores: DataFrame, model_path: str | None,
            run_id: str | None = None, params: dict | None = None) -> DataFrame:
    """One runs-table row from per-split scores."""
    params = params or FOREST_PARAMS
    run_id = run_id or uuid.uuid4().hex
    pivot = scores.agg(
        F.max(F.when(F.col("split") == "train", F.col("n_rows"))).alias("n_train"),
        F.max(F.when(F.col("split") == "test", F.col("n_rows"))).alias("n_test"),
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("train_r2"),
        F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("test_r2"),
    )
    param_map = F.create_map(*[x for k, v in params.items() for x in (F.lit(k), F.lit(str(v)))])
    return pivot.select(
        F.lit(experiment).alias("experiment"),
        F.lit(RUN_NAME).alias("run_name"),
        F.lit(run_id).alias("run_id"),
        param_map.alias("params"),
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "train_r2",
        "test_r2",
        F.lit(model_path).cast("string").alias("model_path"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("started_at"),
    )
