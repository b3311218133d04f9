"""Training jobs: Gold to features, split, forest, scores, run records, scoring.

Jobs that write keep their tables in a fresh lakehouse namespace: the model
goes under ``<root>/lakehouse/<namespace>/runs/<run_id>/model`` and the run
rows into ``<namespace>_gold.training_runs``.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeline.models.features import (
    KEYS,
    LABEL,
    category_coder,
    category_codes_table,
    complete_rows as keep_complete,
    feature_rows,
    split,
)
from lakeline.models.training import RUNS_SCHEMA, fit_forest, predict_features, r2, run_row, score
from lakeline.plans.medallion import (
    BRONZE_TABLE,
    GOLD_DAILY_METRICS_SQL,
    GOLD_TABLE,
    SILVER_TABLE,
    land,
    raw_deliveries,
    rebuild_gold,
    rebuild_silver,
    silver_gold,
)
from lakeline.sources import Lakehouse

EXPERIMENT = "region-totals"
RUN_COLUMNS = ("experiment", "run_name", "run_id", "params", "n_train", "n_test", "train_r2", "test_r2")


class Training:
    """One training run over a Gold table, step by step."""

    def __init__(self, lake: Lakehouse, gold: DataFrame):
        self.lake = lake
        self.gold = gold
        self.complete = keep_complete(gold)
        self.coder = category_coder(self.complete)
        lake.ensure_layer("gold")
        lake.replace(feature_rows(self.complete, self.coder), "gold", "features")
        self.features = lake.read("gold", "features")
        lake.replace(split(self.features), "gold", "features_split")
        self.split = lake.read("gold", "features_split")
        self.model = None

    def fit(self) -> PipelineModel:
        if self.model is None:
            self.model = fit_forest(self.split.where(F.col("split") == "train"), self.coder)
        return self.model

    def predictions(self) -> DataFrame:
        return predict_features(self.fit(), self.split)

    def scores(self) -> DataFrame:
        return r2(self.predictions())

    def save(self, run_id: str) -> str:
        path = f"{self.lake.root}/{self.lake.namespace}/runs/{run_id}/model"
        self.fit().write().save(path)
        return path

    def record(self, experiment: str = EXPERIMENT) -> DataFrame:
        """Save the model under a new run and append the run row to the runs table."""
        run_id = uuid.uuid4().hex
        path = self.save(run_id)
        row = run_row(self.lake.spark, experiment, self.scores(), path, run_id)
        self.lake.append(row, "gold", "training_runs")
        return self.lake.read("gold", "training_runs").where(F.col("run_id") == run_id)


def _gold(spark: SparkSession, folder: str) -> tuple[Lakehouse, DataFrame]:
    lake = Lakehouse.fresh(spark)
    return lake, silver_gold(lake, raw_deliveries(spark, folder))


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    _, gold = _gold(spark, folder)
    return keep_complete(gold)


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The region coding, as read back from the model it is saved with."""
    lake, gold = _gold(spark, folder)
    coder, *_ = PipelineModel.load(Training(lake, gold).save(uuid.uuid4().hex)).stages
    return category_codes_table(coder)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    _, gold = _gold(spark, folder)
    complete = keep_complete(gold)
    return feature_rows(complete, category_coder(complete))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return split(feature_matrix(spark, folder)).select(*KEYS, "split")


def r2_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """R2 per split of a group-mean predictor under a fixed day-of-month split."""
    rows = feature_matrix(spark, folder).withColumn(
        "split", F.when(F.dayofmonth("event_date") <= 8, "test").otherwise("train")
    )
    train = rows.where(F.col("split") == "train")
    by_region = train.groupBy("region_code").agg(F.avg(LABEL).alias("_region_mean"))
    # A global aggregate is exactly one row, so broadcasting it is size-safe;
    # joining on a constant keeps it an equi-join rather than a product.
    overall = train.agg(F.avg(LABEL).alias("_overall_mean")).withColumn("_one", F.lit(1))
    scored = (
        rows.join(by_region, "region_code", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(overall), "_one")
        .withColumn("prediction", F.coalesce("_region_mean", "_overall_mean"))
        .drop("_one")
    )
    return r2(scored)


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    lake, gold = _gold(spark, folder)
    run = Training(lake, gold)
    return run.predictions().select(*KEYS, "split", "prediction")


def training_runs(spark: SparkSession, folder: str, experiment: str = EXPERIMENT) -> DataFrame:
    lake, gold = _gold(spark, folder)
    return Training(lake, gold).record(experiment).select(*RUN_COLUMNS)


def train_region_model(spark: SparkSession, folder: str, experiment: str = EXPERIMENT) -> DataFrame:
    lake, gold = _gold(spark, folder)
    run = Training(lake, gold).record(experiment)
    return run.select(
        "n_train",
        "n_test",
        F.lit(50).alias("num_trees"),
        F.lit(4).alias("max_depth"),
        F.lit(42).alias("seed"),
        "train_r2",
        "test_r2",
    )


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the fitted model and of the same model read back from storage."""
    lake, gold = _gold(spark, folder)
    run = Training(lake, gold)
    path = run.save(uuid.uuid4().hex)
    loaded = PipelineModel.load(path)
    rows = run.complete
    fitted = score(run.fit(), rows).select(*KEYS, F.col("prediction").alias("prediction_fitted"))
    again = score(loaded, rows).select(*KEYS, F.col("prediction").alias("prediction_loaded"))
    return fitted.join(again, list(KEYS))


def batch_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Score every Gold row with the saved model and export the predictions as Parquet."""
    lake, gold = _gold(spark, folder)
    run = Training(lake, gold)
    path = run.save(uuid.uuid4().hex)
    model = PipelineModel.load(path)
    scored = score(model, lake.read("gold", GOLD_TABLE)).select(
        *KEYS, "region_cat", "dow", "event_count", "prediction"
    )
    out = f"{lake.root}/{lake.namespace}/exports/predictions"
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def publish_features(lake: Lakehouse, features: DataFrame, table: str = "feature_table") -> str:
    """Write the feature rows as a table keyed by (event_date, region_code).

    A repeated key fails the job before anything is written, leaving the
    previous table as it was.
    """
    repeated = features.groupBy(*KEYS).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        r = repeated[0]
        raise ValueError(f"feature key repeats: event_date={r['event_date']}, region_code={r['region_code']!r}")
    lake.ensure_layer("gold")
    return lake.replace(features, "gold", table)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    lake, gold = _gold(spark, folder)
    complete = keep_complete(gold)
    publish_features(lake, feature_rows(complete, category_coder(complete)))
    return lake.read("gold", "feature_table")


def refresh_all(lake: Lakehouse, batch: DataFrame, experiment: str = EXPERIMENT) -> tuple[Training, Row]:
    """Land a batch, rebuild Silver and Gold from all of Bronze, train, and record the run."""
    land(lake, batch)
    rebuild_silver(lake, lake.read("bronze", BRONZE_TABLE))
    rebuild_gold(lake, lake.read("silver", SILVER_TABLE))
    run = Training(lake, lake.read("gold", GOLD_TABLE))
    return run, run.record(experiment).first()


def _layer_counts(lake: Lakehouse) -> list[tuple[str, int]]:
    tables = {"bronze": BRONZE_TABLE, "silver": SILVER_TABLE, "gold": GOLD_TABLE}
    return [(layer, lake.read(layer, table).count()) for layer, table in tables.items()]


def daily_refresh(spark: SparkSession, folder: str, experiment: str = EXPERIMENT) -> DataFrame:
    """Land, rebuild Silver and Gold, train and record; row counts per stage."""
    lake = Lakehouse.fresh(spark)
    run, row = refresh_all(lake, raw_deliveries(spark, folder), experiment)
    counts = [*_layer_counts(lake), ("features", run.features.count()), ("train", row["n_train"]), ("test", row["n_test"])]
    return spark.createDataFrame(counts, "stage string, row_count bigint")


def namespace_refresh(spark: SparkSession, folder: str, cutoff: str = "2024-10-01 00:00:00+00:00") -> DataFrame:
    """Two daily runs in one namespace, the second knowing only its name; row counts per run and table.

    Between the runs the session catalog forgets the tables, as it does when
    another session takes over.  Deliveries from ``cutoff`` on make the second run.
    """
    raw = raw_deliveries(spark, folder)
    later = F.col("_ingested_at") >= F.lit(cutoff).cast("timestamp")
    namespace = Lakehouse.fresh(spark).namespace
    counts = []
    for run, batch in enumerate((raw.where(~later), raw.where(later)), start=1):
        lake = Lakehouse(spark, namespace)
        lake.forget()
        refresh_all(lake, batch)
        tables = [*_layer_counts(lake), ("runs", lake.read("gold", "training_runs").count())]
        counts += [(run, name, rows) for name, rows in tables]
    return spark.createDataFrame(counts, "run int, table_name string, row_count bigint")


_COMPLETE_SQL = f"""
SELECT * FROM ({GOLD_DAILY_METRICS_SQL})
WHERE event_date IS NOT NULL AND region_code IS NOT NULL AND event_count IS NOT NULL
  AND total_amount IS NOT NULL AND avg_amount IS NOT NULL
"""
COMPLETE_ROWS_SQL = _COMPLETE_SQL
CATEGORY_CODES_SQL = f"""
SELECT region_code, CAST(row_number() OVER (ORDER BY region_code) - 1 AS INTEGER) AS region_cat
FROM (SELECT DISTINCT region_code FROM ({_COMPLETE_SQL}))
"""
FEATURE_MATRIX_SQL = f"""
SELECT g.event_date, g.region_code, c.region_cat, CAST(isodow(g.event_date) - 1 AS INTEGER) AS dow,
       g.event_count, CAST(g.total_amount AS DOUBLE) AS label
FROM ({_COMPLETE_SQL}) g JOIN ({CATEGORY_CODES_SQL}) c ON g.region_code = c.region_code
"""
R2_BY_SPLIT_SQL = f"""
WITH f AS (SELECT *, CASE WHEN day(event_date) <= 8 THEN 'test' ELSE 'train' END AS split FROM ({FEATURE_MATRIX_SQL})),
     m AS (SELECT region_code, avg(label) AS rm FROM f WHERE split = 'train' GROUP BY 1),
     o AS (SELECT avg(label) AS om FROM f WHERE split = 'train'),
     p AS (SELECT f.*, coalesce(m.rm, o.om) AS prediction FROM f LEFT JOIN m ON f.region_code = m.region_code, o),
     s AS (SELECT split, avg(label) AS mean FROM p GROUP BY 1),
     a AS (SELECT p.split, count(*) AS n_rows, sum((label - prediction) ^ 2) AS sse, sum((label - mean) ^ 2) AS sst
           FROM p JOIN s ON p.split = s.split GROUP BY 1)
SELECT split, n_rows, sse, sst,
       CASE WHEN n_rows < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM a
"""
