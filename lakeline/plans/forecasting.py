"""Features without leakage, feature drift, and choosing between models."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions import day_of_week, month_start, utc_date
from lakeline.models.features import KEYS, LABEL, category_coder, code_cast, complete_rows, feature_rows, split
from lakeline.models.training import assembler, fit_forest, forest, r2, run_row, score
from lakeline.operators.typing import require, typed_projection
from lakeline.plans.medallion import raw_deliveries, silver_gold
from lakeline.plans.training import Training, publish_features
from lakeline.plans.upserts import history
from lakeline.sources import Lakehouse

SPANS = (7, 28)
BASELINE_END = "2024-07-01"


# ---------------------------------------------------- point-in-time features
def known_before(days: DataFrame, versions: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Count and total of each region's events in the days before ``event_date``, as known when it began.

    ``days`` has ``event_date`` and ``region_code``; ``versions`` is the history of
    the events.  A version counts for the days that lie close enough after its event
    day and begin while it is the newest one landed.  These days follow each other, so
    a version adds to a running sum on the first and takes itself off after the last.
    """
    first = F.greatest(F.date_add(utc_date("valid_from"), 1), F.date_add("event_date", 1))
    steps = []
    for span in spans:
        last = F.least(F.coalesce(utc_date("valid_to"), F.date_add("event_date", span)), F.date_add("event_date", span))
        steps += [F.struct(F.lit(span).alias("span"), day.alias("day"), F.lit(sign).alias("sign"), (first <= last).alias("counts"))
                  for day, sign in ((first, 1), (F.date_add(last, 1), -1))]
    moved = versions.select("region_code", "amount", F.inline(F.array(*steps))).where("counts")
    sums = moved.groupBy("region_code", F.col("day").alias("event_date")).agg(
        *[F.sum(F.when(F.col("span") == n, F.col("sign"))).alias(f"count_{n}d") for n in spans],
        *[F.sum(F.when(F.col("span") == n, F.col("sign") * F.col("amount"))).cast("decimal(38,2)").alias(f"total_{n}d") for n in spans],
    )
    asked = days.select(*KEYS).distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("region_code").orderBy("event_date")
    running = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c)
               for n in spans for c, t in ((f"count_{n}d", "bigint"), (f"total_{n}d", "decimal(38,2)"))]
    return sums.join(asked, list(KEYS), "full").select(*KEYS, "asked", *running).where("asked").drop("asked")


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, per Gold row, what was known of its region's past weeks before its day began."""
    lake = Lakehouse.fresh(spark)
    raw = raw_deliveries(spark, folder)
    labels = complete_rows(silver_gold(lake, raw))
    versions = history(require(typed_projection(raw)).where("_ingested_at IS NOT NULL"))
    features = labels.join(known_before(labels, versions), list(KEYS)).select(
        *KEYS, day_of_week("event_date").alias("dow"), *[f"{c}_{n}d" for n in SPANS for c in ("count", "total")], "total_amount"
    )
    publish_features(lake, features, "forecast_features")
    return lake.read("gold", "forecast_features")


# ------------------------------------------------------------------ backtest
FORECAST_FEATURES = ("region_cat", "dow", *[f"{c}_{n}d" for n in SPANS for c in ("count", "total")])


def known_changes(versions: DataFrame) -> DataFrame:
    """How each day and region's Gold changed from one month's beginning to the next.

    A version of an event counts from the first month that begins after it landed,
    and no longer from the first that begins after the next one landed.
    """
    from_month = lambda instant: F.add_months(month_start(utc_date(instant)), 1)
    steps = F.array(*[F.struct(from_month(c).alias("month"), F.lit(sign).alias("sign")) for c, sign in (("valid_from", 1), ("valid_to", -1))])
    return versions.select(*KEYS, "amount", F.inline(steps)).where("month IS NOT NULL").groupBy(*KEYS, "month").agg(
        F.sum("sign").alias("events"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("amounts"),
        F.sum(F.col("sign") * F.col("amount")).cast("decimal(38,2)").alias("total"),
    )


def gold_known(changes: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Complete Gold rows (day, region and total) as known when ``month`` began, or now."""
    seen = changes if month is None else changes.where(F.col("month") <= F.lit(month))
    rows = seen.groupBy(*KEYS).agg(F.sum("events").alias("events"), F.sum("amounts").alias("amounts"), F.sum("total").alias("total_amount"))
    return rows.where("events > 0 AND amounts > 0 AND region_code IS NOT NULL").select(*KEYS, "total_amount")


def backtest(lake: Lakehouse, versions: DataFrame) -> list[tuple]:
    """Per month: train rows, test rows, and R2 of the forest and of the plain average.

    The history is read twice, for the features and for the changes of Gold.  Each
    month's rows then come from these two tables, which hold days and regions, not events.
    """
    lake.ensure_layer("gold")
    lake.replace(known_changes(versions), "gold", "known_changes")
    changes = lake.read("gold", "known_changes")
    days = changes.where("region_code IS NOT NULL").select(*KEYS).distinct()
    features = known_before(days, versions).withColumn("dow", day_of_week("event_date"))
    lake.replace(features, "gold", "known_features")
    features = lake.read("gold", "known_features")

    def labelled(gold: DataFrame) -> DataFrame:
        totals = [F.col(f"total_{n}d").cast("double").alias(f"total_{n}d") for n in SPANS]
        label = F.col("total_amount").cast("double").alias("label")
        return gold.join(features, list(KEYS)).select(*KEYS, "dow", *[f"count_{n}d" for n in SPANS], *totals, label)

    test = labelled(gold_known(changes)).withColumn("month", month_start("event_date"))
    lake.replace(test, "gold", "backtest_rows")
    test = lake.read("gold", "backtest_rows")
    plain = r2(test.withColumn("prediction", F.col("total_7d") / 7), by="month")
    rows = []
    for month, n_test, average_r2 in sorted((r.month, r.n_rows, r.r2) for r in plain.collect()):
        table = f"train_rows_{month:%Y_%m}"
        lake.replace(labelled(gold_known(changes, month).where(F.col("event_date") < F.lit(month))), "gold", table)
        train = lake.read("gold", table)
        n_train, model_r2 = train.count(), None
        if n_train:
            coder = category_coder(train)
            model = fit_forest(code_cast().transform(coder.transform(train)), coder, features=FORECAST_FEATURES)
            model_r2 = r2(model.transform(test.where(F.col("month") == F.lit(month))), by="month").first()["r2"]
        rows.append((month, n_train, n_test, model_r2, average_r2))
    return rows


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each month's daily totals with a model of what was known when the month began."""
    lake = Lakehouse.fresh(spark)
    lake.ensure_layer("silver")
    typed = require(typed_projection(raw_deliveries(spark, folder))).where("_ingested_at IS NOT NULL")
    lake.replace(history(typed), "silver", "events_history")
    rows = backtest(lake, lake.read("silver", "events_history"))
    return spark.createDataFrame(rows, "month date, n_train bigint, n_test bigint, model_r2 double, average_r2 double")


# -------------------------------------------------------------------- drift
def drift(features: DataFrame, baseline_end: str = BASELINE_END) -> DataFrame:
    """How far each month's features are from those before ``baseline_end``.

    Codes and weekdays: half the sum of the differences between the values' shares.
    Event counts: the greatest difference between the cumulative shares.  Rows are
    first counted per value, so the running sums cover values, not rows.
    """
    month = F.when(F.col("event_date") >= F.lit(baseline_end).cast("date"), month_start("event_date"))
    names = ("region_cat", "dow", "event_count")
    listed = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("value")) for c in names])
    counts = features.select(month.alias("month"), F.inline(listed)).groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    months = counts.where("month IS NOT NULL").groupBy("month", "feature").agg(F.sum("n").alias("n_rows"))
    base = counts.where("month IS NULL").drop("month")
    sizes = base.groupBy("feature").agg(F.sum("n").alias("base_rows"))
    both = (
        counts.where("month IS NOT NULL").select("month", "feature", "value", "n", F.lit(0).cast("bigint").alias("base"))
        .unionByName(base.join(months.select("month", "feature"), "feature").select("month", "feature", "value", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("base")))
        .groupBy("month", "feature", "value").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    )
    upto = Window.partitionBy("month", "feature").orderBy("value")
    summed = both.withColumns({"n_upto": F.sum("n").over(upto), "base_upto": F.sum("base").over(upto)})
    shares = summed.join(months, ["month", "feature"]).join(sizes, "feature", "left")
    apart = lambda n, base: F.abs(F.col(n) / F.col("n_rows") - F.col(base) / F.col("base_rows"))
    return shares.groupBy("month", "feature", "n_rows").agg(
        F.when(F.col("feature") == "event_count", F.max(apart("n_upto", "base_upto"))).otherwise(F.sum(apart("n", "base")) / 2).alias("drift")
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    complete = complete_rows(silver_gold(Lakehouse.fresh(spark), raw_deliveries(spark, folder)))
    return drift(feature_rows(complete, category_coder(complete)))


# ---------------------------------------------------------------- promotion
VERSIONS = "model_versions"


def register_model(lake: Lakehouse, name: str, model: PipelineModel, n_train: int, scores: DataFrame) -> dict:
    """Save a model with its coding as a new version and note how it scored."""
    version = uuid.uuid4().hex
    path = f"{lake.root}/{lake.namespace}/models/{version}"
    model.write().save(path)
    found = scores.first()
    row = {"version": version, "model": name, "path": path, "n_train": n_train,
           "n_test": found["n_rows"] if found else 0, "test_r2": found["r2"] if found else None}
    schema = "version string, model string, path string, n_train bigint, n_test bigint, test_r2 double"
    lake.append(lake.spark.createDataFrame([tuple(row.values())], schema), "gold", VERSIONS)
    return row


def model_in_use(lake: Lakehouse) -> PipelineModel:
    """The promoted model.  One record names it, so there is never none or a second one after the first promotion."""
    return PipelineModel.load(lake.recall("model_in_use")["path"])


def promote(lake: Lakehouse, current: dict | None, challenger: dict) -> dict:
    """Mark the challenger as the model in use if it scores strictly better than the current one."""
    scores = (challenger["test_r2"], current["test_r2"]) if current else None
    better = current is None or (None not in scores and scores[0] > scores[1])
    chosen = challenger if better else current
    lake.record("model_in_use", {"version": chosen["version"], "path": chosen["path"]})
    return chosen


def model_promotion(spark: SparkSession, folder: str, known_until: str = BASELINE_END) -> DataFrame:
    """Compare a model of the rows before ``known_until`` with one of all rows, and promote the better."""
    lake = Lakehouse.fresh(spark)
    complete = complete_rows(silver_gold(lake, raw_deliveries(spark, folder)))
    lake.replace(split(complete), "gold", "complete_split")
    rows = lake.read("gold", "complete_split")
    test = rows.where("split = 'test'")
    models = {}
    for name, period in (("current", rows.where(F.col("event_date") < F.lit(known_until).cast("date"))), ("challenger", rows)):
        train = period.where("split = 'train'")
        n_train = train.count()
        if n_train:
            coder = category_coder(period)
            model = fit_forest(feature_rows(train, coder), coder)
            scores = r2(score(model, test).withColumn("label", F.col("total_amount").cast("double")))
            models[name] = register_model(lake, name, model, n_train, scores)
    chosen = promote(lake, models.get("current"), models["challenger"])
    result = [(name, m["n_train"], m["n_test"], m["test_r2"], m is chosen) for name, m in models.items()]
    return spark.createDataFrame(result, "model string, n_train bigint, n_test bigint, test_r2 double, promoted boolean")


# ------------------------------------------------------------------- tuning
def tune(run: Training, trees: Sequence[int] = (20, 50), depths: Sequence[int] = (2, 4, 8), folds: int = 3, seed: int = 42) -> list[tuple]:
    """Choose the forest's size and depth by cross-validation on the train rows, and record every candidate.

    A row's fold follows from the seed and its day and region.  The candidates are
    ordered so that the first of equal ones has the smaller depth, then fewer trees.
    Only the chosen model meets the test rows, once, and is saved with its coding.
    """
    lake = run.lake
    rows = assembler().transform(run.split)
    train = rows.where("split = 'train'").withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *KEYS), F.lit(folds)).cast("int"))
    model = forest(seed=seed)
    candidates = [(n, depth) for depth in sorted(depths) for n in sorted(trees)]
    found = CrossValidator(
        estimator=model, estimatorParamMaps=[{model.numTrees: n, model.maxDepth: depth} for n, depth in candidates],
        evaluator=RegressionEvaluator(labelCol=LABEL, metricName="r2"), numFolds=folds, foldCol="fold", parallelism=4,
    ).fit(train)
    means = [float(m) for m in found.avgMetrics]
    best = means.index(max(means))
    scores = r2(found.bestModel.transform(rows))
    path = f"{lake.root}/{lake.namespace}/runs/{uuid.uuid4().hex}/model"
    PipelineModel(stages=[run.coder, code_cast(), assembler(), found.bestModel]).write().save(path)
    n_train = train.count()
    unscored = lake.spark.createDataFrame([("train", n_train, None)], "split string, n_rows bigint, r2 double")
    result = []
    for i, ((n, depth), cv_r2) in enumerate(zip(candidates, means)):
        params = {"n_estimators": n, "max_depth": depth, "random_state": seed, "cv_r2": cv_r2}
        row = run_row(lake.spark, "region-totals-tuning", scores if i == best else unscored, path if i == best else None, params=params)
        lake.append(row, "gold", "training_runs")
        result.append((n, depth, n_train, cv_r2, i == best))
    test = scores.where("split = 'test'").first()
    return [(*r, test["r2"] if r[-1] and test else None) for r in result]


def model_tuning(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    run = Training(lake, silver_gold(lake, raw_deliveries(spark, folder)))
    return spark.createDataFrame(tune(run), "num_trees int, max_depth int, n_train bigint, cv_r2 double, chosen boolean, test_r2 double")
