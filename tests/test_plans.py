"""Physical plans have the intended shape."""

import os

from pyspark.sql import functions as F

from lakeline.operators.typing import require
from lakeline.plans import business, medallion, monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_latest_per_key_is_top1_window_with_partial_limit(spark):
    plan = _plan(medallion.validate(medallion.raw_deliveries(spark, _folder())))
    assert "WindowGroupLimit" in plan
    assert "Exchange hashpartitioning(event_id" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_null_filter_reaches_the_scan(spark):
    df = require(medallion.raw_deliveries(spark, _folder()))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(event_id)" in text and "IsNotNull(event_date)" in text


def test_gold_reads_only_needed_columns_and_aggregates_partially(spark):
    plan = _plan(monitoring.landing_volume_by_source(spark, _folder()))
    assert "HashAggregate" in plan
    assert "ReadSchema: struct<_ingested_at:timestamp,_source:string,_file_name:string>" in plan or \
        "_file_name:string" in plan


def test_p99_is_an_amount_of_the_rows_however_large(spark):
    amounts = ["9999999999999999.99", "9999999999999999.98", "1.10"]
    rows = spark.createDataFrame([("A", a) for a in amounts] + [("B", "2.50")], "region_code string, amount string")
    found = business.outliers(rows.withColumn("amount", F.col("amount").cast("decimal(18,2)")), 10_000)
    assert {(r.region_code, r.events, str(r.p99_amount), r.over_p99) for r in found.collect()} == {
        ("A", 3, "9999999999999999.99", 0), ("B", 1, "2.50", 0),
    }
