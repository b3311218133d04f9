"""Training rows from Gold: completeness, category coding, features, split.

Gold is small relative to the raw data (one row per day and region), but
every step here is still a distributed DataFrame job: only the category
labels, one count per hash bucket and the fitted trees reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions import day_of_week

FEATURES = ("region_cat", "dow", "event_count")
KEYS = ("event_date", "region_code")
LABEL = "label"


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Raise ``ValueError`` naming ``name`` when ``df`` has no rows."""
    if df.isEmpty():
        raise ValueError(f"{name} is empty: there are no rows to train on")
    return df


def complete_rows(gold: DataFrame, name: str = "Gold table") -> DataFrame:
    """Gold rows with no null in any column; fail on empty input or empty output."""
    require_rows(gold, name)
    complete = gold.na.drop("any")
    return require_rows(complete, f"{name} after dropping incomplete rows")


def category_coder(rows: DataFrame, column: str = "region_code", output: str = "region_cat") -> StringIndexerModel:
    """Number the distinct codes 0..k-1 in ascending order; unseen codes map to k."""
    return StringIndexer(
        inputCol=column, outputCol=f"_{output}_index", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(rows)


def code_cast(output: str = "region_cat") -> SQLTransformer:
    """Turn the indexer's output into a plain integer column.

    The cast drops the nominal metadata, so the forest treats the code as an
    ordered number, as the features are specified.
    """
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (_{output}_index), CAST(_{output}_index AS INT) AS {output} FROM __THIS__"
    )


def category_codes_table(coder: StringIndexerModel, column: str = "region_code",
                         output: str = "region_cat") -> DataFrame:
    """The coding as rows (code, number)."""
    spark = SparkSession.getActiveSession()
    labels = list(coder.labels)
    return spark.createDataFrame(list(zip(labels, range(len(labels)))), f"{column} string, {output} int")


def feature_rows(rows: DataFrame, coder: StringIndexerModel) -> DataFrame:
    """Per row: the identifying keys, the three features and the label."""
    coded = code_cast().transform(coder.transform(rows))
    return coded.select(
        *KEYS,
        "region_cat",
        day_of_week("event_date").alias("dow"),
        F.col("event_count").cast("bigint").alias("event_count"),
        F.col("total_amount").cast("double").alias(LABEL),
    )


def split_hash(seed: int, keys: Sequence[str] = KEYS):
    """md5 of ``<seed>|<key 1>|<key 2>...`` (null keys as empty text)."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def split(df: DataFrame, keys: Sequence[str] = KEYS, test_fraction: float = 0.25,
          seed: int = 42, bucket_digits: int = 3) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows 'test', the rest 'train'.

    The test rows are those with the smallest hashes of seed and key, so the
    split depends only on the seed and each row's key.  The cut-off is found
    without a global sort: rows are counted per hash prefix (16**bucket_digits
    buckets), the bucket where the cumulative count crosses the target is
    found on the driver from those counts, and only that bucket is ranked.
    """
    hashed = df.withColumn("_h", split_hash(seed, keys)).withColumn(
        "_bucket", F.substring("_h", 1, bucket_digits)
    )
    counts = sorted((r[0], r[1]) for r in hashed.groupBy("_bucket").count().collect())
    n = sum(c for _, c in counts)
    target = math.ceil(test_fraction * n)
    boundary, needed, running = None, 0, 0
    for bucket, c in counts:
        if running + c <= target:
            running += c
            continue
        boundary, needed = bucket, target - running
        break
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", *keys))
    in_boundary = F.col("_bucket") == F.lit(boundary)
    ranked = hashed.withColumn("_rank", F.when(in_boundary, rank))
    is_test = F.col("_bucket") < F.lit(boundary) if boundary is not None else F.lit(True)
    is_test = is_test | (in_boundary & (F.col("_rank") <= needed))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h", "_bucket", "_rank")
