"""Gold aggregates over validated Silver rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.sources.lakehouse import ensure_checkpoint_dir

GOLD_KEYS = ("event_date", "region_code")
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
        T.StructField("avg_amount", T.DecimalType(22, 6)),
    ]
)


def daily_metrics(
    silver: DataFrame, by: Sequence[str] = GOLD_KEYS, measure: str = "amount"
) -> DataFrame:
    """Count, exact decimal sum and mean of ``measure`` per group.

    ``event_count`` counts rows, null amounts included; the sum and mean skip
    nulls, so the mean is not always total / count.  Null group keys form
    their own group.  Planned as partial aggregation before the shuffle, so a
    hot group (a busy region) is pre-summed on every map task.
    """
    return silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(measure).alias("total_amount"),
        F.avg(measure).alias("avg_amount"),
    )


def sorted_report(gold: DataFrame, by: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Gold ordered by its keys ascending, nulls first, with a 1-based position."""
    ordered = gold.orderBy(*[F.col(c).asc_nulls_first() for c in by])
    numbered = number_sorted(ordered, "position")
    return numbered.orderBy("position").select("position", *gold.columns)


def number_sorted(ordered: DataFrame, name: str) -> DataFrame:
    """Number the rows of a sorted DataFrame 1, 2, ... in their order.

    The sorted rows are checkpointed to the shared checkpoint folder so both
    passes below see the same partitions.  Each partition counts its rows;
    a running sum over those counts (one row per partition, a size bounded by
    the partition count) gives every partition its offset, which is broadcast
    back.  No step gathers the rows themselves into one task.
    """
    ensure_checkpoint_dir(ordered.sparkSession)
    fixed = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    fixed = fixed.withColumn("_pid", F.shiftright("_mid", 33))
    counts = fixed.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(
        "_pid", "_first", (F.sum("_n").over(running) - F.col("_n")).alias("_offset")
    )
    return (
        fixed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def duckdb_mean6(column: str) -> str:
    """DuckDB SQL for the mean of a 2-place decimal rounded half away from zero to 6 places.

    DuckDB's ``avg`` returns an unrounded double, so reference SQL computes the
    mean in integer arithmetic instead: cents * 10^4 / n, rounded half up on
    the magnitude.
    """
    s, n = f"sum({column})", f"count({column})"
    return (
        f"CAST((sign({s}) * ((abs({s} * 100)::HUGEINT * 20000 + {n}) // (2 * nullif({n}, 0))))"
        f"::DECIMAL(38,0) * 0.000001::DECIMAL(7,6) AS DECIMAL(22,6))"
    )


def daily_metrics_sql(source: str) -> str:
    """Reference SQL (DuckDB) of :func:`daily_metrics` over the relation ``source``."""
    return f"""
SELECT event_date, region_code, count(*) AS event_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, {duckdb_mean6('amount')} AS avg_amount
FROM ({source}) GROUP BY event_date, region_code
"""
