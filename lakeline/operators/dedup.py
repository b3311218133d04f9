"""Keeping the latest delivery per key.

The version column (the arrival instant) is constant within a landed file, so
conflicting copies of one key can tie on it.  The remaining columns break such
ties, each descending with nulls last, so the winner is deterministic and does
not depend on row order or partitioning; rows equal in every ordering column
are interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = "_ingested_at"
TIEBREAK = ("event_date", "amount", "region_code", "_source")


def latest_order(version: str = VERSION, tiebreak: Sequence[str] = TIEBREAK) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in (version, *tiebreak)]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    version: str = VERSION,
    tiebreak: Sequence[str] = TIEBREAK,
) -> DataFrame:
    """One row per key: greatest version, ties broken by ``tiebreak`` descending.

    Rows are dealt out by key before they are ranked.  Ranking them in the tasks
    that read them would sort each task's whole input, and a file of narrow rows
    holds many millions.  Rows with a null key are grouped like any other key;
    drop them first when they are not wanted (they would all meet in one task).
    """
    window = Window.partitionBy(*keys).orderBy(*latest_order(version, tiebreak))
    return (
        df.repartition(*keys)
        .withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def keep_latest_sql(source: str, key: str = "event_id",
                    version: str = VERSION, tiebreak: Sequence[str] = TIEBREAK) -> str:
    """Reference SQL of :func:`keep_latest` over the relation ``source``."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in (version, *tiebreak))
    return f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rank FROM ({source}))
WHERE _rank = 1
"""
