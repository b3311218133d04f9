"""Bounded samples of rows to fit a model on, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows: those with the smallest hashes of ``key``.

    The bound is found from the key column alone; only the rows below it are
    then processed further.
    """
    place = F.xxhash64(key)
    bound = rows.select(place.alias("place")).orderBy("place").limit(size).agg(F.max("place")).first()[0]
    return rows.filter(place <= F.lit(bound)).limit(size) if bound is not None else rows.limit(0)
