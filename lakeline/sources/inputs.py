"""Input tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the whole input table ``name`` from ``folder``.

    Column selection and filters applied later are pushed into the Parquet scan
    by the optimizer, so callers never need to pre-project.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
