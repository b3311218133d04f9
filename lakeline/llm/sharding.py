"""Reproducible shuffling of a corpus into shards whose places can be computed.

Every row gets a global number; a keyed permutation of these numbers is the
shuffle.  A row's shard and slot follow from its place by division, so a reader
finds any training example without an index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.words import scramble

BUCKETS = 4096


def permute(numbers: np.ndarray, size: int, seed: int = 0, rounds: int = 6) -> np.ndarray:
    """A permutation of the numbers 0 to ``size`` - 1, chosen by ``seed``.

    A Feistel network permutes the smallest range of 4^k numbers that holds
    ``size``; numbers that leave the wanted range are permuted again until they
    are back in it, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, -(-(max(size, 2) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = scramble(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(2**16))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (scramble(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_number`` (0, 1, ...) and ``row_count`` to all rows, the same in every run.

    Rows are dealt into a fixed number of buckets by the hash of the ``order``
    columns and numbered within them.  Only one count per bucket is summed in
    one place and broadcast.  Rows equal in all these columns are numbered in
    any order.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("row_count"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        bucketed.withColumn("_within", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn("row_number", F.col("_offset") + F.col("_within") - 1)
        .drop("_bucket", "_within", "_offset")
    )


def shard_documents(documents: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shuffle documents into shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard``
    and ``slot``, which counts from 0 in each shard.  Null texts count as empty.
    Rows alike in all of this are interchangeable.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )

    @F.pandas_udf("long")
    def place(numbers: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), int(counts.iloc[0]), seed) if len(numbers) else [], dtype="int64")

    placed = number_rows(rows, ["doc_id", "size", "text_crc32"]).withColumn("_place", place("row_number", "row_count"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.expr(f"_place div {int(shards)}").alias("slot"),
    )
