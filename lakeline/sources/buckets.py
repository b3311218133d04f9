"""Tables stored by hash bucket of their key, so that a merge rewrites few files.

A row's bucket follows from its key alone.  A merge therefore needs to read and
rewrite only the buckets that its batch has keys in; all others keep their
files.  The table's record names the folder of every bucket, and replacing that
record publishes a merge in one step.

A job that merges many batches one after another would still rewrite every
bucket once per batch.  It can add each batch's rows beside the buckets, where
readers take them into account at once, and fold them in together at its end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.operators.upsert import merge_latest
from lakeline.sources.lakehouse import Lakehouse, _version_tag

BUCKET = "key_bucket"


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add each row's bucket.  Rows with a null key match nothing, so they are spread by their content."""
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    place = F.when(keyed, F.xxhash64(*keys)).otherwise(F.xxhash64(*df.columns))
    return df.withColumn(BUCKET, F.pmod(place, F.lit(buckets)).cast("int"))


def store_by_key(lake: Lakehouse, df: DataFrame, layer: str, table: str,
                 keys: Sequence[str] = ("event_id",), buckets: int = 16) -> str:
    """Replace a table's content and store it in ``buckets`` buckets of its key.

    More buckets mean less to rewrite for a small batch, and more files.  About
    1 GB a bucket suits a large table; a bucket larger than that is still
    written by several tasks.
    """
    return lake.replace(with_bucket(df, keys, buckets), layer, table, partition_by=[BUCKET],
                        details={"keys": list(keys), "buckets": buckets})


def merge_by_key(lake: Lakehouse, incoming: DataFrame, layer: str, table: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``incoming`` into a table stored by key, and return the incoming rows as stored.

    ``merge(target, incoming)`` gives the merged rows and must treat each key on
    its own.  The incoming rows are computed once and written beside the table
    (as ``<table>_incoming``), so a merge that reads them several times does not
    repeat their computation.  If ``merge`` fails, the table stays as it was.
    """
    fold_by_key(lake, layer, table)
    known = lake.recall(f"{layer}.{table}")
    keys, buckets = known["keys"], known["buckets"]
    aside = f"{table}_incoming"
    lake.replace(with_bucket(incoming, keys, buckets), layer, aside)
    staged = lake.snapshot(layer, aside)
    touched = [r[0] for r in staged.select(BUCKET).distinct().collect()]
    staged = staged.drop(BUCKET)
    if touched:
        merged = merge(lake.read_version(known, touched), staged)
        lake.refresh_partitions(with_bucket(merged, keys, buckets), layer, table, BUCKET, touched)
    return staged


def add_by_key(lake: Lakehouse, incoming: DataFrame, layer: str, table: str) -> None:
    """Add rows to a table stored by key, which from then on reads as merged by :func:`merge_latest`.

    Only the incoming rows are written.  Rows must have a key.  The catalog's
    table, which SQL users read, follows when the rows are folded in.
    """
    known = lake.recall(f"{layer}.{table}")
    path = f"{lake.folder(layer, table)}/{_version_tag()}"
    incoming.write.parquet(path)
    lake.record(f"{layer}.{table}", known | {"added": [*known.get("added", []), path]})


def fold_by_key(lake: Lakehouse, layer: str, table: str) -> None:
    """Merge the rows added to a table stored by key into the buckets that they have keys in."""
    lake.exists(layer, table)  # names the table in this session's catalog
    known = lake.recall(f"{layer}.{table}")
    if not known.get("added"):
        return
    keys, buckets, base = known["keys"], known["buckets"], known | {"added": []}
    added = lake.read_version(base | {"places": dict(enumerate(known["added"]))})
    touched = [r[0] for r in with_bucket(added, keys, buckets).select(BUCKET).distinct().collect()]
    merged = merge_latest(lake.read_version(base, touched), added, keys)
    lake.refresh_partitions(with_bucket(merged, keys, buckets), layer, table, BUCKET, touched, {"added": []})
