"""Upsert: merge a batch into a keyed table, replacing rows only with newer versions.

Semantics of ``MERGE ... WHEN MATCHED AND source.version > target.version THEN
UPDATE SET * WHEN NOT MATCHED THEN INSERT *``:

* a source row matches the target row with the equal, non-null key;
* a matched target row is replaced by the whole source row (nulls included) only
  when both versions are non-null and the source's is strictly greater;
* unmatched source rows are inserted, every copy of them;
* target rows are never deleted; null keys never match, so target rows with a
  null key stay and source rows with a null key are inserted;
* two source rows updating one target row make the job fail.

Target rows and the source, reduced to counted versions per key, meet in one
window per key that decides which target rows stay.  The rows that replace the
others are joined to them, and new keys are inserted by an anti join.  The
conflict check is an expression evaluated in the same pass, so a failing merge
fails before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.operators.dedup import TIEBREAK, VERSION, keep_latest


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("event_id",),
    version: str = VERSION,
) -> DataFrame:
    """The target's rows after merging ``source`` into it (see module docstring).

    Each target row is judged on its own version, as a MERGE does.  The source
    is first reduced to counted (key, version) pairs, a grouping Spark
    pre-aggregates on every map task, so a key or a group of copies holding a
    large share of the batch moves as a handful of short rows.  Within a key,
    those pairs and the target rows are ordered by version, and a running sum
    counts the source rows strictly newer than each target row: one replaces
    it, two or more fail the job, none leaves it.

    Whole source rows are dealt out by key alone, once for both joins: one finds
    the rows that replace target rows, the other inserts every copy of the keys
    that the target lacks.  Adaptive execution splits them when one key is skewed.
    """
    columns = target.columns
    source = source.select(*columns)
    keyed = _null_key_filter(keys, present=True)
    held, arriving = target.where(keyed), source.where(keyed)

    versions = arriving.where(F.col(version).isNotNull()).groupBy(*keys, version).agg(F.count(F.lit(1)).alias("_arrived"))
    # Of rows with one version the target's come first, so only strictly newer source rows precede them.
    newer = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), F.col("_arrived").asc_nulls_first())
    judged = held.unionByName(versions, allowMissingColumns=True).withColumn(
        "_newer", F.when(F.col(version).isNotNull(), F.sum("_arrived").over(newer))
    )
    in_target = F.col("_arrived").isNull()
    conflict = F.raise_error(
        F.concat(
            F.lit("merge conflict: several source rows update the target row with key "),
            F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]),
        )
    )
    stays = F.when(in_target & (F.col("_newer") > 1), conflict.cast("boolean")).otherwise(in_target & F.col("_newer").isNull())
    kept = judged.where(stays).select(*columns)

    # Target rows that repeat a key and version are counted, so a key repeated on both sides does not multiply.
    standing = held.groupBy(*keys, F.col(version).alias("_held")).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    updates = (
        arriving.join(standing, list(keys))
        .where(F.coalesce(F.col(version) > F.col("_held"), F.lit(False)))
        .select(*columns, F.explode(F.array_repeat(F.lit(True), F.col("_copies"))))
        .select(*columns)
    )
    # Repeated keys do no harm here, and grouping them would keep adaptive execution from splitting the join.
    inserted = arriving.join(held.select(*keys), list(keys), "left_anti").select(*columns)
    unkeyed = target.where(~keyed).unionByName(source.where(~keyed))
    return kept.unionByName(updates).unionByName(inserted).unionByName(unkeyed)


def _null_key_filter(keys: Sequence[str], present: bool):
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond if present else ~cond


def merge_latest(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("event_id",),
    version: str = VERSION,
    tiebreak: Sequence[str] = TIEBREAK,
) -> DataFrame:
    """Merge keeping, per key, the row a full rebuild would keep.

    Unlike :func:`upsert_newer`, ties on the version are settled by the same
    tie rule as :func:`keep_latest`, so merging batches one after another, in
    any grouping and any number of times, ends equal to a rebuild over all of
    them.  Used where Silver is maintained incrementally.
    """
    source = source.select(*target.columns)
    return keep_latest(target.unionByName(source), keys, version, tiebreak)


def update_conflicts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("event_id",),
    version: str = VERSION,
) -> DataFrame:
    """Target keys that two or more strictly newer source rows would update.

    Columns: the keys and ``newer_rows``.  Source versions are first reduced to
    (key, version, count) so exact repeats travel as one counted row.
    """
    counted = (
        source.where(_null_key_filter(keys, present=True) & F.col(version).isNotNull())
        .groupBy(*keys, version)
        .count()
    )
    # A key that the target repeats counts once, at its oldest version.
    t = (
        target.where(_null_key_filter(keys, present=True) & F.col(version).isNotNull())
        .groupBy(*keys)
        .agg(F.min(version).alias("_target_version"))
    )
    return (
        counted.join(t, list(keys))
        .where(F.col(version) > F.col("_target_version"))
        .groupBy(*keys)
        .agg(F.sum("count").alias("newer_rows"))
        .where(F.col("newer_rows") >= 2)
    )
