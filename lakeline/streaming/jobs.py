"""Streaming jobs over file landings.

Every stream keeps a checkpoint in the shared storage root, so a stopped or
failed job restarts where it left off; each run processes what has arrived
and stops (``availableNow``), which suits a scheduled job and a long-running
one alike.  Silver is maintained in ``foreachBatch``, and Gold follows it at the
end of each run: the merge keeps per key the row a full rebuild would keep, so
replaying a micro-batch after a failure, or grouping the input differently,
gives the same tables.  No
watermark drops late Bronze rows: lateness in Silver and Gold is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.operators.metrics import GOLD_SCHEMA
from lakeline.operators.typing import SILVER_COLUMNS, SILVER_SCHEMA
from lakeline.plans.medallion import (
    BRONZE_TABLE,
    GOLD_TABLE,
    LAYER_COMMENTS,
    SILVER_TABLE,
    land,
    raw_deliveries,
    validate,
)
from lakeline.plans.upserts import refresh_gold_days
from lakeline.sources import Lakehouse
from lakeline.sources.buckets import add_by_key, fold_by_key, store_by_key
from lakeline.sources.payload import extract
from lakeline.plans.app_feed import event_instant


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can list: the folder itself, or a glob for one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


# ------------------------------------------------------------------ ingest
def ingest_stream(lake: Lakehouse, source: str, table: str = "app_events", name: str = "app_ingest") -> str:
    """Append newly arrived records from ``source`` to a Bronze table of their own.

    The file sink records every committed micro-batch in the table folder's
    metadata log, and the checkpoint records which input files were read, so a
    restart neither loses nor repeats a row.  No batch job writes this table.
    """
    spark = lake.spark
    lake.ensure_layer("bronze", LAYER_COMMENTS["bronze"])
    schema = spark.read.parquet(source).schema
    stream = read_stream(spark, source, schema)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", lake.checkpoint_folder(name))
        .option("path", lake.folder("bronze", table))
        .outputMode("append")
    )
    writer.trigger(availableNow=True).toTable(lake.name("bronze", table)).awaitTermination()
    return lake.name("bronze", table)


def stream_ingest(spark: SparkSession, folder: str, restarts: int = 1) -> DataFrame:
    """Ingest the app feed as a stream, then restart from the checkpoint ``restarts`` times."""
    lake = Lakehouse.fresh(spark)
    source = f"{folder.rstrip('/')}/json_landing.parquet"
    for _ in range(1 + restarts):
        name = ingest_stream(lake, source)
    return spark.table(name)


# ------------------------------------------------------- Silver and Gold
def _landed_bronze(lake: Lakehouse, raw: DataFrame) -> str:
    """Land the raw deliveries in Bronze, each landed file whole in one Bronze file."""
    land(lake, raw.repartition("_file_name"))
    return lake.folder("bronze", BRONZE_TABLE) + "/data"


def silver_stream(lake: Lakehouse, bronze_path: str, with_gold: bool = False,
                  files_per_trigger: int = 4, name: str = "silver_stream") -> None:
    """Keep Silver (and optionally partitioned Gold) current from Bronze files.

    Each micro-batch is validated and added to Silver, where readers count it at
    once; the buckets are rewritten once all have arrived.  With ``with_gold``
    the Gold days that the run's events left or entered are then recomputed and
    only their partitions are swapped, so an event moved to another day or
    region leaves its old group.  Work thus follows the rows that arrived, not
    the number of batches times the size of Silver.
    """
    spark = lake.spark
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    if not lake.exists("silver", SILVER_TABLE):
        store_by_key(lake, spark.createDataFrame([], SILVER_SCHEMA), "silver", SILVER_TABLE)
    if with_gold and not lake.exists("gold", GOLD_TABLE):
        lake.ensure_layer("gold", LAYER_COMMENTS["gold"])
        empty = spark.createDataFrame([], GOLD_SCHEMA)
        lake.replace(empty, "gold", GOLD_TABLE, partition_by=["event_date"])

    def add(batch: DataFrame, batch_id: int) -> None:
        add_by_key(lake, validate(batch).select(*SILVER_COLUMNS), "silver", SILVER_TABLE)

    schema = spark.read.parquet(bronze_path).schema
    stream = read_stream(spark, bronze_path, schema, files_per_trigger)
    _run(
        stream.writeStream.foreachBatch(add).option("checkpointLocation", lake.checkpoint_folder(name))
    )
    if with_gold:
        _fold_with_gold(lake, name)
    else:
        fold_by_key(lake, "silver", SILVER_TABLE)


def _fold_with_gold(lake: Lakehouse, name: str) -> None:
    """Fold the added rows into Silver's buckets and refresh the Gold days that they changed.

    The Silver version that Gold shows is recorded first and forgotten last.  A
    run that follows a stop in between starts from it, so that Gold days which
    events left are still refreshed.
    """
    pending = f"{name}.gold"
    started = lake.recall(pending)
    if started and started["silver"]:
        _refresh_gold(lake, started["silver"])
    known = lake.recall(f"silver.{SILVER_TABLE}")
    if known.get("added"):
        lake.record(pending, {"silver": known})
        fold_by_key(lake, "silver", SILVER_TABLE)
        _refresh_gold(lake, known)
    lake.record(pending, {"silver": None})


def _refresh_gold(lake: Lakehouse, known: dict) -> None:
    """Bring Gold from the buckets of a recorded Silver version to the current Silver."""
    base = known | {"added": []}
    added = lake.read_version(base | {"places": dict(enumerate(known["added"]))})
    refresh_gold_days(lake, lake.read_version(base), lake.snapshot("silver", SILVER_TABLE), added)


def stream_silver_upsert(spark: SparkSession, folder: str, restarts: int = 1) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    path = _landed_bronze(lake, raw_deliveries(spark, folder))
    for _ in range(1 + restarts):
        silver_stream(lake, path)
    return lake.read("silver", SILVER_TABLE)


def stream_gold_metrics(spark: SparkSession, folder: str, restarts: int = 1) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    path = _landed_bronze(lake, raw_deliveries(spark, folder))
    for _ in range(1 + restarts):
        silver_stream(lake, path, with_gold=True, name="gold_stream")
    return lake.read("gold", GOLD_TABLE).select(*GOLD_SCHEMA.fieldNames())


# --------------------------------------------------- event-time windows
def app_window_stream(spark: SparkSession, folder: str, lateness: str = "1 day",
                      files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event-time windows over the app feed, emitted once each window closes.

    A window closes when the watermark (greatest event instant seen minus
    ``lateness``) passes its end; lines arriving after that are not counted,
    which is the lateness bound.  Distinct events per window are estimated
    with HyperLogLog++, the distinct count a streaming aggregate supports.
    """
    lake = Lakehouse.fresh(spark)
    lake.ensure_layer("gold", LAYER_COMMENTS["gold"])
    source = f"{folder.rstrip('/')}/json_landing.parquet"
    schema = spark.read.parquet(source).schema
    lines = extract(read_stream(spark, source, schema, files_per_trigger), keep=("received_at",))
    timed = lines.where(F.col("layout") == "nested").withColumn("event_at", event_instant(F.col("_ts")))
    windows = (
        timed.where(F.col("event_at").isNotNull())
        .withWatermark("event_at", lateness)
        .groupBy(F.window("event_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("event_id", 0.01).alias("approx_events"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "lines",
            "approx_events",
            "last_received_at",
        )
    )
    table = lake.name("gold", "app_hourly_windows")
    (
        windows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", lake.checkpoint_folder("app_windows"))
        .option("path", lake.folder("gold", "app_hourly_windows"))
        .trigger(availableNow=True)
        .toTable(table)
        .awaitTermination()
    )
    return spark.table(table)
