"""The batch chain: land raw deliveries in Bronze, rebuild Silver, rebuild Gold.

Table names follow the layer layout ``<namespace>_<layer>.<table>``:
Bronze ``raw_events``, Silver ``events_validated``, Gold ``daily_region_metrics``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions import utc_text
from lakeline.operators.dedup import keep_latest, keep_latest_sql
from lakeline.operators.metrics import GOLD_KEYS, daily_metrics, daily_metrics_sql, sorted_report
from lakeline.operators.typing import (
    TYPED_DELIVERIES_SQL,
    PAYLOAD_COLUMNS,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    require,
    typed_projection,
)
from lakeline.sources import Lakehouse, read_input

BRONZE_TABLE = "raw_events"
SILVER_TABLE = "events_validated"
GOLD_TABLE = "daily_region_metrics"

LAYER_COMMENTS = {
    "bronze": "raw deliveries as landed, with lineage",
    "silver": "typed, validated, latest delivery per event",
    "gold": "daily metrics per region",
}


def raw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "raw_deliveries")


# ---------------------------------------------------------------- pure steps
def stamp(df: DataFrame, source: str, at: datetime | Column | None = None) -> DataFrame:
    """Add ``_ingested_at`` and ``_source`` to every row of a raw batch.

    Without ``at`` every row of the query gets the same current instant.
    """
    if at is None:
        instant = F.current_timestamp()
    elif isinstance(at, Column):
        instant = at
    else:
        instant = F.lit(at).cast("timestamp")
    return df.withColumns({"_ingested_at": instant, "_source": F.lit(source)})


def as_raw(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column as text, rows and repeats intact; nulls stay null.

    Decimals keep their scale as plain digits, dates render as yyyy-MM-dd and
    instants as UTC ``yyyy-MM-dd HH:mm:ss``, so typing the text back returns the
    original values.
    """
    out = []
    for field in df.schema.fields:
        if columns is not None and field.name not in columns:
            continue
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "timestamp":
            text = utc_text(c)
        else:
            text = c.cast("string")
        out.append(text.alias(field.name))
    return df.select(*out)


def validate(bronze: DataFrame) -> DataFrame:
    """Silver rows from Bronze rows: type, require key and date, keep the latest per key."""
    return keep_latest(require(typed_projection(bronze)))


# ------------------------------------------------------------ table writers
def land(lake: Lakehouse, batch: DataFrame, evolve: bool = False) -> str:
    """Append one batch to Bronze, creating the layer and table on first write."""
    lake.ensure_layer("bronze", LAYER_COMMENTS["bronze"])
    return lake.append(batch, "bronze", BRONZE_TABLE, evolve=evolve)


def rebuild_silver(lake: Lakehouse, bronze: DataFrame) -> str:
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    return lake.replace(validate(bronze).select(*SILVER_COLUMNS), "silver", SILVER_TABLE)


def rebuild_gold(lake: Lakehouse, silver: DataFrame, table: str = GOLD_TABLE) -> str:
    lake.ensure_layer("gold", LAYER_COMMENTS["gold"])
    return lake.replace(daily_metrics(silver), "gold", table)


def silver_gold(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    rebuild_silver(lake, bronze)
    rebuild_gold(lake, lake.read("silver", SILVER_TABLE))
    return lake.read("gold", GOLD_TABLE)


# -------------------------------------------------------------------- jobs
def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw_deliveries as one batch in a new Bronze table, unchanged."""
    lake = Lakehouse.fresh(spark)
    land(lake, raw_deliveries(spark, folder))
    return lake.read("bronze", BRONZE_TABLE)


def schema_evolution_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append a batch without ``channel``, then one that brings it.

    The second append adds the column to the table; rows of the first batch
    read it as null and none of their files is rewritten.
    """
    raw = raw_deliveries(spark, folder)
    cut = F.lit("2024-06-01 00:00:00+00:00").cast("timestamp")
    lake = Lakehouse.fresh(spark)
    land(lake, raw.where(F.col("_ingested_at") < cut).drop("channel"))
    land(lake, raw.where(F.col("_ingested_at") >= cut), evolve=True)
    return lake.read("bronze", BRONZE_TABLE)


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp the payload of raw_deliveries as a replayed batch."""
    batch = raw_deliveries(spark, folder).select(*PAYLOAD_COLUMNS)
    return stamp(batch, "replay_batch", datetime(2025, 1, 1, tzinfo=timezone.utc))


def raw_source(spark: SparkSession, folder: str) -> DataFrame:
    """Present the published Silver snapshot as an all-text raw feed."""
    return as_raw(read_input(spark, folder, "silver_snapshot"))


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver from the whole Bronze table."""
    lake = Lakehouse.fresh(spark)
    rebuild_silver(lake, raw_deliveries(spark, folder))
    return lake.read("silver", SILVER_TABLE)


def gold_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver, then Gold from it."""
    lake = Lakehouse.fresh(spark)
    return silver_gold(lake, raw_deliveries(spark, folder))


def silver_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` Silver rows by key, after a rebuild."""
    lake = Lakehouse.fresh(spark)
    rebuild_silver(lake, raw_deliveries(spark, folder))
    return lake.read("silver", SILVER_TABLE).orderBy("event_id").limit(n)


def silver_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a Silver table holding the snapshot to empty with the declared schema."""
    lake = Lakehouse.fresh(spark)
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    lake.replace(read_input(spark, folder, "silver_snapshot"), "silver", SILVER_TABLE)
    lake.reset("silver", SILVER_TABLE, SILVER_SCHEMA)
    return lake.read("silver", SILVER_TABLE)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write Gold from the snapshot, then overwrite it with Gold from Bronze."""
    lake = Lakehouse.fresh(spark)
    rebuild_gold(lake, read_input(spark, folder, "silver_snapshot"))
    return silver_gold(lake, raw_deliveries(spark, folder))


def gold_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as analysts see it: day, then region, null region first, numbered."""
    return sorted_report(gold_daily_metrics(spark, folder), GOLD_KEYS)


def gold_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The region dimension of Gold, published as a table."""
    lake = Lakehouse.fresh(spark)
    gold = silver_gold(lake, raw_deliveries(spark, folder))
    dim = gold.groupBy("region_code").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )
    lake.replace(dim, "gold", "dim_region")
    return lake.read("gold", "dim_region")


def gold_region_report(spark: SparkSession, folder: str) -> DataFrame:
    """A reporting view of Gold joined to the region reference."""
    lake = Lakehouse.fresh(spark)
    silver_gold(lake, raw_deliveries(spark, folder))
    lake.ensure_layer("gold")
    lake.replace(read_input(spark, folder, "region_codes"), "gold", "ref_region_codes")
    gold = lake.name("gold", GOLD_TABLE)
    ref = lake.name("gold", "ref_region_codes")
    view = lake.publish_view(
        "gold",
        "region_report",
        f"""SELECT g.event_date, g.region_code, r.region_name, r.country_code, r.currency,
                   g.event_count, g.total_amount, g.avg_amount
            FROM {gold} g LEFT JOIN {ref} r ON g.region_code = r.region_code""",
    )
    return spark.table(view)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, each equally often, found in one pass over both."""
    both = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1))).repartition(*a.columns)
    return both.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def bronze_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain, land the same batch again and rerun the chain; compare each layer with the first run.

    Landing only adds rows to Bronze, so Bronze is as before exactly if it has as many rows.
    """
    raw = raw_deliveries(spark, folder)
    lake = Lakehouse.fresh(spark)

    def run() -> None:
        land(lake, raw)
        silver_gold(lake, lake.read("bronze", BRONZE_TABLE))

    run()
    landed = lake.read("bronze", BRONZE_TABLE).count()
    single = {table: lake.snapshot(layer, table) for layer, table in (("silver", SILVER_TABLE), ("gold", GOLD_TABLE))}
    run()
    count = lake.read("bronze", BRONZE_TABLE).count()
    rows = [("bronze", count, count == landed)]
    for layer, table in (("silver", SILVER_TABLE), ("gold", GOLD_TABLE)):
        again = lake.read(layer, table)
        rows.append((layer, again.count(), same_rows(single[table], again)))
    return spark.createDataFrame(rows, "layer string, row_count bigint, same_as_single_run boolean")


# Reference SQL (DuckDB) over the input tables, used by the tests.
SILVER_REBUILD_SQL = keep_latest_sql(
    f"SELECT * FROM ({TYPED_DELIVERIES_SQL}) WHERE event_id IS NOT NULL AND event_date IS NOT NULL"
)
GOLD_DAILY_METRICS_SQL = daily_metrics_sql(SILVER_REBUILD_SQL)
GOLD_DIMENSION_SQL = f"""
SELECT region_code, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS days
FROM ({GOLD_DAILY_METRICS_SQL}) GROUP BY region_code
"""
GOLD_REGION_REPORT_SQL = f"""
SELECT g.event_date, g.region_code, r.region_name, r.country_code, r.currency,
       g.event_count, g.total_amount, g.avg_amount
FROM ({GOLD_DAILY_METRICS_SQL}) g LEFT JOIN region_codes r ON g.region_code = r.region_code
"""
GOLD_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY event_date ASC NULLS FIRST, region_code ASC NULLS FIRST) AS position, *
FROM ({GOLD_DAILY_METRICS_SQL})
"""
SILVER_PREVIEW_SQL = f"SELECT * FROM ({SILVER_REBUILD_SQL}) ORDER BY event_id LIMIT 20"
BRONZE_APPEND_SQL = "SELECT * FROM raw_deliveries"
SCHEMA_EVOLUTION_APPEND_SQL = """
SELECT event_id, event_date, amount_str, region_code, _ingested_at, _source, _file_name,
       CASE WHEN _ingested_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' THEN channel END AS channel
FROM raw_deliveries
"""
LINEAGE_STAMP_SQL = """
SELECT event_id, event_date, amount_str, region_code,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _ingested_at, 'replay_batch' AS _source
FROM raw_deliveries
"""
RAW_SOURCE_SQL = """
SELECT CAST(event_id AS VARCHAR) AS event_id, strftime(event_date, '%Y-%m-%d') AS event_date,
       CAST(amount AS VARCHAR) AS amount, region_code,
       strftime(timezone('UTC', _ingested_at), '%Y-%m-%d %H:%M:%S') AS _ingested_at, _source
FROM silver_snapshot
"""
TABLE_OVERWRITE_SQL = GOLD_DAILY_METRICS_SQL
