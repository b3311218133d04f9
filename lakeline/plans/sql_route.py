"""The SQL route to Silver: filter and rank raw text first, type afterwards, merge.

It differs from the notebook route (:mod:`lakeline.plans.medallion`) on dirty
data: ranking happens on the raw key text, so ``15`` and ``015`` stay apart, an
unparseable key or a newer delivery with an unparseable date survives with
nulls.  Both routes are kept so the difference can be reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.operators.dedup import keep_latest, keep_latest_sql
from lakeline.operators.metrics import daily_metrics, daily_metrics_sql
from lakeline.operators.typing import (
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    TYPED_DELIVERIES_SQL,
    require,
    typed_columns,
)
from lakeline.operators.upsert import upsert_newer
from lakeline.plans.medallion import (
    GOLD_TABLE,
    LAYER_COMMENTS,
    SILVER_REBUILD_SQL,
    SILVER_TABLE,
    raw_deliveries,
    silver_rebuild,
)
from lakeline.sources import Lakehouse

RAW_TIEBREAK = ("event_date", "amount_str", "region_code", "_source")

# The SQL route as Spark SQL: filter raw text, rank per raw key (a subquery in
# place of QUALIFY), then type the survivors.  The typing expressions are the
# ones lakeline.functions builds, written out for SQL users.  Braces are
# avoided in the text because named DataFrames are filled in with str.format.
RANKED_RAW_SPARK_SQL = r"""
SELECT event_id AS event_id_raw,
       try_cast(regexp_extract(event_id, R'^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$', 1) AS BIGINT) AS event_id,
       CASE WHEN event_date RLIKE R'^[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]\z' THEN try_cast(event_date AS DATE) END AS event_date,
       try_cast(regexp_extract(amount_str, R'^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1)
                AS DECIMAL(18,2)) AS amount,
       trim(upper(region_code)) AS region_code,
       _ingested_at,
       _source
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY event_id
           ORDER BY _ingested_at DESC NULLS LAST, event_date DESC NULLS LAST, amount_str DESC NULLS LAST,
                    region_code DESC NULLS LAST, _source DESC NULLS LAST) AS _rank
  FROM {bronze}
  WHERE event_id IS NOT NULL AND event_date IS NOT NULL)
WHERE _rank = 1
"""

GOLD_SPARK_SQL = """
SELECT event_date, region_code, COUNT(*) AS event_count, SUM(amount) AS total_amount, AVG(amount) AS avg_amount
FROM {silver}
GROUP BY event_date, region_code
"""


def latest_raw(raw: DataFrame) -> DataFrame:
    """Latest delivery per exact raw key text among rows with key and date text."""
    return raw.sparkSession.sql(RANKED_RAW_SPARK_SQL, bronze=raw)


def merge_built_silver(lake: Lakehouse, raw: DataFrame) -> str:
    """Reset Silver to empty, then merge the ranked, typed rows into it.

    The ranked rows are written once, as the merge reads them several times.
    """
    lake.ensure_layer("silver", LAYER_COMMENTS["silver"])
    lake.reset("silver", SILVER_TABLE, SILVER_SCHEMA)
    lake.replace(latest_raw(raw).select(*SILVER_COLUMNS), "silver", f"{SILVER_TABLE}_incoming")
    merged = upsert_newer(lake.read("silver", SILVER_TABLE), lake.snapshot("silver", f"{SILVER_TABLE}_incoming"))
    return lake.replace(merged, "silver", SILVER_TABLE)


def silver_merge_sql(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lakehouse.fresh(spark)
    merge_built_silver(lake, raw_deliveries(spark, folder))
    return lake.read("silver", SILVER_TABLE)


def keep_latest_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The survivor per raw key text, with the raw key and its typed fields."""
    return latest_raw(raw_deliveries(spark, folder))


def sql_route_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge-built Silver, then Gold created or replaced from it."""
    lake = Lakehouse.fresh(spark)
    merge_built_silver(lake, raw_deliveries(spark, folder))
    lake.ensure_layer("gold", LAYER_COMMENTS["gold"])
    lake.replace_as("gold", GOLD_TABLE, GOLD_SPARK_SQL, silver=lake.read("silver", SILVER_TABLE))
    return lake.read("gold", GOLD_TABLE)


def silver_route_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows only one route holds (multiset difference both ways)."""
    notebook = silver_rebuild(spark, folder).select(*SILVER_COLUMNS)
    sql = silver_merge_sql(spark, folder).select(*SILVER_COLUMNS)
    return (
        notebook.exceptAll(sql).select(F.lit("notebook").alias("side"), "*")
        .unionByName(sql.exceptAll(notebook).select(F.lit("sql").alias("side"), "*"))
    )


_RANKED_RAW_SQL = keep_latest_sql(
    "SELECT * FROM raw_deliveries WHERE event_id IS NOT NULL AND event_date IS NOT NULL",
    tiebreak=RAW_TIEBREAK,
)
SILVER_MERGE_SQL_SQL = TYPED_DELIVERIES_SQL.replace("FROM raw_deliveries", f"FROM ({_RANKED_RAW_SQL})")
KEEP_LATEST_RAW_SQL = TYPED_DELIVERIES_SQL.replace(
    "SELECT\n", "SELECT\n  event_id AS event_id_raw,\n", 1
).replace("FROM raw_deliveries", f"FROM ({_RANKED_RAW_SQL})")
SQL_ROUTE_REFRESH_SQL = daily_metrics_sql(SILVER_MERGE_SQL_SQL)
SILVER_ROUTE_DIFF_SQL = f"""
SELECT 'notebook' AS side, * FROM (SELECT * FROM ({SILVER_REBUILD_SQL}) EXCEPT ALL SELECT * FROM ({SILVER_MERGE_SQL_SQL}))
UNION ALL
SELECT 'sql' AS side, * FROM (SELECT * FROM ({SILVER_MERGE_SQL_SQL}) EXCEPT ALL SELECT * FROM ({SILVER_REBUILD_SQL}))
"""
