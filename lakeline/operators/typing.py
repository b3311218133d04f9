"""Typing and validation of raw deliveries.

Bronze keeps every payload field as text.  Typing converts each field with the
parsers in :mod:`lakeline.functions`; a value that does not convert becomes
null instead of failing the job, and validation then decides which nulls a row
may carry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.functions import normalize_code, parse_date, parse_decimal, parse_long

PAYLOAD_COLUMNS = ("event_id", "event_date", "amount_str", "region_code")
LINEAGE_COLUMNS = ("_ingested_at", "_source")
BRONZE_COLUMNS = PAYLOAD_COLUMNS + ("channel", "_ingested_at", "_source", "_file_name")

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("region_code", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source", T.StringType()),
    ]
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.fieldNames())

# How each Silver field is derived from the raw text columns.
FIELD_SPEC = {
    "event_id": ("event_id", parse_long),
    "event_date": ("event_date", parse_date),
    "amount": ("amount_str", parse_decimal),
    "region_code": ("region_code", normalize_code),
}


def typed_columns(spec: dict = FIELD_SPEC) -> list[Column]:
    return [fn(F.col(src)).alias(name) for name, (src, fn) in spec.items()]


def typed_projection(raw: DataFrame, spec: dict = FIELD_SPEC) -> DataFrame:
    """Convert the payload to typed fields, keep lineage, drop every other column.

    One output row per input row; failed conversions are null.
    """
    return raw.select(*typed_columns(spec), *LINEAGE_COLUMNS)


def all_present(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def require(df: DataFrame, columns: Sequence[str] = ("event_id", "event_date")) -> DataFrame:
    """Keep rows whose ``columns`` are all non-null; other columns may be null.

    Applied after typing it drops unparseable keys and dates; applied to raw
    text it only drops missing ones.
    """
    return df.where(all_present(columns))


def reject_reason() -> Column:
    """Which validation a raw row fails: 'event_id', else 'event_date', else null."""
    return (
        F.when(parse_long("event_id").isNull(), F.lit("event_id"))
        .when(parse_date("event_date").isNull(), F.lit("event_date"))
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """The raw rows, unchanged, that validation drops, with the field that failed."""
    return raw.withColumn("reject_reason", reject_reason()).where(F.col("reject_reason").isNotNull())


# Reference SQL (DuckDB dialect) for the typing rules above, used by the tests to
# check the Spark jobs against an independent engine.  Regular expressions guard
# every cast, because DuckDB's own casts accept more text than the rules allow.
def id_sql(c: str = "event_id") -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') "
        rf"THEN try_cast(regexp_extract({c}, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def date_sql(c: str = "event_date") -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
    )


def amount_sql(c: str = "amount_str") -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') "
        rf"THEN try_cast(trim({c}) AS DECIMAL(18,2)) END"
    )


def region_sql(c: str = "region_code") -> str:
    return f"trim(upper({c}), ' ')"


TYPED_DELIVERIES_SQL = f"""
SELECT
  {id_sql()} AS event_id,
  {date_sql()} AS event_date,
  {amount_sql()} AS amount,
  {region_sql()} AS region_code,
  _ingested_at,
  _source
FROM raw_deliveries
"""
