"""The app feed's drifting JSON payload.

Two layouts arrive: a flat one with every field as text, and a nested one with
a numeric id, an ISO instant, an amount object, device details and tags.  The
top level is read with every field as text, and the amount, device and tags are
read from their own text, so a field of another type is null by itself and costs
the line nothing else.  A body that is not one JSON object, such as a truncated
line or one with text behind the object, is marked ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = (
    "event_id string, event_date string, amount_str string, region_code string, "
    "id string, ts string, amount string, region string, device string, tags string, _corrupt string"
)
_SPACE = " \t\r\n"


def _has_key(body: Column, key: str) -> Column:
    """Whether the body's top-level object has ``key``, even with a null value."""
    return F.try_variant_get(F.try_parse_json(body), f"$.{key}", "variant").isNotNull()


def layout(body: Column, parsed: Column) -> Column:
    """'nested' for an object with key id, 'flat' for one with event_id, else 'invalid'."""
    whole = F.rtrim(body, F.lit(_SPACE)).endswith("}") & F.ltrim(body, F.lit(_SPACE)).startswith("{")
    valid = parsed.isNotNull() & parsed["_corrupt"].isNull() & whole
    return (
        F.when(F.coalesce(~valid, F.lit(True)), F.lit("invalid"))
        .when(parsed["id"].isNotNull() | _has_key(body, "id"), F.lit("nested"))
        .when(parsed["event_id"].isNotNull() | _has_key(body, "event_id"), F.lit("flat"))
        .otherwise(F.lit("invalid"))
    )


def parse_body(body: Column) -> Column:
    return F.from_json(body, PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})


def _part(text: Column, opening: str, schema: str) -> Column:
    """A nested value from its own text, null if it is of another type."""
    return F.when(text.startswith(opening), F.from_json(text, schema))


def extract(df: DataFrame, column: str = "body", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Typed-ready text fields of both layouts, plus the layout of each row."""
    p = F.col("_p")
    nested = F.col("layout") == "nested"
    flat = F.col("layout") == "flat"
    return (
        df.withColumn("_p", parse_body(F.col(column)))
        .withColumn("layout", layout(F.col(column), p))
        .withColumn("_amount", _part(p["amount"], "{", "value string, currency string"))
        .withColumn("_device", _part(p["device"], "{", "os string, app_version string"))
        .select(
            *keep,
            "layout",
            F.when(nested, p["id"]).when(flat, p["event_id"]).alias("event_id"),
            F.when(nested, F.substring(p["ts"], 1, 10)).when(flat, p["event_date"]).alias("event_date"),
            F.when(nested, F.col("_amount.value")).when(flat, p["amount_str"]).alias("amount_str"),
            F.when(nested, F.col("_amount.currency")).alias("currency"),
            F.when(nested, p["region"]).when(flat, p["region_code"]).alias("region_code"),
            F.when(nested, F.col("_device.os")).alias("device_os"),
            F.when(nested, F.col("_device.app_version")).alias("app_version"),
            F.when(nested, _part(p["tags"], "[", "array<string>")).alias("tags"),
            F.when(nested, p["ts"]).alias("_ts"),
        )
    )


LAYOUT_SQL = """CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid'
     WHEN json_exists(body, '$.id') THEN 'nested'
     WHEN json_exists(body, '$.event_id') THEN 'flat' ELSE 'invalid' END"""
