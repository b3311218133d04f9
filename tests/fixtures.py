"""Small hand-made inputs with known results."""

import datetime as dt

from lakeline.operators.typing import SILVER_SCHEMA

RAW_DDL = "event_id string, event_date string, amount_str string, region_code string"
BRONZE_DDL = RAW_DDL + ", _ingested_at timestamp, _source string"

# A batch with a repeated row, a spelling to fold, a missing amount and a key to reject.
SAMPLE = [
    ("71", "2023-05-02", "12.40", "north"),
    ("71", "2023-05-02", "12.40", "north"),
    ("72", "2023-05-02", "7.60", " NORTH "),
    ("73", "2023-05-09", None, "SOUTH"),
    ("n/a", "2023-05-09", "3.00", "SOUTH"),
]

T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)
T3 = dt.datetime(2024, 2, 3, tzinfo=dt.timezone.utc)

# Dirty deliveries in two batches (batch 2 lands later).
DIRTY = [
    ("10", "2023-03-06", "1.00", "north", T1, "b1"),
    ("10", "2023-03-06", "2.00", " north ", T2, "b2"),
    ("11", "2023-03-06", "1.005", "North", T1, "b1"),
    ("11", "junk", "9.00", "north", T2, "b2"),
    ("12", "2023-03-06", "n/a", "NORTH", T1, "b1"),
    ("13", "2023-03-07", "5.00", None, T1, "b1"),
    ("14", "2023-03-12", "n/a", "south", T1, "b1"),
    ("15", "2023-03-07", "3.00", "east", T1, "b1"),
    ("015", "2023-03-07", "4.00", "east", T2, "b2"),
    (None, "2023-03-07", "1.00", "east", T1, "b1"),
    ("x", "2023-03-07", "1.00", "east", T1, "b1"),
    ("16.9", "2023-03-07", "-1.00", "east", T1, "b1"),
]


def silver_rows(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)
