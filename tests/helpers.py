"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc
DAY = dt.datetime(2018, 1, 1, tzinfo=UTC)


def at(hours: float, day: dt.datetime = DAY) -> dt.datetime:
    return day + dt.timedelta(hours=hours)


def ms(when: dt.datetime) -> int:
    return int(when.timestamp() * 1000)


READINGS = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("power", T.DoubleType()),
        T.StructField("ingest_ms", T.LongType()),
    ]
)

AVERAGES = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_power", T.DoubleType()),
    ]
)


def averages_rows(key: int, slots: list) -> list[tuple]:
    """One 6-hour average per non-empty slot (``None`` marks an empty slot)."""
    rows = []
    for slot, value in enumerate(slots):
        if value is None:
            continue
        start = at(6 * slot)
        rows.append((key, start, start + dt.timedelta(hours=6), float(value)))
    return rows
