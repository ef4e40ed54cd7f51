"""Event-time assignment and quarantine of raw readings.

A reading is usable when its key, time and value are all present. Usable rows get
an event-time column taken from their epoch-millisecond field; the others are set
aside with the first reason that applies, so that every input row is accounted
for exactly once. NaN, infinite, zero and negative values are kept: they are data,
not damage, and the window average decides what they mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(col: str | Column) -> Column:
    """Milliseconds since 1970-01-01 UTC as a timestamp, exact to the millisecond."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def usable(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows whose required columns are all non-null."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return df.where(cond)


def with_event_time(
    df: DataFrame,
    key: str = "house_id",
    time_ms: str = "event_ms",
    value: str = "power",
    ts: str = "ts",
) -> DataFrame:
    """Usable readings as ``key, ts, value`` with ``ts`` read from epoch milliseconds.

    Repeated rows stay repeated; nothing is de-duplicated. The null test is a
    plain filter, so Parquet receives it as ``IsNotNull`` pushdown.
    """
    return usable(df, [key, time_ms, value]).select(
        F.col(key), epoch_ms_to_timestamp(time_ms).alias(ts), F.col(value)
    )


def quarantine(df: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows that fail any null check, with the reason of the first failing check.

    ``checks`` lists ``(column, reason)`` in priority order. All input columns are
    kept unchanged and a ``reason`` column is appended.
    """
    reason = None
    for name, label in checks:
        cond = F.col(name).isNull()
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    bad = F.lit(False)
    for name, _ in checks:
        bad = bad | F.col(name).isNull()
    return df.where(bad).withColumn("reason", reason)


READING_CHECKS = [
    ("house_id", "null_house_id"),
    ("event_ms", "null_event_ms"),
    ("power", "null_power"),
]


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """Raw readings the reading jobs cannot use, with ``reason``."""
    return quarantine(readings, READING_CHECKS)
