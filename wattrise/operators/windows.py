"""Keyed tumbling event-time averages.

Windows are half-open ``[start, start + size)`` with ``start`` a multiple of the
size counted from 1970-01-01 00:00 UTC, so a reading exactly on a boundary falls
in the later window. Only windows holding at least one reading produce a row;
empty windows are not filled.

Readings are aggregated in each task before the exchange, so a hot household costs
one buffer per window per task, whatever its share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattrise.functions.mean import exact_mean

HOUR_MS = 3_600_000


def size_ms(size: str | int) -> int:
    """Window size in milliseconds from ``"6 hours"``, ``"30 minutes"`` or an int."""
    if isinstance(size, int):
        return size
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    factor = {"hour": HOUR_MS, "minute": 60_000, "second": 1000, "day": 24 * HOUR_MS}[unit]
    return int(amount) * factor


def window_start_ms(time_ms: Column, size: str | int) -> Column:
    """Start of the tumbling window holding ``time_ms``, exact for negative times too."""
    width = size_ms(size)
    return time_ms - F.pmod(time_ms, F.lit(width))


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970 of a timestamp column."""
    return F.unix_millis(ts)


def tumbling_average(
    df: DataFrame,
    keys: Sequence[str] | str = "house_id",
    ts: str = "ts",
    value: str = "power",
    size: str | int = "6 hours",
    aggregate: Column | None = None,
) -> DataFrame:
    """One row per key and non-empty window: ``keys..., window_start, window_end, avg_power``.

    ``aggregate`` is any aggregate expression over the readings of a window, such as
    ``F.max("power")``, to take in place of the exact mean of ``value``.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    width = size_ms(size)
    start_ms = window_start_ms(epoch_ms(F.col(ts)), width)
    staged = df.withColumn("_start_ms", start_ms)
    by = [*key_cols, "_start_ms"]
    if aggregate is None:
        found = exact_mean(staged.select(*by, value), by, value)
    else:
        found = staged.groupBy(*by).agg(aggregate.alias("avg_power"))
    return found.select(
        *key_cols,
        F.timestamp_millis("_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("_start_ms") + F.lit(width)).alias("window_end"),
        "avg_power",
    )


def streaming_average(
    df: DataFrame, keys: Sequence[str], window: Column, value: str = "power", aggregate: Column | None = None
) -> DataFrame:
    """:func:`tumbling_average` on a stream: ``keys..., window, avg_power`` as event-time windows close."""
    if aggregate is None:
        return exact_mean(df, keys, value, window=window)
    return df.groupBy(*keys, window.alias("window")).agg(aggregate.alias("avg_power"))
