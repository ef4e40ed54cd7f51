"""UTC time labels and the project's four record layouts as column expressions.

Layouts, as the metering jobs print their records:

- reading: ``EMeterEvent [houseId=H, timestamp=T, power=P]``
- integer reading: ``Event [id=I, power=W, timestamp=T]``
- window average: ``OperationContext [key=K, windowStart=S, windowEnd=E, averagePower=P]``
- alert: ``IncreasingAverageAlert [key=K, power=P, windowStart=S, windowEnd=E]``

Times are UTC ``yyyy-MM-dd HH:mm:ss`` with milliseconds dropped; integers are
decimal; doubles are Java ``Double.toString`` text (:mod:`wattrise.functions.javatext`).
The labels need a UTC session, which every job sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattrise.functions.javatext import java_double

#: Time label pattern: 24-hour clock, zero-padded, no fraction of a second.
LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_label(ts: str | Column) -> Column:
    """A timestamp as UTC ``yyyy-MM-dd HH:mm:ss``; the fraction of a second is cut."""
    return F.date_format(_c(ts), LABEL_PATTERN)


def reading_line(house_id: str | Column, ts: str | Column, power: str | Column) -> Column:
    return F.concat(
        F.lit("EMeterEvent [houseId="),
        _c(house_id).cast("string"),
        F.lit(", timestamp="),
        utc_label(ts),
        F.lit(", power="),
        java_double(power),
        F.lit("]"),
    )


def tick_line(meter_id: str | Column, power: str | Column, ts: str | Column) -> Column:
    return F.concat(
        F.lit("Event [id="),
        _c(meter_id).cast("string"),
        F.lit(", power="),
        _c(power).cast("string"),
        F.lit(", timestamp="),
        utc_label(ts),
        F.lit("]"),
    )


def average_line(
    key: str | Column, start: str | Column, end: str | Column, avg: str | Column
) -> Column:
    return F.concat(
        F.lit("OperationContext [key="),
        _c(key).cast("string"),
        F.lit(", windowStart="),
        utc_label(start),
        F.lit(", windowEnd="),
        utc_label(end),
        F.lit(", averagePower="),
        java_double(avg),
        F.lit("]"),
    )


def alert_line(
    key: str | Column, power: str | Column, start: str | Column, end: str | Column
) -> Column:
    return F.concat(
        F.lit("IncreasingAverageAlert [key="),
        _c(key).cast("string"),
        F.lit(", power="),
        java_double(power),
        F.lit(", windowStart="),
        utc_label(start),
        F.lit(", windowEnd="),
        utc_label(end),
        F.lit("]"),
    )
