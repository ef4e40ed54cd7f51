"""Batch jobs over integer ticks from older meters (``meter_ticks``).

Ticks carry an int meter key, int watts and an epoch-millisecond time. Window
averages over ticks are exact integer means, so ``2147483647`` overflow markers
count as values without wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattrise.functions.layouts import tick_line
from wattrise.functions.mean import integer_mean
from wattrise.operators.patterns import rising_alerts
from wattrise.operators.readings import with_event_time
from wattrise.operators.windows import tumbling_average
from wattrise.session import ensure_utc
from wattrise.sources.tables import read_ticks


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """``meter_id, ts, power`` for ticks with time and power present."""
    return with_event_time(ticks, "meter_id", "event_ms", "power", "ts")


def tick_averages(ticks: DataFrame, size: str) -> DataFrame:
    return tumbling_average(valid_ticks(ticks), "meter_id", "ts", "power", size, integer_mean("power"))


def tick_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks with time and power present, with their event time."""
    ensure_utc(spark)
    return valid_ticks(read_ticks(spark, tables_dir))


def tick_window_average_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-hour averages per meter as bare values, keys and bounds dropped (a multiset)."""
    ensure_utc(spark)
    return tick_averages(read_ticks(spark, tables_dir), "2 hours").select("avg_power")


def tick_rising_alerts(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Rising-average alerts over 6-hour tick averages per meter."""
    ensure_utc(spark)
    averages = tick_averages(read_ticks(spark, tables_dir), "6 hours")
    return rising_alerts(averages, "meter_id", partitions=partitions)


def tick_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks as ``Event [id=I, power=W, timestamp=T]`` lines."""
    ensure_utc(spark)
    ticks = valid_ticks(read_ticks(spark, tables_dir))
    return ticks.select(tick_line("meter_id", "power", "ts").alias("line"))


def _tick_windows_sql(width_ms: int) -> str:
    return f"""
  SELECT meter_id,
         event_ms - (((event_ms % {width_ms}) + {width_ms}) % {width_ms}) AS start_ms,
         sum(power::BIGINT)::DOUBLE / count(power) AS avg_power
  FROM meter_ticks
  WHERE power IS NOT NULL AND event_ms IS NOT NULL
  GROUP BY ALL"""


#: 2-hour tick averages as bare values, in DuckDB SQL.
TICK_WINDOW_AVERAGE_VALUES_SQL = f"SELECT avg_power FROM ({_tick_windows_sql(7_200_000)})"

#: Rising-average alerts over 6-hour tick averages, in DuckDB SQL.
TICK_RISING_ALERTS_SQL = f"""
WITH averages AS ({_tick_windows_sql(21_600_000)}),
steps AS (
  SELECT *, lag(avg_power, 3) OVER w AS a1, lag(avg_power, 2) OVER w AS a2, lag(avg_power, 1) OVER w AS a3
  FROM averages WINDOW w AS (PARTITION BY meter_id ORDER BY start_ms)
)
SELECT meter_id, avg_power AS power, epoch_ms(start_ms) AS window_start,
       epoch_ms(start_ms + 21600000) AS window_end
FROM steps
WHERE 0 < a1 AND a1 < a2 AND a2 < a3 AND a3 < avg_power
"""

#: Usable ticks with event time, in DuckDB SQL.
TICK_EVENT_TIMES_SQL = """
SELECT meter_id, epoch_ms(event_ms) AS ts, power
FROM meter_ticks WHERE power IS NOT NULL AND event_ms IS NOT NULL
"""

#: Tick report lines, in DuckDB SQL.
TICK_REPORT_LINES_SQL = """
SELECT 'Event [id=' || meter_id || ', power=' || power || ', timestamp='
       || strftime(epoch_ms(event_ms), '%Y-%m-%d %H:%M:%S') || ']' AS line
FROM meter_ticks WHERE power IS NOT NULL AND event_ms IS NOT NULL
"""
