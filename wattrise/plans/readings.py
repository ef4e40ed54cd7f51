"""Batch jobs over raw meter readings: event times, quarantine, averages, alerts.

Each public function taking ``(spark, tables_dir)`` reads the ``meter_readings``
table from that folder and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrise.operators.patterns import match_steps, rising_alerts, rising_matches
from wattrise.operators.readings import reading_quarantine as quarantine_rows
from wattrise.operators.readings import with_event_time
from wattrise.operators.windows import tumbling_average
from wattrise.session import ensure_utc, scratch_root
from wattrise.sinks.files import write_and_read
from wattrise.sources.tables import read_readings

WINDOW = "6 hours"


def valid_readings(readings: DataFrame) -> DataFrame:
    """``house_id, ts, power`` for readings with key, time and power present."""
    return with_event_time(readings, "house_id", "event_ms", "power", "ts")


def household_averages(readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """6-hour tumbling IEEE means per household over valid readings."""
    return tumbling_average(valid_readings(readings), "house_id", "ts", "power", size)


def alert_job(
    spark: SparkSession,
    readings: DataFrame,
    out_dir: str,
    partitions: int | None = None,
    size: str = WINDOW,
) -> DataFrame:
    """The main batch job: readings to window averages to rising-average alerts.

    Writes ``out_dir/averages`` and ``out_dir/alerts`` and returns the alerts.
    ``partitions`` is the job's parallelism: it sets the partition count of the
    averages table and of the per-household exchange. The exact mean makes the
    result identical for any value.
    """
    ensure_utc(spark)
    averages = write_and_read(
        spark, household_averages(readings, size), f"{out_dir}/averages", partitions
    )
    alerts = rising_alerts(averages, "house_id", partitions=partitions)
    return write_and_read(spark, alerts, f"{out_dir}/alerts")


def reading_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings with their event time (``house_id, ts, power``)."""
    ensure_utc(spark)
    return valid_readings(read_readings(spark, tables_dir))


def reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a null key, time or power, with the first reason."""
    return quarantine_rows(read_readings(spark, tables_dir))


def household_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """6-hour averages per household with window bounds."""
    ensure_utc(spark)
    return household_averages(read_readings(spark, tables_dir))


def rising_average_alerts(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Main batch job over ``meter_readings``; outputs go to a fresh scratch folder."""
    out_dir = scratch_root(spark, "rising_average_alerts")
    return alert_job(spark, read_readings(spark, tables_dir), out_dir, partitions)


def event_readings(events: DataFrame) -> DataFrame:
    """A generic event log (``user_id, ts, value``) viewed as meter readings.

    The user is the household, the event time its reading time and the value its
    power; the time column may be a timestamp with or without time zone.
    """
    return events.select(
        F.col("user_id").alias("house_id"),
        F.unix_millis(F.col("ts").cast("timestamp")).alias("event_ms"),
        F.col("value").alias("power"),
        F.lit(0).cast("long").alias("ingest_ms"),
    )


def events_rising_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job over a generic ``events`` table of per-user values."""
    ensure_utc(spark)
    out_dir = scratch_root(spark, "events_rising_alerts")
    events = spark.read.parquet(f"{tables_dir.rstrip('/')}/events.parquet").select("user_id", "ts", "value")
    return alert_job(spark, event_readings(events), out_dir)


def household_match_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rising match of the main job with all four of its windows.

    The alert keeps only the last window of a match; this lists the whole match
    (start and average of each step), so an analyst can see the run that fired.
    """
    ensure_utc(spark)
    return match_steps(rising_matches(household_averages(read_readings(spark, tables_dir))), "house_id")


#: IEEE mean per household and 6-hour window over usable readings, in DuckDB SQL.
HOUSEHOLD_WINDOW_AVERAGES_SQL = """
WITH usable AS (
  SELECT house_id, power, event_ms - (((event_ms % 21600000) + 21600000) % 21600000) AS start_ms
  FROM meter_readings
  WHERE house_id IS NOT NULL AND event_ms IS NOT NULL AND power IS NOT NULL
)
SELECT house_id,
       epoch_ms(start_ms) AS window_start,
       epoch_ms(start_ms + 21600000) AS window_end,
       CASE WHEN count_if(isnan(power)) > 0
              OR (count_if(power = 'inf'::DOUBLE) > 0 AND count_if(power = '-inf'::DOUBLE) > 0)
            THEN 'nan'::DOUBLE
            WHEN count_if(power = 'inf'::DOUBLE) > 0 THEN 'inf'::DOUBLE
            WHEN count_if(power = '-inf'::DOUBLE) > 0 THEN '-inf'::DOUBLE
            ELSE fsum(power) / count(power) END AS avg_power
FROM usable
GROUP BY house_id, start_ms
"""

#: Rising-average alerts over the household averages above, in DuckDB SQL.
RISING_AVERAGE_ALERTS_SQL = f"""
WITH averages AS ({HOUSEHOLD_WINDOW_AVERAGES_SQL}),
steps AS (
  SELECT *,
         lag(avg_power, 3) OVER w AS a1,
         lag(avg_power, 2) OVER w AS a2,
         lag(avg_power, 1) OVER w AS a3
  FROM averages
  WINDOW w AS (PARTITION BY house_id ORDER BY window_start)
)
SELECT house_id, avg_power AS power, window_start, window_end
FROM steps
WHERE NOT isnan(a1) AND NOT isnan(a2) AND NOT isnan(a3) AND NOT isnan(avg_power)
  AND 0 < a1 AND a1 < a2 AND a2 < a3 AND a3 < avg_power
"""

#: Usable readings with event time, in DuckDB SQL.
READING_EVENT_TIMES_SQL = """
SELECT house_id, epoch_ms(event_ms) AS ts, power FROM meter_readings
WHERE house_id IS NOT NULL AND event_ms IS NOT NULL AND power IS NOT NULL
"""

#: Unusable readings with the first reason, in DuckDB SQL.
READING_QUARANTINE_SQL = """
SELECT house_id, event_ms, power, ingest_ms,
       CASE WHEN house_id IS NULL THEN 'null_house_id'
            WHEN event_ms IS NULL THEN 'null_event_ms'
            ELSE 'null_power' END AS reason
FROM meter_readings
WHERE house_id IS NULL OR event_ms IS NULL OR power IS NULL
"""

#: Every rising match with its four windows over the household averages, in DuckDB SQL.
HOUSEHOLD_MATCH_STEPS_SQL = f"""
WITH averages AS ({HOUSEHOLD_WINDOW_AVERAGES_SQL}),
steps AS (
  SELECT *,
         lag(avg_power, 3) OVER w AS a1, lag(avg_power, 2) OVER w AS a2, lag(avg_power, 1) OVER w AS a3,
         lag(window_start, 3) OVER w AS s1, lag(window_start, 2) OVER w AS s2, lag(window_start, 1) OVER w AS s3
  FROM averages
  WINDOW w AS (PARTITION BY house_id ORDER BY window_start)
)
SELECT house_id, s1 AS first_start, a1 AS first_avg, s2 AS second_start, a2 AS second_avg,
       s3 AS third_start, a3 AS third_avg, window_start AS fourth_start, avg_power AS fourth_avg
FROM steps
WHERE NOT isnan(a1) AND NOT isnan(a2) AND NOT isnan(a3) AND NOT isnan(avg_power)
  AND 0 < a1 AND a1 < a2 AND a2 < a3 AND a3 < avg_power
"""

#: Rising-average alerts over the events table (user as household, value as power), in DuckDB SQL.
EVENTS_RISING_ALERTS_SQL = """
WITH averages AS (
  SELECT user_id AS house_id,
         time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMP '1970-01-01') AS window_start,
         fsum(value) / count(value) AS avg_power
  FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
  GROUP BY 1, 2
), steps AS (
  SELECT *, lag(avg_power, 3) OVER w AS a1, lag(avg_power, 2) OVER w AS a2, lag(avg_power, 1) OVER w AS a3
  FROM averages WINDOW w AS (PARTITION BY house_id ORDER BY window_start)
)
SELECT house_id, avg_power AS power, window_start, window_start + INTERVAL 6 HOUR AS window_end
FROM steps
WHERE NOT isnan(a1) AND NOT isnan(a2) AND NOT isnan(a3) AND NOT isnan(avg_power)
  AND 0 < a1 AND a1 < a2 AND a2 < a3 AND a3 < avg_power
"""
