"""Audits of the readings a zero-delay event-time stream drops as late.

The streaming jobs admit readings in arrival order and drop a reading when an
earlier arrival already moved event time past the end of its 6-hour window.
These batch jobs report exactly those readings over a whole table, so the loss
can be audited without replaying the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrise.operators.late import flag_late, window_closings
from wattrise.operators.patterns import rising_alerts
from wattrise.operators.readings import usable
from wattrise.operators.slowest import SOURCE_STATE, flag_late_after, watermark_steps, with_reached
from wattrise.operators.windows import size_ms
from wattrise.plans.readings import HOUSEHOLD_WINDOW_AVERAGES_SQL, RISING_AVERAGE_ALERTS_SQL, household_averages
from wattrise.session import ensure_utc, scratch_root
from wattrise.sinks.files import write_and_read
from wattrise.sources.feed import accepted_frames, parse_frames
from wattrise.plans.feed import FEED_LINE_INGEST_SQL
from wattrise.sources.tables import read_feed, read_readings

WINDOW_MS = size_ms("6 hours")


def late_readings(readings: DataFrame, window_ms: int = WINDOW_MS, carry: int | None = None) -> DataFrame:
    """Usable readings with a ``late`` flag, arrival order given by ``ingest_ms``."""
    rows = usable(readings, ["house_id", "event_ms", "power"])
    return flag_late(rows, "ingest_ms", F.col("event_ms"), window_ms, carry)


def late_frames(frames: DataFrame, window_ms: int = WINDOW_MS, carry: int | None = None) -> DataFrame:
    """Accepted feeder readings with a ``late`` flag, arrival order given by ``received_ms``."""
    return flag_late(frames, "received_ms", F.unix_millis(F.col("ts")), window_ms, carry)


def late_reading_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings a zero-delay stream in ingest order drops as late."""
    flagged = late_readings(read_readings(spark, tables_dir))
    return flagged.where("late").select("house_id", "event_ms", "power", "ingest_ms")


def late_feed_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feeder readings a zero-delay stream in receive order drops as late."""
    ensure_utc(spark)
    frames = accepted_frames(parse_frames(read_feed(spark, tables_dir)))
    return late_frames(frames).where("late").select(
        "line_id", "feeder_id", "received_ms", "house_id", "ts", "power"
    )


def live_alert_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job's alerts beside those over all readings, one row for each window with either.

    ``live_power`` is null where late readings kept the live job from an alert,
    ``full_power`` where their loss caused one. ``raised_ms`` is the arrival that closed
    the live alert's window; null where only the end of the input does.
    """
    ensure_utc(spark)
    out = scratch_root(spark, "live_alert_audit")
    flagged = write_and_read(spark, late_readings(read_readings(spark, tables_dir)), f"{out}/flagged")
    by = ["house_id", "window_start", "window_end"]
    live = rising_alerts(household_averages(flagged.where("not late"))).withColumnRenamed("power", "live_power")
    full = rising_alerts(household_averages(flagged)).withColumnRenamed("power", "full_power")
    start = F.timestamp_millis(F.col("event_ms") - F.pmod("event_ms", F.lit(WINDOW_MS)))
    closings = window_closings(flagged.withColumn("window_start", start), "ingest_ms", "window_start")
    return live.join(full, by, "full").join(closings, "window_start", "left").select(
        *by, "live_power", "full_power", F.when(F.col("live_power").isNotNull(), F.col("closed")).alias("raised_ms")
    )


def late_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each window, its readings in time and late, and how far losing the late ones moved averages.

    ``lost_averages`` counts households with late readings only. The shifts are taken over
    those with a finite average both with and without the late readings; differences within
    rounding count as none.
    """
    ensure_utc(spark)
    out = scratch_root(spark, "late_window_report")
    flagged = write_and_read(spark, late_readings(read_readings(spark, tables_dir)), f"{out}/flagged")
    start = F.timestamp_millis(F.col("event_ms") - F.pmod("event_ms", F.lit(WINDOW_MS)))
    counts = flagged.groupBy(start.alias("window_start")).agg(
        F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("late")
    )
    by = ["house_id", "window_start", "window_end"]
    live = household_averages(flagged.where("not late")).withColumnRenamed("avg_power", "live")
    both = household_averages(flagged).join(live, by, "left")
    full, moved = F.col("avg_power"), F.abs(F.col("live") - F.col("avg_power"))
    finite = (F.abs("live") < float("inf")) & (F.abs(full) < float("inf"))
    shift = F.when(finite, F.when(moved <= F.abs(full) * 1e-9, 0.0).otherwise(moved))
    shifts = both.groupBy("window_start", "window_end").agg(
        F.count_if(F.col("live").isNull()).alias("lost_averages"),
        F.avg(shift).alias("mean_shift"),
        F.max(shift).alias("max_shift"),
    )
    return shifts.join(counts, "window_start").select(
        "window_start", "window_end", "on_time", "late", "lost_averages", "mean_shift", "max_shift"
    )


def feeder_late_report(spark: SparkSession, tables_dir: str, idle: str = "1 hour") -> DataFrame:
    """For each feeder, its readings and how many are late under either rule for event time.

    ``late_after_fastest`` counts those lost if event time follows the furthest reading of
    any feeder, ``late_after_slowest`` if it follows the slowest feeder heard from within
    ``idle``. Their difference is what the second rule saves, at the price of later alerts.
    """
    ensure_utc(spark)
    frames = late_frames(accepted_frames(parse_frames(read_feed(spark, tables_dir))))
    frames = frames.select("feeder_id", "received_ms", "ts", F.col("late").alias("after_fastest"))
    frames = write_and_read(spark, frames, f"{scratch_root(spark, 'feeder_late_report')}/flagged")
    event_ms = F.unix_millis("ts")
    arrivals = with_reached(frames, "feeder_id", "received_ms", event_ms, WINDOW_MS)
    steps = watermark_steps(arrivals, spark.createDataFrame([], SOURCE_STATE), WINDOW_MS, size_ms(idle))
    return flag_late_after(frames, steps, "received_ms", event_ms, WINDOW_MS).groupBy("feeder_id").agg(
        F.count("*").alias("readings"),
        F.count_if("after_fastest").alias("late_after_fastest"),
        F.count_if("late").alias("late_after_slowest"),
    )


#: Late readings by brute force (every earlier arrival), in DuckDB SQL.
LATE_READING_DROPS_SQL = """
WITH v AS (
  SELECT house_id, event_ms, power, ingest_ms FROM meter_readings
  WHERE house_id IS NOT NULL AND event_ms IS NOT NULL AND power IS NOT NULL
), instants AS (
  SELECT ingest_ms, max(event_ms) AS tmax FROM v GROUP BY ingest_ms
), seen AS (
  SELECT ingest_ms, max(tmax) OVER (ORDER BY ingest_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM instants
)
SELECT v.house_id, v.event_ms, v.power, v.ingest_ms
FROM v JOIN seen USING (ingest_ms)
WHERE seen.seen_max >= v.event_ms - (((v.event_ms % 21600000) + 21600000) % 21600000) + 21600000
"""

#: Late accepted feeder readings by brute force over earlier arrivals, in DuckDB SQL.
LATE_FEED_DROPS_SQL_TEMPLATE = """
WITH v AS ({ingest}), instants AS (
  SELECT received_ms, max(epoch_ms(ts)) AS tmax FROM v GROUP BY received_ms
), seen AS (
  SELECT received_ms,
         max(tmax) OVER (ORDER BY received_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM instants
)
SELECT v.line_id, v.feeder_id, v.received_ms, v.house_id, v.ts, v.power
FROM v JOIN seen USING (received_ms)
WHERE seen.seen_max >= epoch_ms(v.ts) - (((epoch_ms(v.ts) % 21600000) + 21600000) % 21600000) + 21600000
"""

#: Late accepted feeder readings, in DuckDB SQL.
LATE_FEED_DROPS_SQL = LATE_FEED_DROPS_SQL_TEMPLATE.format(ingest=FEED_LINE_INGEST_SQL)

#: Usable readings a zero-delay stream in ingest order admits (not late), in DuckDB SQL.
ADMITTED_READINGS_SQL = """
WITH v AS (
  SELECT house_id, event_ms, power, ingest_ms FROM meter_readings
  WHERE house_id IS NOT NULL AND event_ms IS NOT NULL AND power IS NOT NULL
), instants AS (
  SELECT ingest_ms, max(event_ms) AS tmax FROM v GROUP BY ingest_ms
), seen AS (
  SELECT ingest_ms, max(tmax) OVER (ORDER BY ingest_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM instants
)
SELECT v.house_id, v.event_ms, v.power, v.ingest_ms
FROM v JOIN seen USING (ingest_ms)
WHERE seen.seen_max IS NULL
   OR seen.seen_max < v.event_ms - (((v.event_ms % 21600000) + 21600000) % 21600000) + 21600000
"""

#: Accepted feeder readings a zero-delay stream in receive order admits, in DuckDB SQL.
ADMITTED_FRAMES_SQL = f"""
WITH v AS ({FEED_LINE_INGEST_SQL}), instants AS (
  SELECT received_ms, max(epoch_ms(ts)) AS tmax FROM v GROUP BY received_ms
), seen AS (
  SELECT received_ms,
         max(tmax) OVER (ORDER BY received_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM instants
)
SELECT v.house_id, v.ts, v.power
FROM v JOIN seen USING (received_ms)
WHERE seen.seen_max IS NULL
   OR seen.seen_max < epoch_ms(v.ts) - (((epoch_ms(v.ts) % 21600000) + 21600000) % 21600000) + 21600000
"""

#: Live and full alerts side by side, the live ones over admitted readings, in DuckDB SQL.
LIVE_ALERT_AUDIT_SQL = f"""
WITH full_alerts AS ({RISING_AVERAGE_ALERTS_SQL}),
live_alerts AS ({RISING_AVERAGE_ALERTS_SQL.replace("meter_readings", f"({ADMITTED_READINGS_SQL})")}),
arrivals AS (
  SELECT event_ms, ingest_ms FROM meter_readings
  WHERE house_id IS NOT NULL AND event_ms IS NOT NULL AND power IS NOT NULL
)
SELECT house_id, window_start, window_end, l.power AS live_power, f.power AS full_power,
       CASE WHEN l.power IS NOT NULL THEN
         (SELECT min(ingest_ms) FROM arrivals WHERE event_ms >= epoch_ms(window_end)) END AS raised_ms
FROM live_alerts l FULL JOIN full_alerts f USING (house_id, window_start, window_end)
"""

#: Readings in time and late by window and what the loss did to the averages, in DuckDB SQL.
LATE_WINDOW_REPORT_SQL = f"""
WITH full_averages AS ({HOUSEHOLD_WINDOW_AVERAGES_SQL}),
live_averages AS ({HOUSEHOLD_WINDOW_AVERAGES_SQL.replace("meter_readings", f"({ADMITTED_READINGS_SQL})")}),
shifts AS (
  SELECT window_start, window_end, l.avg_power AS live,
         CASE WHEN isfinite(l.avg_power) AND isfinite(f.avg_power) THEN
           CASE WHEN abs(l.avg_power - f.avg_power) <= 1e-9 * abs(f.avg_power) THEN 0
                ELSE abs(l.avg_power - f.avg_power) END END AS shift
  FROM full_averages f LEFT JOIN live_averages l USING (house_id, window_start, window_end)
), all_rows AS (
  SELECT epoch_ms(event_ms - (((event_ms % 21600000) + 21600000) % 21600000)) AS window_start, count(*) AS n
  FROM meter_readings WHERE house_id IS NOT NULL AND event_ms IS NOT NULL AND power IS NOT NULL GROUP BY ALL
), late_rows AS (
  SELECT epoch_ms(event_ms - (((event_ms % 21600000) + 21600000) % 21600000)) AS window_start, count(*) AS n
  FROM ({LATE_READING_DROPS_SQL}) GROUP BY ALL
)
SELECT window_start, window_end, any_value(a.n - coalesce(d.n, 0)) AS on_time, any_value(coalesce(d.n, 0)) AS late,
       count(*) FILTER (live IS NULL) AS lost_averages, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM shifts JOIN all_rows a USING (window_start) LEFT JOIN late_rows d USING (window_start)
GROUP BY window_start, window_end
"""

#: Late readings of each feeder after the fastest and after the slowest one, in DuckDB SQL.
FEEDER_LATE_REPORT_SQL = f"""
WITH v AS (
  SELECT feeder_id, received_ms, epoch_ms(ts) AS event_ms FROM ({FEED_LINE_INGEST_SQL})
), sent AS (
  SELECT feeder_id, received_ms, max(event_ms) AS furthest FROM v GROUP BY ALL
), progress AS (
  SELECT feeder_id, received_ms, max(furthest) OVER so_far AS reached, lead(received_ms) OVER so_far AS next
  FROM sent WINDOW so_far AS (PARTITION BY feeder_id ORDER BY received_ms)
), instants AS (
  SELECT i.received_ms, max(p.reached) AS fastest, min(p.reached) FILTER (i.received_ms - p.received_ms <= 3600000) AS slowest
  FROM (SELECT DISTINCT received_ms FROM v) i
  JOIN progress p ON p.received_ms <= i.received_ms AND i.received_ms < coalesce(p.next, 9223372036854775807)
  GROUP BY i.received_ms
), marks AS (
  SELECT received_ms, max(fastest) OVER earlier AS fastest, max(slowest) OVER earlier AS slowest
  FROM instants WINDOW earlier AS (ORDER BY received_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feeder_id, count(*) AS readings,
       count(*) FILTER (fastest // 21600000 > event_ms // 21600000) AS late_after_fastest,
       count(*) FILTER (slowest // 21600000 > event_ms // 21600000) AS late_after_slowest
FROM v JOIN marks USING (received_ms) GROUP BY feeder_id
"""
