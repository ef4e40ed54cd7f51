"""Jobs over generated readings: the generator, the bounded ramp test and the
main job at scale with its own generator.

Every job reads the run requests (``generator_runs``), skips invalid ones, and
generates the readings of the rest on the cluster; see
:mod:`wattrise.sources.generator` for the generation rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrise.functions.layouts import reading_line
from wattrise.functions.mean import integer_mean
from wattrise.operators.patterns import rising_alerts, time_block
from wattrise.operators.windows import size_ms, tumbling_average
from wattrise.session import ensure_utc, scratch_root
from wattrise.sinks.files import write_and_read, write_text
from wattrise.sources.generator import ramp_readings as ramp_rows
from wattrise.sources.generator import synthetic_readings as synthetic_rows
from wattrise.sources.generator import PowerFunction, valid_runs
from wattrise.sources.tables import read_runs

RUN_HOUSE = ["run_id", "house_id"]


def synthetic_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of every valid run, written as a table and read back."""
    ensure_utc(spark)
    out = scratch_root(spark, "synthetic_readings")
    return write_and_read(spark, synthetic_rows(read_runs(spark, tables_dir)), f"{out}/readings")


def ramp_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer ramp readings of every valid ramp run."""
    ensure_utc(spark)
    return ramp_rows(read_runs(spark, tables_dir))


def ramp_averages(readings: DataFrame) -> DataFrame:
    return tumbling_average(readings, RUN_HOUSE, "ts", "power", "2 hours", integer_mean("power"))


def ramp_window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-hour averages of the ramp readings per run and house, with bounds."""
    ensure_utc(spark)
    return ramp_averages(ramp_rows(read_runs(spark, tables_dir)))


def ramp_window_average_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded test job: writes the ramp readings as a second output, returns the
    2-hour averages with house and bounds dropped (``run_id, avg_power``)."""
    ensure_utc(spark)
    out = scratch_root(spark, "ramp_window_average_values")
    readings = write_and_read(spark, ramp_rows(read_runs(spark, tables_dir)), f"{out}/readings")
    return ramp_averages(readings).select("run_id", "avg_power")


def feeder_lines(runs: DataFrame) -> DataFrame:
    half_hourly = valid_runs(runs, presets=("half_hourly",)).select("run_id")
    readings = synthetic_rows(runs.join(half_hourly, "run_id", "left_semi"))
    return readings.select("run_id", "event_index", reading_line("house_id", "ts", "power").alias("line"))


def feeder_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeder job: half-hourly readings per run written as reading-layout text lines.

    The text folder holds one record per line; the returned table keeps the run
    and index of each line.
    """
    ensure_utc(spark)
    out = scratch_root(spark, "feeder_text_export")
    lines = write_and_read(spark, feeder_lines(read_runs(spark, tables_dir)), f"{out}/lines_by_index")
    write_text(lines, f"{out}/text")
    return lines


def generated_alert_job(
    spark: SparkSession,
    runs: DataFrame,
    out_dir: str,
    partitions: int | None = None,
    power: PowerFunction | None = None,
    step: str | None = None,
) -> DataFrame:
    """Generate, average and match: writes readings, averages and alerts tables.

    ``power`` and ``step``, such as ``"15 minutes"``, replace those of the presets.
    """
    ensure_utc(spark)
    rows = synthetic_rows(runs, power=power, step_ms=size_ms(step) if step else None)
    readings = write_and_read(spark, rows, f"{out_dir}/readings")
    averages = tumbling_average(readings, RUN_HOUSE, "ts", "power", "6 hours")
    averages = write_and_read(spark, averages, f"{out_dir}/averages", partitions)
    alerts = rising_alerts(averages, RUN_HOUSE, partitions=partitions, block=time_block())
    return write_and_read(spark, alerts, f"{out_dir}/alerts")


def generated_rising_alerts(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The main job at scale with its own generator."""
    out = scratch_root(spark, "generated_rising_alerts")
    return generated_alert_job(spark, read_runs(spark, tables_dir), out, partitions)


def daily_load_curve(index: Column, house: Column, ts: Column) -> Column:
    """Power that climbs from 10 by an eighth each quarter hour and falls back once a day, an hour earlier for each next house."""
    quarter_hours = F.floor(F.unix_millis(ts) / 900_000)
    return F.lit(10.0) + F.pmod(quarter_hours + house * 4, F.lit(96)) / 8


def load_curve_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job on a load curve every 15 minutes, to try it on readings whose alerts are known."""
    out = scratch_root(spark, "load_curve_alerts")
    return generated_alert_job(spark, read_runs(spark, tables_dir), out, power=daily_load_curve, step="15 minutes")


def _generated_sql(power_ramp: str) -> str:
    return f"""
WITH runs AS (
  SELECT run_id, lower(trim(preset, ' \t\n\r')) AS preset, houses, events, random_key FROM generator_runs
), valid AS (
  SELECT run_id, preset, events, random_key,
         coalesce(houses, CASE preset WHEN 'hourly' THEN 10 WHEN 'ramp' THEN 3 END)::BIGINT AS houses,
         CASE preset WHEN 'hourly' THEN 3600000 ELSE 1800000 END AS step_ms
  FROM runs
  WHERE preset IN ('hourly', 'half_hourly', 'ramp') AND events >= 0
)
SELECT run_id, i AS event_index, i % houses AS house_id,
       epoch_ms(1514764800000 + (i // houses + 1) * step_ms) AS ts,
       CASE WHEN preset = 'ramp' THEN {power_ramp}
            ELSE 10.0 + 20.0 * (('0x' || substr(md5(random_key::VARCHAR || ':' || i::VARCHAR), 1, 13))::UBIGINT::DOUBLE
                                / 4503599627370496.0) END AS power
FROM valid, range(events) AS r(i)
WHERE houses > 0
"""


#: Readings of every valid run, in DuckDB SQL.
SYNTHETIC_READINGS_SQL = _generated_sql("(2 * i)::DOUBLE")

#: Main job over generated readings: 6-hour IEEE means and rising alerts, in DuckDB SQL.
GENERATED_RISING_ALERTS_SQL = f"""
WITH readings AS ({SYNTHETIC_READINGS_SQL}),
averages AS (
  SELECT run_id, house_id, time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMP '1970-01-01') AS window_start,
         fsum(power) / count(power) AS avg_power
  FROM readings GROUP BY ALL
), steps AS (
  SELECT *, lag(avg_power, 3) OVER w AS a1, lag(avg_power, 2) OVER w AS a2, lag(avg_power, 1) OVER w AS a3
  FROM averages WINDOW w AS (PARTITION BY run_id, house_id ORDER BY window_start)
)
SELECT run_id, house_id, avg_power AS power, window_start, window_start + INTERVAL 6 HOUR AS window_end
FROM steps WHERE 0 < a1 AND a1 < a2 AND a2 < a3 AND a3 < avg_power
"""

#: 2-hour ramp averages per run and house, in DuckDB SQL.
RAMP_WINDOW_AVERAGES_SQL = f"""
WITH readings AS ({SYNTHETIC_READINGS_SQL})
SELECT r.run_id, house_id::INTEGER AS house_id,
       time_bucket(INTERVAL 2 HOUR, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 2 HOUR, ts, TIMESTAMP '1970-01-01') + INTERVAL 2 HOUR AS window_end,
       sum(power) / count(power) AS avg_power
FROM readings r JOIN (SELECT run_id FROM generator_runs WHERE lower(trim(preset, ' \t\n\r')) = 'ramp') k
  ON r.run_id = k.run_id
GROUP BY ALL
"""

#: Integer ramp readings of valid ramp runs, in DuckDB SQL.
RAMP_READINGS_SQL = """
WITH valid AS (
  SELECT run_id, events, coalesce(houses, 3)::BIGINT AS houses FROM generator_runs
  WHERE lower(trim(preset, ' \t\n\r')) = 'ramp' AND events >= 0 AND coalesce(houses, 3) > 0
)
SELECT run_id, i AS event_index, (i % houses)::INTEGER AS house_id,
       epoch_ms(1514764800000 + (i // houses + 1) * 1800000) AS ts, (2 * i)::INTEGER AS power
FROM valid, range(events) AS r(i)
"""

#: 2-hour ramp averages with house and bounds dropped, in DuckDB SQL.
RAMP_WINDOW_AVERAGE_VALUES_SQL = f"SELECT run_id, avg_power FROM ({RAMP_WINDOW_AVERAGES_SQL})"

#: Alerts on the daily load curve: the same job over readings every quarter hour, in DuckDB SQL.
LOAD_CURVE_ALERTS_SQL = f"""
WITH runs AS (
  SELECT run_id, events, coalesce(houses, CASE lower(trim(preset, ' \t\n\r')) WHEN 'hourly' THEN 10 WHEN 'ramp' THEN 3 END)::BIGINT AS houses
  FROM generator_runs WHERE lower(trim(preset, ' \t\n\r')) IN ('hourly', 'half_hourly', 'ramp') AND events >= 0
), readings AS (
  SELECT run_id, i % houses AS house_id, i // houses + 1 AS quarter FROM runs, range(events) AS r(i) WHERE houses > 0
), averages AS (
  SELECT run_id, house_id, quarter // 24 AS slot, avg(10 + (quarter + 4 * house_id) % 96 / 8) AS avg_power
  FROM readings GROUP BY ALL
), steps AS (
  SELECT *, lag(avg_power, 3) OVER w AS a1, lag(avg_power, 2) OVER w AS a2, lag(avg_power, 1) OVER w AS a3
  FROM averages WINDOW w AS (PARTITION BY run_id, house_id ORDER BY slot)
)
SELECT run_id, house_id, avg_power AS power, epoch_ms(1514764800000 + slot * 21600000) AS window_start,
       epoch_ms(1514764800000 + (slot + 1) * 21600000) AS window_end
FROM steps WHERE 0 < a1 AND a1 < a2 AND a2 < a3 AND a3 < avg_power
"""
