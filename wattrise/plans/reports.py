"""Text exports of readings and alerts in the project's record layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrise.functions.layouts import alert_line, reading_line, utc_label
from wattrise.operators.readings import epoch_ms_to_timestamp
from wattrise.plans.readings import alert_job, valid_readings
from wattrise.session import ensure_utc, scratch_root
from wattrise.sinks.files import write_text
from wattrise.sources.tables import read_readings


def reading_lines(readings: DataFrame) -> DataFrame:
    """Usable readings as ``EMeterEvent [...]`` lines."""
    return valid_readings(readings).select(reading_line("house_id", "ts", "power").alias("line"))


def utc_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with a time, labelled as UTC text without milliseconds."""
    ensure_utc(spark)
    rows = read_readings(spark, tables_dir).where(F.col("event_ms").isNotNull())
    return rows.select("house_id", "event_ms", utc_label(epoch_ms_to_timestamp("event_ms")).alias("time_label"))


def reading_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings written as a text folder of reading lines; returns the lines."""
    ensure_utc(spark)
    out = scratch_root(spark, "reading_report_lines")
    write_text(reading_lines(read_readings(spark, tables_dir)), f"{out}/lines")
    return spark.read.text(f"{out}/lines").select(F.col("value").alias("line"))


def alert_lines(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        "house_id",
        "window_start",
        alert_line("house_id", "power", "window_start", "window_end").alias("line"),
    )


def alert_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job's alerts rendered as alert lines and written as a text folder."""
    out = scratch_root(spark, "alert_report_lines")
    alerts = alert_job(spark, read_readings(spark, tables_dir), out)
    lines = alert_lines(alerts)
    write_text(lines, f"{out}/lines")
    return lines


#: Time labels of readings with a time, in DuckDB SQL.
UTC_TIME_LABELS_SQL = """
SELECT house_id, event_ms, strftime(epoch_ms(event_ms), '%Y-%m-%d %H:%M:%S') AS time_label
FROM meter_readings WHERE event_ms IS NOT NULL
"""
