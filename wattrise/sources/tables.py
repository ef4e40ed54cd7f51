"""Fixed schemas of the metering tables and readers that apply them.

Each reader takes the folder that holds ``<name>.parquet`` and reads only the
declared columns with the declared types, so a projection in a job reaches the
Parquet scan and unexpected columns never leak into results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("power", T.DoubleType()),
        T.StructField("ingest_ms", T.LongType()),
    ]
)

TICKS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.IntegerType()),
        T.StructField("power", T.IntegerType()),
        T.StructField("event_ms", T.LongType()),
    ]
)

AVERAGES_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_power", T.DoubleType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feeder_id", T.LongType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("preset", T.StringType()),
        T.StructField("houses", T.IntegerType()),
        T.StructField("events", T.LongType()),
        T.StructField("random_key", T.LongType()),
        T.StructField("parallelism", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "meter_readings": READINGS_SCHEMA,
    "meter_ticks": TICKS_SCHEMA,
    "window_averages": AVERAGES_SCHEMA,
    "feed_lines": FEED_SCHEMA,
    "generator_runs": RUNS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one metering table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_readings")


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_ticks")


def read_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "window_averages")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "generator_runs")
