"""Streaming jobs: stream equals batch over admitted rows, across a restart."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from helpers import READINGS, at, ms


def _readings(spark):
    """Made-up readings for 4 houses over 4 days, with rises, late arrivals and null rows."""
    rng = random.Random(3)
    rows = []
    arrival = 0
    for step in range(4 * 24):
        for house in range(4):
            trend = 1.0 + (step // 6) * (0.2 if house % 2 == 0 else -0.05)
            rows.append((house, ms(at(step)), trend + rng.random() * 0.1, arrival))
            arrival += 1000
    rows.append((1, ms(at(10)), 50.0, arrival + 5))
    rows.append((2, ms(at(95)), 1.0, arrival + 6))
    rows.append((None, ms(at(1)), 1.0, arrival + 7))
    rows.append((3, None, 1.0, arrival + 8))
    return spark.createDataFrame(rows, READINGS)


def test_a_timed_out_generator_stream_gives_no_partial_result(spark):
    from wattrise.streaming.generator import run_until

    query = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 10).load().writeStream.format("noop").start()
    with pytest.raises(TimeoutError):
        run_until(query, 10**9, timeout_seconds=1)
    assert not query.isActive


def test_an_endless_run_starts_with_the_batch_readings(spark, scratch_dir):
    from wattrise.sources.generator import synthetic_readings
    from wattrise.streaming.generator import generated_stream, run_until

    schema = "run_id long, preset string, houses int, events long, random_key long, parallelism int, requested_at timestamp"
    endless = spark.createDataFrame([(1, "hourly", 10, 2**63 - 1, 5, None, None)], schema)
    columns = ["run_id", "event_index", "house_id", "ts", "power"]
    stream = generated_stream(spark, endless, 50).select(columns).writeStream.format("parquet")
    options = {"path": f"{scratch_dir}/out", "checkpointLocation": f"{scratch_dir}/state"}
    for ticks in (100, 200):  # stopped and resumed
        run_until(stream.options(**options).start(), ticks)
    found = sorted(spark.read.parquet(f"{scratch_dir}/out").collect())
    ended = spark.createDataFrame([(1, "hourly", 10, len(found), 5, None, None)], schema)
    assert len(found) > 200 and found == sorted(synthetic_readings(ended).select(columns).collect())


def test_endless_runs_of_any_size_raise_alerts(spark, scratch_dir):
    from wattrise.streaming.generator import endless_rising_alerts_stream

    schema = "run_id long, preset string, houses int, events long, random_key long, parallelism int, requested_at timestamp"
    runs = [(1, "half_hourly", 400, 10, 5, None, None), (2, "hourly", 10, 10, 6, None, None)]
    spark.createDataFrame(runs, schema).write.parquet(f"{scratch_dir}/generator_runs.parquet")
    alerts = endless_rising_alerts_stream(spark, scratch_dir, f"{scratch_dir}/out")
    assert {r.run_id for r in alerts.select("run_id").distinct().collect()} == {1, 2}


def test_a_window_is_averaged_once_its_last_reading_is_there(spark, scratch_dir):
    """Micro-batches of odd sizes, one of them repeated; the runs are made up."""
    from wattrise.sources.generator import synthetic_readings
    from wattrise.streaming.generator import ClosingAverages, generated_averages, tick_readings

    schema = "run_id long, preset string, houses int, events long, random_key long, parallelism int, requested_at timestamp"
    rows = [(1, "hourly", 10, 500, 5, None, None), (2, "half_hourly", 40, 900, 6, None, None), (3, "ramp", None, 7, 7, None, None)]
    runs = spark.createDataFrame(rows, schema)

    def ticks(first, end):
        return spark.range(first, end).select(F.col("id").alias("event_index"), F.timestamp_millis(F.col("id") * 1000).alias("tick_time"))

    closing = ClosingAverages(runs, scratch_dir)
    for batch, (first, end) in enumerate([(0, 49), (49, 50), (50, 700), (700, 900)]):
        closing(ticks(first, end), batch)
        closing(ticks(first, end), batch)
    first = spark.read.parquet(f"{scratch_dir}/averages/batch-000000000000")
    assert {r.run_id for r in first.collect()} == {3}
    # The first hourly window lacks 00:00, so its five rounds end with tick 49.
    assert spark.read.parquet(f"{scratch_dir}/averages/batch-000000000001").where("run_id = 1").count() == 10
    found = spark.read.parquet(f"{scratch_dir}/averages/batch-*")
    expected = generated_averages(tick_readings(ticks(0, 900), runs))
    assert sorted(found.collect()) == sorted(expected.collect())
    assert synthetic_readings(runs).count() == 1407
