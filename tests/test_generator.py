"""Synthetic readings: run validation, formulas, determinism, uniform power."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattrise.sources.generator import ramp_readings, synthetic_readings, valid_runs

RUNS = "run_id long, preset string, houses int, events long, random_key long, parallelism int, requested_at timestamp"


def _runs(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], RUNS)


def test_run_validation(spark):
    runs = _runs(
        spark,
        [
            (1, "hourly", None, 5, 1),
            (2, " Half_Hourly\t", 4, 3, 2),
            (3, "half_hourly", None, 3, 3),
            (4, "RAMP", None, 3, 4),
            (5, "ramp", 0, 3, 5),
            (6, "hourly", 10, -1, 6),
            (7, "half-hourly", 4, 3, 7),
            (8, None, 4, 3, 8),
            (9, "hourly", 10, 0, 9),
        ],
    )
    got = {r.run_id: (r.preset, r.houses) for r in valid_runs(runs).collect()}
    assert got == {1: ("hourly", 10), 2: ("half_hourly", 4), 4: ("ramp", 3), 9: ("hourly", 10)}


def test_formulas_and_first_reading_one_step_after_midnight(spark):
    runs = _runs(spark, [(1, "hourly", None, 25, 11), (2, "ramp", None, 7, 12), (3, "half_hourly", 4, 9, 13)])
    rows = {(r.run_id, r.event_index): r for r in synthetic_readings(runs).collect()}
    assert len(rows) == 25 + 7 + 9
    assert rows[(1, 0)].ts == dt.datetime(2018, 1, 1, 1) and rows[(1, 0)].house_id == 0
    assert rows[(1, 19)].ts == dt.datetime(2018, 1, 1, 2) and rows[(1, 19)].house_id == 9
    assert rows[(2, 6)].power == 12.0 and rows[(2, 6)].ts == dt.datetime(2018, 1, 1, 1, 30)
    assert rows[(3, 8)].house_id == 0 and rows[(3, 8)].ts == dt.datetime(2018, 1, 1, 1, 30)
    assert all(10.0 <= r.power < 30.0 for k, r in rows.items() if k[0] != 2)


def test_same_values_for_any_chunking_and_partitioning(spark):
    runs = _runs(spark, [(1, "half_hourly", 7, 2500, 42), (2, "hourly", None, 1300, 43)])
    small = {(r.run_id, r.event_index): r.power for r in synthetic_readings(runs, chunk_rows=97).collect()}
    large = {(r.run_id, r.event_index): r.power for r in synthetic_readings(runs.repartition(3)).collect()}
    assert small == large and len(small) == 3800


def test_power_is_uniform(spark):
    runs = _runs(spark, [(1, "half_hourly", 50, 20000, 99)])
    powers = sorted(r.power for r in synthetic_readings(runs).collect())
    n = len(powers)
    # Kolmogorov-Smirnov distance to uniform [10, 30) stays well inside the 99.9% bound.
    distance = max(max(abs((p - 10) / 20 - i / n), abs((p - 10) / 20 - (i + 1) / n)) for i, p in enumerate(powers))
    assert distance < 1.95 / n**0.5


def test_ramp_rows_are_ints(spark):
    runs = _runs(spark, [(1, "ramp", None, 30, 1), (2, "hourly", None, 30, 1)])
    rows = ramp_readings(runs)
    assert dict(rows.dtypes)["house_id"] == "int" and dict(rows.dtypes)["power"] == "int"
    got = sorted((r.event_index, r.house_id, r.power) for r in rows.collect())
    assert got == [(i, i % 3, 2 * i) for i in range(30)]


def test_many_small_runs_share_few_tasks(spark):
    runs = _runs(spark, [(k, "half_hourly", 3, 2, k) for k in range(300)])
    readings = synthetic_readings(runs)
    assert readings.count() == 600 and readings.rdd.getNumPartitions() == 1


def test_requested_parallelism_cuts_runs_without_changing_values(spark):
    plain = _runs(spark, [(1, "half_hourly", 7, 1001, 42), (2, "ramp", None, 5, 1)])
    rows = [(1, "half_hourly", 7, 1001, 42, 64, None), (2, "ramp", None, 5, 1, 64, None)]
    requested = spark.createDataFrame(rows, RUNS)
    a = sorted(synthetic_readings(plain).collect())
    b = sorted(synthetic_readings(requested, chunk_rows=50).collect())
    assert a == b and len(a) == 1006
    assert [r.event_index for r in b if r.run_id == 1] == list(range(1001))


def test_ticks_meet_few_runs_that_have_ended(spark):
    from wattrise.streaming.generator import tick_run_pairs

    runs = _runs(spark, [(1, "hourly", None, 40_000, 1)] + [(k, "hourly", None, k % 9, k) for k in range(2, 2000)])
    ticks = spark.range(50_000).withColumnRenamed("id", "event_index")
    pairs = tick_run_pairs(ticks, runs)
    readings = pairs.where("event_index < events")
    assert readings.count() == synthetic_readings(runs).count()
    assert pairs.count() <= 2 * readings.count()


def test_readings_of_a_generated_window_are_added_up_before_the_exchange(spark):
    from wattrise.streaming.generator import generated_averages

    runs = _runs(spark, [(1, "hourly", None, 600, 1)])
    readings = synthetic_readings(runs).coalesce(1).withColumns(
        {
            "tick_time": F.timestamp_millis(F.col("event_index") * 1000),
            "houses": F.lit(10).cast("long"),
            "events": F.lit(600).cast("long"),
            "step_ms": F.lit(3_600_000).cast("long"),
        }
    )
    averages = generated_averages(readings)
    assert averages.count() == 110
    plan = averages._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "session_window" not in plan
