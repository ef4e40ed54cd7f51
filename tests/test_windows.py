"""Tumbling averages: alignment, null handling, IEEE special values, exact sums."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import READINGS, at, ms
from wattrise.functions.mean import exact_mean, integer_mean
from wattrise.operators.windows import tumbling_average
from wattrise.plans.readings import household_averages
from wattrise.sources.generator import ramp_readings


def test_window_alignment_and_unusable_rows(spark):
    # Readings at 00:30 .. 02:30 in 2-hour windows: [00:00, 02:00) and [02:00, 04:00).
    rows = [(1, ms(at(0.5 * (k + 1))), float(k + 1), 0) for k in range(5)]
    # Rows without key, time or power must not change the result.
    rows += [(None, ms(at(0.5)), 100.0, 0), (1, None, 100.0, 0), (1, ms(at(1)), None, 0)]
    df = spark.createDataFrame(rows, READINGS)
    got = household_averages(df, "2 hours").orderBy("window_start").collect()
    assert [(r.window_start, r.window_end, r.avg_power) for r in got] == [
        (at(0).replace(tzinfo=None), at(2).replace(tzinfo=None), 2.0),
        (at(2).replace(tzinfo=None), at(4).replace(tzinfo=None), 4.5),
    ]


def test_boundary_reading_belongs_to_later_window_and_early_times(spark):
    rows = [(1, ms(at(6)), 1.0, 0), (1, ms(at(6)) - 1, 3.0, 0), (2, -1, 5.0, 0), (2, 1000, 7.0, 0)]
    got = {
        (r.house_id, r.window_start.isoformat(), r.avg_power)
        for r in household_averages(spark.createDataFrame(rows, READINGS)).collect()
    }
    assert got == {
        (1, "2018-01-01T06:00:00", 1.0),
        (1, "2018-01-01T00:00:00", 3.0),
        (2, "1969-12-31T18:00:00", 5.0),
        (2, "1970-01-01T00:00:00", 7.0),
    }


def test_ramp_averages_of_the_bounded_test_job(spark):
    runs = spark.createDataFrame(
        [(1, "ramp", 3, 30, 7, None, None)],
        "run_id long, preset string, houses int, events long, random_key long, parallelism int, requested_at timestamp",
    )
    averages = tumbling_average(ramp_readings(runs), ["run_id", "house_id"], "ts", "power", "2 hours", integer_mean("power"))
    got = {(r.house_id, r.window_start.hour, r.avg_power) for r in averages.collect()}
    assert got == {
        (0, 0, 6.0), (1, 0, 8.0), (2, 0, 10.0),
        (0, 2, 27.0), (1, 2, 29.0), (2, 2, 31.0),
        (0, 4, 48.0), (1, 4, 50.0), (2, 4, 52.0),
    }


def _mean_of(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "k long, v double")
    return exact_mean(df, ["k"], "v", "m").collect()[0].m


def test_ieee_special_values(spark):
    inf = float("inf")
    assert math.isnan(_mean_of(spark, [1.0, float("nan"), 2.0]))
    assert math.isnan(_mean_of(spark, [inf, -inf, 1.0]))
    assert _mean_of(spark, [inf, 1.0, 5.0]) == inf
    assert _mean_of(spark, [-inf, 1.0]) == -inf
    assert _mean_of(spark, [0.0, -0.0]) == 0.0
    assert _mean_of(spark, [1e7, 1e-4]) == (1e7 + 1e-4) / 2
    assert _mean_of(spark, [2e17, 4e17]) == 3e17


def test_integer_mean_counts_overflow_markers(spark):
    df = spark.createDataFrame([(1, 2147483647), (1, 2147483647), (1, 1)], "k int, p int")
    assert df.groupBy("k").agg(integer_mean("p").alias("m")).collect()[0].m == (2 * 2147483647 + 1) / 3


def test_mean_is_identical_under_any_partitioning(spark):
    values = [0.1 * k + 1e-3 * (k % 7) for k in range(1, 400)]
    df = spark.createDataFrame([(k % 3, v) for k, v in enumerate(values)], "k long, v double")
    one = {r.k: r.m for r in exact_mean(df.coalesce(1), ["k"], "v", "m").collect()}
    many = {r.k: r.m for r in exact_mean(df.repartition(13), ["k"], "v", "m").collect()}
    assert one == many


def test_plain_average_columns(spark):
    df = spark.createDataFrame([(1, ms(at(1)), 2.0, 0)], READINGS)
    assert household_averages(df).columns == ["house_id", "window_start", "window_end", "avg_power"]
    assert household_averages(df).where(F.col("avg_power") == 2.0).count() == 1


any_double = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(any_double, min_size=1, max_size=12), min_size=1, max_size=30), st.randoms())
def test_means_of_any_doubles_are_exact_in_any_order(spark, groups, rng):
    """Half of the values come back with the other sign, so that large ones cancel out."""
    groups = [g + [-v for v in g if rng.random() < 0.5] for g in groups]
    rows = [(k, v) for k, g in enumerate(groups) for v in g]
    expected = {k: float(sum(map(Fraction, g)) / len(g)) for k, g in enumerate(groups)}
    for parts in (1, 5):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "k long, v double").repartition(parts)
        assert {r.k: r.m for r in exact_mean(table, ["k"], "v", "m").collect()} == expected


@pytest.mark.parametrize(
    "values,mean",
    [
        ([1e9 + 0.1, -1e9], 0.050000011920928955),
        ([1e9, -999999999.9999999], 5.960464477539063e-08),
        ([1e23, 1.0, -1e23, 3.0], 1.0),
        ([0.1, 0.1, 0.1], 0.1),
        ([1.7e308, 1.7e308, 1.7e308], 1.7e308),
        ([5e-324, 5e-324], 5e-324),
        ([9.3e18] * 3, 9.3e18),
    ],
)
def test_values_that_cancel_out_or_reach_the_ends_of_the_range(spark, values, mean):
    for k in range(len(values)):
        assert _mean_of(spark, values[k:] + values[:k]) == mean


def test_any_aggregate_of_a_window(spark):
    rows = [(1, ms(at(1)), 2.0, 0), (1, ms(at(2)), 7.0, 0), (1, ms(at(7)), 3.0, 0)]
    table = spark.createDataFrame(rows, READINGS).withColumn("ts", F.timestamp_millis("event_ms"))
    peaks = tumbling_average(table, aggregate=F.max("power")).orderBy("window_start").collect()
    assert [r.avg_power for r in peaks] == [7.0, 3.0]


def test_means_divided_in_place_equal_those_of_any_bands(spark):
    from wattrise.functions.mean import band_sums, mean_of_ordinary_sums, mean_of_sums

    rng = random.Random(7)
    rows = [(k % 500, rng.choice((-1, 1, 1)) * rng.random() * 2.0 ** rng.randint(-26, 28)) for k in range(4000)]
    rows += [(500, 0.0), (501, 0.1), (501, -0.1), (502, -1e-8), (503, 2.0**28 - 1), (504, 3e-8), (504, -2.0**27)]
    sums = band_sums(spark.createDataFrame(rows, "k long, v double"), ["k"], "v").where("_band = 0")
    expected = {r.k: r.m for r in mean_of_sums(sums, ["k"], "m").collect()}
    assert {r.k: r.m for r in mean_of_ordinary_sums(sums, ["k"], "m").collect()} == expected and len(expected) == 505
