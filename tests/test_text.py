"""Java double text, UTC labels and the four record layouts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import READINGS, at, ms
from wattrise.functions.javatext import java_double, java_double_text
from wattrise.functions.layouts import alert_line, average_line, tick_line, utc_label
from wattrise.plans.readings import valid_readings
from wattrise.plans.reports import reading_lines

KNOWN = [
    (1e7, "1.0E7"),
    (5e-5, "5.0E-5"),
    (12.5, "12.5"),
    (100.0, "100.0"),
    (0.001, "0.001"),
    (9.99e-4, "9.99E-4"),
    (1234567.0, "1234567.0"),
    (123456789.0, "1.23456789E8"),
    (0.1 + 0.2, "0.30000000000000004"),
    (1e23, "1.0E23"),
    (5e-324, "4.9E-324"),
    (-2.5e-10, "-2.5E-10"),
    (-0.0, "-0.0"),
    (0.0, "0.0"),
    (float("inf"), "Infinity"),
    (float("-inf"), "-Infinity"),
]


def test_known_texts():
    for value, text in KNOWN:
        assert java_double_text(value) == text
    assert java_double_text(float("nan")) == "NaN"


@settings(max_examples=400)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_text_reads_back_and_is_shortest(x):
    text = java_double_text(x)
    assert float(text) == x
    digits = text.replace("-", "").split("E")[0].replace(".", "").strip("0")
    shortest = repr(abs(x)).split("e")[0].replace(".", "").strip("0")
    assert len(digits) <= max(len(shortest), 2)
    plain = 1e-3 <= abs(x) < 1e7
    assert ("E" not in text) == (plain or x == 0.0)


def test_udf_matches_python_and_keeps_null(spark):
    values = [1e7, 5e-5, float("nan"), None, -0.0, 25.329915308959936]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(java_double("v").alias("t")).collect()]
    assert got == [None if v is None else java_double_text(v) for v in values]


def test_labels_drop_milliseconds(spark):
    df = spark.createDataFrame([(ms(at(1)) + 999,), (-1,)], "e long")
    got = [r.l for r in df.select(utc_label(F.timestamp_millis("e")).alias("l")).collect()]
    assert got == ["2018-01-01 01:00:00", "1969-12-31 23:59:59"]


def test_layouts(spark):
    # The published sample of a window average and an alert, and an integer tick.
    start, end = dt.datetime(2018, 1, 1, 18), dt.datetime(2018, 1, 2, 0)
    df = spark.createDataFrame([(7, start, end, 25.329915308959936, -5)], "k long, s timestamp, e timestamp, p double, w int")
    row = df.select(
        average_line("k", "s", "e", "p").alias("a"),
        alert_line("k", "p", "s", "e").alias("b"),
        tick_line(F.lit(3), "w", "s").alias("c"),
    ).collect()[0]
    assert row.a == (
        "OperationContext [key=7, windowStart=2018-01-01 18:00:00, windowEnd=2018-01-02 00:00:00, "
        "averagePower=25.329915308959936]"
    )
    assert row.b == (
        "IncreasingAverageAlert [key=7, power=25.329915308959936, windowStart=2018-01-01 18:00:00, "
        "windowEnd=2018-01-02 00:00:00]"
    )
    assert row.c == "Event [id=3, power=-5, timestamp=2018-01-01 18:00:00]"


def test_reading_lines_skip_unusable_rows(spark):
    rows = [(7, ms(at(1)), 1e7, 0), (None, ms(at(1)), 1.0, 0), (7, ms(at(2)), None, 0)]
    lines = [r.line for r in reading_lines(spark.createDataFrame(rows, READINGS)).collect()]
    assert lines == ["EMeterEvent [houseId=7, timestamp=2018-01-01 01:00:00, power=1.0E7]"]
    assert valid_readings(spark.createDataFrame(rows, READINGS)).count() == 1
