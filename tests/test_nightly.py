"""Nightly runs: one by one, all at once and cut off half-way they give the same changes."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from test_tables import _duck, assert_same
from wattrise.plans import nightly
from wattrise.plans.readings import rising_average_alerts
from wattrise.sources.tables import read_readings


def _day(ms: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // nightly.DAY_MS)


def test_changes_match_the_sql_and_add_up_to_all_alerts(spark):
    tables = data_dir("odd")
    changes = nightly.nightly_alert_changes(spark, tables)
    assert_same(changes.toPandas(), _duck(tables, nightly.NIGHTLY_ALERT_CHANGES_SQL))
    found = {tuple(r)[:1] + tuple(r)[2:]: r.power for r in nightly.current_alerts(changes).collect()}
    expected = {tuple(r)[:1] + tuple(r)[2:]: r.power for r in rising_average_alerts(spark, tables).collect()}
    assert found.keys() == expected.keys() and all(abs(found[k] / expected[k] - 1) < 1e-8 for k in found if found[k] < 1e300)


def test_runs_of_some_nights_each_lose_and_double_nothing(spark, scratch_dir):
    readings = read_readings(spark, data_dir("odd"))
    first, last = readings.selectExpr("min(ingest_ms)", "max(ingest_ms)").first()
    middle = (first + last) // 2
    nightly.run_nights(spark, readings, f"{scratch_dir}/whole", _day(last))
    for night in (middle, middle, middle + nightly.DAY_MS, last, last):  # some are repeated
        nightly.run_nights(spark, readings.where(f"ingest_ms <= {last}"), f"{scratch_dir}/parts", _day(night))
    # A run that was cut off has written its sums but no alerts.
    spark.range(1).write.parquet(f"{scratch_dir}/parts/run-9999999/sums")
    whole, parts = (sorted(map(str, nightly.written_changes(spark, f"{scratch_dir}/{k}").collect())) for k in ("whole", "parts"))
    assert whole == parts != []
    tables = [spark.read.parquet(f"{scratch_dir}/{k}/run-{(_day(last) - dt.date(1970, 1, 1)).days:07d}/alerts") for k in ("whole", "parts")]
    assert sorted(map(str, tables[0].collect())) == sorted(map(str, tables[1].collect()))
