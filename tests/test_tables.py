"""Batch jobs over the metering tables against the SQL kept beside each job.

Runs on the small tables with nulls, repeated rows and repeated keys, and on
the smallest regular scale.
"""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from wattrise.plans import generated, late, readings, reports

TABLES = ["meter_readings", "meter_ticks", "window_averages", "feed_lines", "generator_runs", "events"]


def _duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).fetchdf()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            series = pd.to_datetime(out[col])
            if series.dt.tz is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
    return out


def assert_same(got: pd.DataFrame, exp: pd.DataFrame) -> None:
    assert sorted(got.columns) == sorted(exp.columns)
    cols = list(got.columns)
    got = _normalize(got).sort_values(cols, na_position="last").reset_index(drop=True)
    exp = _normalize(exp[cols]).sort_values(cols, na_position="last").reset_index(drop=True)
    assert len(got) == len(exp)
    for col in cols:
        g, e = got[col], exp[col]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            gv, ev = g.astype(float).to_numpy(), e.astype(float).to_numpy()
            ok = np.isclose(gv, ev, rtol=1e-9, atol=0.0, equal_nan=True) | (gv == ev)
        else:
            ok = (g.astype(str) == e.astype(str)).to_numpy()
        assert ok.all(), f"{col}: {int((~ok).sum())} rows differ"


def test_quarantine_and_event_times_account_for_every_reading(spark):
    tables_dir = data_dir("odd")
    total = spark.read.parquet(f"{tables_dir}/meter_readings.parquet").count()
    kept = readings.reading_event_times(spark, tables_dir).count()
    assert kept + readings.reading_quarantine(spark, tables_dir).count() == total


def test_alert_lines_render_the_alerts(spark):
    tables_dir = data_dir("sf0.001")
    lines = reports.alert_report_lines(spark, tables_dir).collect()
    alerts = readings.rising_average_alerts(spark, tables_dir).collect()
    assert len(lines) == len(alerts)
    for row in lines:
        assert row.line.startswith(f"IncreasingAverageAlert [key={row.house_id}, power=")
        power = float(row.line.split("power=")[1].split(",")[0])
        match = [a for a in alerts if a.house_id == row.house_id and a.window_start == row.window_start]
        assert len(match) == 1 and abs(power - match[0].power) <= 1e-9 * abs(match[0].power)


def test_feeder_text_matches_generated_power(spark):
    tables_dir = data_dir("sf0.001")
    lines = {(r.run_id, r.event_index): r.line for r in generated.feeder_text_export(spark, tables_dir).collect()}
    powers = {(r.run_id, r.event_index): r.power for r in generated.synthetic_readings(spark, tables_dir).collect()}
    assert lines
    for key, line in lines.items():
        assert float(line.split("power=")[1].rstrip("]")) == powers[key]
