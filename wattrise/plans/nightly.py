"""The main job every night over all readings received so far, and what each night changed.

A night's run covers the readings received by the end of its day, however old they are, so
late readings and corrections can raise, revise or withdraw alerts of long ago. A run reads
only the readings received since the last one. It adds up their exact sums by household and
window, puts these together with the sums of earlier runs, and goes through the windows of
each household concerned in the order of nights. That last step is a small function in
Python, as each night starts from the alerts of the night before; it holds one household's
averages, a few for each window, never its readings.

A run stands in a folder of its own that counts once its alerts table, written last, is
complete. A run that is repeated or was cut off finds nothing half done and repeats nothing.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrise.functions.mean import band_sums, mean_of_sums
from wattrise.operators.readings import usable
from wattrise.operators.windows import size_ms, window_start_ms
from wattrise.plans.readings import RISING_AVERAGE_ALERTS_SQL
from wattrise.session import ensure_utc, scratch_root
from wattrise.sinks.files import committed_under, publish
from wattrise.sources.tables import read_readings

WINDOW_MS = size_ms("6 hours")
DAY_MS = 86_400_000
RISES = 3
#: Differences of an alert's power up to this share of it are no revision.
SAME = 1e-9

CHANGES = "run_day date, house_id bigint, window_start timestamp, window_end timestamp, change string, power double"
VERSION = ["house_id", "start_ms", "day"]


def _house_changes(after: int):
    """A function from one household's averages, as of each night, to its alert changes after day ``after``."""

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        starts: list[int] = []
        averages: dict[int, float] = {}
        alerts: dict[int, float] = {}
        out = []
        house = rows["house_id"].iloc[0]
        for day, night in rows.sort_values(["day", "start_ms"]).groupby("day"):
            for start, average in zip(night["start_ms"], night["avg_power"]):
                if start not in averages:
                    insort(starts, start)
                averages[start] = average
            place = {start: i for i, start in enumerate(starts)}
            concerned = {i for s in night["start_ms"] for i in range(place[s], min(place[s] + RISES + 1, len(starts)))}
            for i in sorted(concerned):
                steps = [averages[s] for s in starts[max(0, i - RISES) : i + 1]]
                rises = len(steps) > RISES and steps[0] > 0 and all(a < b for a, b in zip(steps, steps[1:]))
                start, new = starts[i], steps[-1] if rises else None
                old = alerts.pop(start, None)
                if new is not None:
                    alerts[start] = new
                if old is None and new is None or old is not None and new is not None and math.isclose(old, new, rel_tol=SAME):
                    continue
                if day > after:
                    kind = "raised" if old is None else "withdrawn" if new is None else "revised"
                    out.append((day, house, start, kind, new))
        return pd.DataFrame(out, columns=["day", "house_id", "start_ms", "change", "power"])

    return changes


def _changes(sums: DataFrame, after: int) -> DataFrame:
    """Alert changes of the nights after ``after`` from all sums by household, window and day."""
    days = F.greatest("day", F.lit(after))  # nights before are told apart no more
    sums = sums.withColumn("day", days)
    concerned = sums.where(F.col("day") > after).select("house_id").distinct()
    sums = sums.join(concerned, "house_id", "left_semi")
    # A window's average as of a night takes in the sums of all days up to it.
    versions = sums.select("house_id", "start_ms", F.col("day").alias("_as_of")).distinct()
    as_of = sums.join(versions, ["house_id", "start_ms"]).where("day <= _as_of")
    averages = mean_of_sums(as_of.drop("day").withColumnRenamed("_as_of", "day"), VERSION)
    found = averages.groupBy("house_id").applyInPandas(
        _house_changes(after), "day bigint, house_id bigint, start_ms bigint, change string, power double"
    )
    return found.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("run_day"),
        "house_id",
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + WINDOW_MS).alias("window_end"),
        "change",
        "power",
    )


def current_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that hold once all ``changes`` are applied in order of their nights."""
    last = changes.groupBy("house_id", "window_start", "window_end").agg(F.max_by(F.struct("change", "power"), "run_day").alias("last"))
    return last.where("last.change != 'withdrawn'").select("house_id", F.col("last.power").alias("power"), "window_start", "window_end")


def run_nights(spark: SparkSession, readings: DataFrame, out_dir: str, through: dt.date) -> None:
    """Run every night not yet covered, up to and with that of the day ``through``.

    Writes ``out_dir/run-<day>`` with the changes of its nights and the alerts after them.
    """
    ensure_utc(spark)
    last = (through - dt.date(1970, 1, 1)).days
    done = [path.rsplit("/", 2)[1] for path in committed_under(spark, f"{out_dir}/run-*/alerts")]
    after = int(done[-1].removeprefix("run-")) if done else -1
    if last <= after:
        return
    day = F.floor(F.col("ingest_ms") / DAY_MS)
    new = usable(readings, ["house_id", "event_ms", "power"]).where((day > after) & (day <= last))
    new = new.select("house_id", window_start_ms(F.col("event_ms"), WINDOW_MS).alias("start_ms"), day.alias("day"), "power")
    run = f"{out_dir}/run-{last:07d}"
    publish(band_sums(new, VERSION, "power"), f"{run}/sums")
    publish(_changes(spark.read.parquet(*(f"{out_dir}/{r}/sums" for r in done), f"{run}/sums"), after), f"{run}/changes")
    changes = spark.read.schema(CHANGES).parquet(f"{run}/changes")
    if done:
        # The alerts of the last run count as raised on its night.
        earlier = spark.read.parquet(f"{out_dir}/{done[-1]}/alerts").withColumn("change", F.lit("raised"))
        changes = changes.unionByName(earlier.withColumn("run_day", F.date_from_unix_date(F.lit(after))))
    publish(current_alerts(changes), f"{run}/alerts")


def written_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The changes of all completed runs."""
    runs = [path.rsplit("/", 1)[0] for path in committed_under(spark, f"{out_dir}/run-*/alerts")]
    return spark.read.schema(CHANGES).parquet(*(f"{run}/changes" for run in runs))


def nightly_alert_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts raised, revised or withdrawn by each night's run, up to the last day received."""
    readings = read_readings(spark, tables_dir)
    out = out_dir or scratch_root(spark, "nightly_alert_changes")
    newest = readings.agg(F.max("ingest_ms")).first()[0]
    if newest is None:
        return spark.createDataFrame([], CHANGES)
    run_nights(spark, readings, out, dt.date(1970, 1, 1) + dt.timedelta(days=newest // DAY_MS))
    return written_changes(spark, out)


#: Alert changes by comparing the whole job's alerts of successive nights, in DuckDB SQL.
NIGHTLY_ALERT_CHANGES_SQL = f"""
WITH nights AS (SELECT DISTINCT ingest_ms // 86400000 AS day FROM meter_readings),
received AS (
  SELECT n.day * 1000000000000 + r.house_id AS house_id, event_ms, power FROM meter_readings r JOIN nights n ON r.ingest_ms // 86400000 <= n.day
),
alerts AS (
  SELECT house_id // 1000000000000 AS day, house_id % 1000000000000 AS house, window_start, window_end, power
  FROM ({RISING_AVERAGE_ALERTS_SQL.replace("meter_readings", "received")})
), ordered AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM nights),
following AS (SELECT o.day, a.house, a.window_start, a.window_end, a.power FROM alerts a JOIN ordered o ON a.day = o.before)
SELECT (DATE '1970-01-01' + coalesce(n.day, b.day)::INTEGER)::DATE AS run_day, coalesce(n.house, b.house) AS house_id,
       coalesce(n.window_start, b.window_start) AS window_start, coalesce(n.window_end, b.window_end) AS window_end,
       CASE WHEN b.house IS NULL THEN 'raised' WHEN n.house IS NULL THEN 'withdrawn' ELSE 'revised' END AS change, n.power
FROM alerts n FULL JOIN following b ON n.day = b.day AND n.house = b.house AND n.window_start = b.window_start
WHERE b.house IS NULL OR n.house IS NULL OR (n.power != b.power AND abs(n.power - b.power) > 1e-9 * greatest(abs(n.power), abs(b.power)))
"""
