"""Batch jobs over window averages published by an upstream aggregator.

Published averages may repeat (exact copies and conflicting values for the same
window) and arrive late. A household's sequence is its rows with a start and a
value, repeats included, ordered by ``window_start`` and then ``avg_power``
ascending with NaN last; the rising pattern runs over that sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattrise.functions.layouts import average_line
from wattrise.operators.patterns import blocked_lags, collapse_repeats, match_steps, repeated_rising_matches, time_block
from wattrise.operators.readings import usable
from wattrise.session import ensure_utc
from wattrise.sources.tables import read_averages


#: Windows in a time block of published averages, a week: a household's weeks are matched in
#: different tasks.
SEQUENCE_BLOCK = 28


def sequenced_averages(averages: DataFrame) -> DataFrame:
    """Published averages that can take part in a sequence: start and value present."""
    return usable(averages, ["house_id", "window_start", "avg_power"])


def matches_over_published(averages: DataFrame, partitions: int | None = None) -> DataFrame:
    block = time_block(windows=SEQUENCE_BLOCK)
    return repeated_rising_matches(sequenced_averages(averages), "house_id", partitions=partitions, block=block)


def alerts_from_matches(matches: DataFrame) -> DataFrame:
    last = F.col("step_4")
    return matches.select(
        "house_id",
        last["avg_power"].alias("power"),
        last["window_start"].alias("window_start"),
        last["window_end"].alias("window_end"),
    )


def steps_from_matches(matches: DataFrame) -> DataFrame:
    return match_steps(matches, "house_id")


def rising_alerts_from_averages(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Rising-average alerts over the published averages."""
    ensure_utc(spark)
    return alerts_from_matches(matches_over_published(read_averages(spark, tables_dir), partitions))


def rising_match_steps(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Every rising match over the published averages with all four steps."""
    ensure_utc(spark)
    return steps_from_matches(matches_over_published(read_averages(spark, tables_dir), partitions))


def rising_sequences(averages: DataFrame, least: int = 4, block: Column | None = None) -> DataFrame:
    """Longest stretches of a household's successive entries that are positive and strictly rising.

    Lists those of at least ``least`` entries. Rises are found in each time block, with the
    last entry before it in view, and numbered on from block to block, so that a sequence may
    span any number of them while no task sorts more than one.
    """
    block = time_block(windows=SEQUENCE_BLOCK) if block is None else block
    value, order = F.col("avg_power"), ["window_start", "avg_power", "window_end", "copy"]
    # A repeated entry ends one sequence with its first copy and may start another with its
    # last; copies between them stand alone.
    entries = collapse_repeats(sequenced_averages(averages), ["house_id"])
    entries = entries.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2)).cast("int"))))
    entries = blocked_lags(entries, ["house_id"], order, 1, order, block)
    before = F.col("_step1_avg_power")
    goes_on = F.coalesce((before > 0) & (value > before) & ~F.isnan(value), F.lit(False))
    rows = entries.select("house_id", *order, (~goes_on).cast("long").alias("_new"), block.alias("_block"))

    within = Window.partitionBy("house_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    blocks = Window.partitionBy("house_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    started = rows.groupBy("house_id", "_block").agg(F.sum("_new").alias("_started"))
    started = started.withColumn("_started", F.coalesce(F.sum("_started").over(blocks), F.lit(0)))
    rows = rows.withColumn("_run", F.sum("_new").over(within)).join(started, ["house_id", "_block"])
    runs = rows.where((value > 0) & ~F.isnan(value)).groupBy("house_id", (F.col("_started") + F.col("_run")).alias("_run"))
    found = runs.agg(
        F.min("window_start").alias("sequence_start"),
        F.max("window_end").alias("sequence_end"),
        F.count("*").alias("entries"),
        F.min(value).alias("first_avg"),
        F.max(value).alias("last_avg"),
    )
    return found.where(F.col("entries") >= least).drop("_run")


def rising_average_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rising sequences over the published averages, where alerts report each further window."""
    ensure_utc(spark)
    return rising_sequences(read_averages(spark, tables_dir))


def average_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published averages as ``OperationContext [...]`` lines."""
    ensure_utc(spark)
    rows = read_averages(spark, tables_dir).where(
        F.col("window_start").isNotNull() & F.col("avg_power").isNotNull()
    )
    return rows.select(average_line("house_id", "window_start", "window_end", "avg_power").alias("line"))


_PUBLISHED_STEPS_SQL = """
WITH seq AS (
  SELECT house_id, window_start, window_end, avg_power FROM window_averages
  WHERE window_start IS NOT NULL AND avg_power IS NOT NULL
)
SELECT *,
       lag(avg_power, 3) OVER w AS a1, lag(avg_power, 2) OVER w AS a2, lag(avg_power, 1) OVER w AS a3,
       lag(window_start, 3) OVER w AS s1, lag(window_start, 2) OVER w AS s2, lag(window_start, 1) OVER w AS s3
FROM seq
WINDOW w AS (PARTITION BY house_id ORDER BY window_start, avg_power)
"""

_RISING = """
WHERE NOT isnan(a1) AND NOT isnan(a2) AND NOT isnan(a3) AND NOT isnan(avg_power)
  AND 0 < a1 AND a1 < a2 AND a2 < a3 AND a3 < avg_power
"""

#: Rising-average alerts over published averages, brute force over every row, in DuckDB SQL.
RISING_ALERTS_FROM_AVERAGES_SQL = f"""
SELECT house_id, avg_power AS power, window_start, window_end
FROM ({_PUBLISHED_STEPS_SQL}) {_RISING}
"""

#: Every rising match with its four steps, in DuckDB SQL.
RISING_MATCH_STEPS_SQL = f"""
SELECT house_id, s1 AS first_start, a1 AS first_avg, s2 AS second_start, a2 AS second_avg,
       s3 AS third_start, a3 AS third_avg, window_start AS fourth_start, avg_power AS fourth_avg
FROM ({_PUBLISHED_STEPS_SQL}) {_RISING}
"""

#: Longest rising stretches of at least four published averages, in DuckDB SQL.
RISING_AVERAGE_SEQUENCES_SQL = """
WITH entries AS (
  SELECT *, row_number() OVER w AS n, lag(avg_power) OVER w AS before
  FROM window_averages WHERE window_start IS NOT NULL AND avg_power IS NOT NULL
  WINDOW w AS (PARTITION BY house_id ORDER BY window_start, avg_power, window_end)
), cut AS (
  SELECT *, max(CASE WHEN before > 0 AND NOT isnan(before) AND NOT isnan(avg_power) AND avg_power > before
                     THEN 0 ELSE n END) OVER (PARTITION BY house_id ORDER BY n) AS first
  FROM entries
)
SELECT house_id, min(window_start) AS sequence_start, max(window_end) AS sequence_end, count(*) AS entries,
       min(avg_power) AS first_avg, max(avg_power) AS last_avg
FROM cut WHERE avg_power > 0 AND NOT isnan(avg_power)
GROUP BY house_id, first HAVING count(*) >= 4
"""
