"""Repeatable synthetic household readings, generated per requested run.

A run request names a preset, a household count ``H``, an event count ``n`` and
a random key. Row ``i`` (``0 <= i < n``) of a run is:

- ``house_id = i mod H`` (round robin over the households),
- ``ts = 2018-01-01 00:00 UTC + (floor(i / H) + 1) * step``: the clock moves one
  step before each round, so the first reading is one step after midnight,
- ``power`` uniform in ``[10, 30)``, or ``2 i`` for the ramp preset.

Presets: ``hourly`` (10 households by default, step 1 hour), ``half_hourly`` (any
``H``, step 30 minutes) and ``ramp`` (3 households by default, step 30 minutes).

The random power is a pure function of ``(random_key, i)``: the first 13 hex
digits of ``md5("<random_key>:<i>")`` read as a 52-bit fraction ``u``, and
``power = 10 + 20 u``. It is the same on every run, at any partitioning, and any
engine with md5 can reproduce it.

Work is spread by cutting every run into even chunks of at most ``chunk_rows``
indices, and into at least the run's requested parallelism, and dealing the
chunks round robin over tasks, so a single run of any size is generated by
many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2018-01-01 00:00:00 UTC in epoch milliseconds, the generators' base time.
BASE_MS = 1_514_764_800_000
HOUR_MS = 3_600_000
HALF_HOUR_MS = 1_800_000

#: Preset name -> (default household count or None, time step in ms).
PRESETS = {"hourly": (10, HOUR_MS), "half_hourly": (None, HALF_HOUR_MS), "ramp": (3, HALF_HOUR_MS)}

#: Largest number of indices one generation task expands at a time.
CHUNK_ROWS = 1_000_000


def normalized_preset(preset: Column) -> Column:
    """Preset name with surrounding blanks removed and case folded."""
    return F.lower(F.regexp_replace(preset, r"^\s+|\s+$", ""))


def valid_runs(runs: DataFrame, presets: tuple[str, ...] = tuple(PRESETS)) -> DataFrame:
    """Valid run requests as ``run_id, preset, houses, events, random_key, step_ms``.

    A run is valid when its normalized preset is one of ``presets``, its
    household count is positive (a null count takes the preset's default, and a
    preset without default is then invalid) and its event count is at least 0.
    """
    preset = normalized_preset(F.col("preset"))
    default_houses = F.lit(None).cast("long")
    step = F.lit(None).cast("long")
    for name, (houses, step_ms) in PRESETS.items():
        if houses is not None:
            default_houses = F.when(preset == name, F.lit(houses).cast("long")).otherwise(default_houses)
        step = F.when(preset == name, F.lit(step_ms).cast("long")).otherwise(step)
    houses = F.coalesce(F.col("houses").cast("long"), default_houses)
    return (
        runs.select(
            "run_id",
            preset.alias("preset"),
            houses.alias("houses"),
            "events",
            "random_key",
            step.alias("step_ms"),
            "parallelism",
        )
        .where(F.col("preset").isin(list(presets)))
        .where((F.col("houses") > 0) & (F.col("events") >= 0))
    )


def run_indices(spark_runs: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per run and index ``event_index`` from 0 to ``events - 1``.

    Each run is cut into even chunks: enough that none exceeds ``chunk_rows``
    indices, and as many as its requested ``parallelism``. The chunk rows are dealt
    round robin over as many tasks as the total of all indices needs, or as the most
    divided run asks for, so many small runs share few tasks. The values never
    depend on the cut.
    """
    runs = spark_runs.where(F.col("events") > 0)
    needed = F.ceil(F.col("events") / F.lit(chunk_rows)).cast("long")
    requested = F.coalesce(F.col("parallelism").cast("long"), F.lit(1).cast("long"))
    n_chunks = F.least(F.col("events"), F.greatest(needed, requested))
    chunks = runs.withColumn("_chunks", n_chunks).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_chunks") - 1))
    )
    size = runs.agg(F.sum(F.col("events").cast("decimal(38,0)")).alias("rows"), F.max(n_chunks).alias("most")).first()
    if not size.rows:
        return runs.withColumn("event_index", F.lit(None).cast("long")).where(F.lit(False))
    # Even split in exact integer arithmetic: every chunk gets ``events div chunks``
    # indices and the first ``events mod chunks`` chunks one more.
    base = F.expr("events div _chunks")
    extra = F.expr("events % _chunks")
    chunk = F.col("_chunk")
    lo = chunk * base + F.least(chunk, extra)
    hi = lo + base + F.when(chunk < extra, 1).otherwise(0) - 1
    return (
        chunks.repartition(max(int(size.most), -(-int(size.rows) // chunk_rows)))
        .withColumn("event_index", F.explode(F.sequence(lo, hi)))
        .drop("_chunk", "_chunks")
    )


def uniform_fraction(random_key: Column, index: Column) -> Column:
    """``u`` in ``[0, 1)``: 13 hex digits of ``md5("<key>:<index>")`` over ``16^13``."""
    digest = F.md5(F.concat_ws(":", random_key.cast("string"), index.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(float(16**13))


def random_power(random_key: Column, index: Column) -> Column:
    """Uniform power in ``[10, 30)`` for row ``index`` of the run with ``random_key``."""
    return F.lit(10.0) + F.lit(20.0) * uniform_fraction(random_key, index)


def reading_time(index: Column, houses: Column, step_ms: Column) -> Column:
    rounds = F.floor(index / houses).cast("long") + 1
    return F.timestamp_millis(F.lit(BASE_MS) + rounds * step_ms)


#: Power of a reading from its index, household and time.
PowerFunction = Callable[[Column, Column, Column], Column]


def synthetic_readings(
    runs: DataFrame, chunk_rows: int = CHUNK_ROWS, power: PowerFunction | None = None, step_ms: int | None = None
) -> DataFrame:
    """Readings of every valid run: ``run_id, event_index, house_id, ts, power``.

    ``power`` and ``step_ms`` replace the presets' power and time between readings.
    """
    valid = valid_runs(runs)
    rows = run_indices(valid, chunk_rows)
    i = F.col("event_index")
    house = F.pmod(i, F.col("houses"))
    ts = reading_time(i, F.col("houses"), F.lit(step_ms) if step_ms else F.col("step_ms"))
    if power is None:
        value = F.when(F.col("preset") == "ramp", (i * 2).cast("double")).otherwise(random_power(F.col("random_key"), i))
    else:
        value = power(i, house, ts)
    return rows.select("run_id", "event_index", house.alias("house_id"), ts.alias("ts"), value.alias("power"))


def java_int(value: Column) -> Column:
    """A long reduced to a 32-bit int with two's-complement wrap-around, as Java ints do."""
    return (F.pmod(value + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def ramp_readings(runs: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Integer ramp readings of valid ramp runs: ``run_id, event_index, house_id, ts, power``.

    ``house_id`` and ``power = 2 i`` are ints, as in the bounded test job.
    """
    valid = valid_runs(runs, presets=("ramp",))
    rows = run_indices(valid, chunk_rows)
    i = F.col("event_index")
    return rows.select(
        "run_id",
        "event_index",
        F.pmod(i, F.col("houses")).cast("int").alias("house_id"),
        reading_time(i, F.col("houses"), F.col("step_ms")).alias("ts"),
        java_int(i * 2).alias("power"),
    )
