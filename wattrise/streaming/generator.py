"""Rate-limited generator streams and the main job as deployed on them.

The stream form of :mod:`wattrise.sources.generator`: a ``rate-micro-batch``
source produces tick ``v = 0, 1, 2, ...`` at ``rows_per_second`` ticks per
second, and tick ``v`` emits reading ``v`` of every valid run that has more
than ``v`` events. At any moment each run has emitted a prefix of its readings,
with the same values as the batch generator, and a restart resumes at the
checkpointed tick.

Runs are dealt into groups of about equal length, and a tick is only sent to groups
whose runs can still have a reading for it. So the join of ticks and runs handles at
most twice as many pairs as it gives readings, however few runs outlast the others.

Windows per run: every run keeps its own clock (a half-hourly run with many
households advances slowly, an hourly run quickly), so one event-time watermark
cannot close windows for all of them. Instead each window closes at the tick where
its run's clock first reaches the window end, or at the run's end. Most windows open and
close within one micro-batch. :class:`ClosingAverages` therefore adds up the readings of
each micro-batch as a table, writes the averages of the windows that have closed, and
carries only the sums of those still open.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattrise.functions.mean import added_sums, digit_rows, mean_of_ordinary_sums, mean_of_sums
from wattrise.session import ensure_utc, scratch_root
from wattrise.sinks.files import committed, make_dirs, publish
from wattrise.sinks.streams import append_to_folder, start
from wattrise.sources.tables import read_runs
from wattrise.sources.generator import BASE_MS, random_power, reading_time, valid_runs
from wattrise.streaming.pipeline import alerts_schema, averages_schema, rising_alert_stream

#: Tick time advances one second per tick index.
TICK_MS = 1000
WINDOW_MS = 6 * 3_600_000
#: Runs of like length that share a group; each tick is copied once for each group.
GROUP_RUNS = 256


def grouped_runs(runs: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Valid runs with their ``_length`` and ``_part``, and how many parts each length has.

    The length is the number of binary digits of a run's last index, so the runs of one
    length have between half as many readings and as many as the longest among them.
    """
    valid = valid_runs(runs).where(F.col("events") > 0)
    valid = valid.withColumn("_length", F.length(F.regexp_replace(F.bin(F.col("events") - 1), "^0", "")))
    # At most 64 rows, one for each length.
    sizes = [(r["_length"], -(-r["count"] // GROUP_RUNS)) for r in valid.groupBy("_length").count().collect()]
    parts = F.lit(1)
    for length, n in sizes:
        parts = F.when(F.col("_length") == length, n).otherwise(parts)
    return valid.withColumn("_part", F.pmod(F.xxhash64("run_id"), parts).cast("int")), sorted(sizes)


def tick_run_pairs(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Every tick with each run of a group that may still go on at it."""
    grouped, sizes = grouped_runs(runs)
    groups = []
    for length, n in sizes:
        parts = F.sequence(F.lit(0), F.lit(n - 1))
        group = F.transform(parts, lambda part: F.struct(F.lit(length).alias("_length"), part.alias("_part")))
        groups.append(F.when(F.shiftright("event_index", length) == 0, group))
    none = F.array().cast("array<struct<_length:int,_part:int>>")
    reached = F.flatten(F.array_compact(F.array(*groups))) if groups else none
    return ticks.select("*", F.inline(reached)).join(grouped, ["_length", "_part"])


def tick_stream(spark: SparkSession, rows_per_second: int, partitions: int | None = None) -> DataFrame:
    """Ticks ``event_index`` with ``tick_time``, watermarked with zero delay."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_second)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    ticks = reader.load()
    return ticks.select(
        F.col("value").alias("event_index"),
        F.timestamp_millis(F.col("value") * F.lit(TICK_MS)).alias("tick_time"),
    ).withWatermark("tick_time", "0 seconds")


def generated_stream(spark: SparkSession, runs: DataFrame, rows_per_second: int) -> DataFrame:
    """Readings of every valid run as a stream, ``event_index`` order within a run.

    A tick yields the reading of that index in every run that still goes on. Runs may be
    of any length, up to one that never ends.
    """
    return tick_readings(tick_stream(spark, rows_per_second), runs)


def tick_readings(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """The readings that some ticks yield, on a stream of ticks or a table."""
    joined = tick_run_pairs(ticks, runs).where(F.col("event_index") < F.col("events"))
    i = F.col("event_index")
    power = F.when(F.col("preset") == "ramp", (i * 2).cast("double")).otherwise(random_power(F.col("random_key"), i))
    return joined.select(
        "run_id",
        "event_index",
        F.pmod(i, F.col("houses")).alias("house_id"),
        reading_time(i, F.col("houses"), F.col("step_ms")).alias("ts"),
        power.alias("power"),
        "tick_time",
        "houses",
        "events",
        "step_ms",
    )


def closing_index(window_end_ms: Column, houses: Column, step_ms: Column, events: Column) -> Column:
    """First index whose reading time reaches ``window_end_ms``, capped at the run's end."""
    rounds = F.ceil((window_end_ms - F.lit(BASE_MS)) / step_ms).cast("long")
    return F.least(houses * (rounds - 1), events)


#: A window of a household; all its readings name the same closing tick.
WINDOW_KEYS = ["run_id", "house_id", "_start_ms", "_closes"]


def window_sums(readings: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Exact sums of the readings by :data:`WINDOW_KEYS`, added to ``earlier`` sums where given."""
    ts_ms = F.unix_millis(F.col("ts"))
    start_ms = ts_ms - F.pmod(ts_ms, F.lit(WINDOW_MS))
    closes = closing_index(start_ms + F.lit(WINDOW_MS), F.col("houses"), F.col("step_ms"), F.col("events"))
    rows = readings.select("run_id", "house_id", start_ms.alias("_start_ms"), closes.alias("_closes"), "power")
    sums = digit_rows(rows, "power").drop("power")
    return added_sums(sums if earlier is None else sums.unionByName(earlier), WINDOW_KEYS)


def averages_of_sums(sums: DataFrame, ordinary: bool = False) -> DataFrame:
    """The 6-hour averages that :func:`window_sums` come to; ``ordinary`` sums are all of band 0."""
    means = mean_of_ordinary_sums if ordinary else mean_of_sums
    return means(sums, WINDOW_KEYS).select(
        "run_id",
        "house_id",
        F.timestamp_millis("_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("_start_ms") + F.lit(WINDOW_MS)).alias("window_end"),
        "avg_power",
    )


def generated_averages(readings: DataFrame) -> DataFrame:
    """6-hour averages per run and house over a table of generated readings."""
    return averages_of_sums(window_sums(readings))


class ClosingAverages:
    """``foreachBatch`` function on ticks: 6-hour averages, each written once, when its run passes the window.

    For micro-batch ``k`` it writes ``open/batch-k``, the sums of the windows still open, and
    then ``averages/batch-k``. Each folder appears only once it is complete and is never
    rewritten, so a micro-batch that Spark repeats after a stop leaves nothing out or twice.
    """

    def __init__(self, runs: DataFrame, out_dir: str) -> None:
        self.runs = runs
        self.out_dir = out_dir

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.out_dir}/{kind}/batch-{batch_id:012d}"

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        spark = ticks.sparkSession
        if committed(spark, self._path("averages", batch_id)):
            return
        earlier = spark.read.parquet(self._path("open", batch_id - 1)) if batch_id else None
        passed = ticks.agg(F.max("event_index")).first()[0] + 1
        # Neighbouring ticks in one task, so that it adds up most of a window before the exchange.
        ticks = ticks.repartitionByRange(spark.sparkContext.defaultParallelism, "event_index")
        sums = window_sums(tick_readings(ticks, self.runs), earlier).persist()
        try:
            publish(sums.where(F.col("_closes") > passed), self._path("open", batch_id))
            closed = sums.where(F.col("_closes") <= passed)
            ordinary = closed.where("_band != 0").isEmpty()
            publish(averages_of_sums(closed, ordinary), self._path("averages", batch_id))
        finally:
            sums.unpersist()


def ticks_read(query: StreamingQuery) -> int:
    """How many ticks a query has processed since its checkpoint began."""
    progress = query.lastProgress
    end = json.loads(progress.json)["sources"][0]["endOffset"] if progress else None
    return int(end["offset"]) if end else 0


def run_until(
    query: StreamingQuery, ticks: int, poll_seconds: float = 0.5, timeout_seconds: float | None = None
) -> None:
    """Let a tick-driven query run until it has read more than ``ticks`` ticks, earlier runs included.

    Callers pass the last tick they need plus two batches' worth, so the
    watermark has moved past it and the windows it closes have been written.
    Where a time limit is given and passes first, the query is stopped and
    ``TimeoutError`` raised, as what it has written so far is no whole result.
    """
    deadline = None if timeout_seconds is None else time.time() + timeout_seconds
    while ticks_read(query) <= ticks:
        if query.exception() is not None:
            raise query.exception()
        if deadline is not None and time.time() >= deadline:
            query.stop()
            raise TimeoutError(f"the stream read {ticks_read(query)} of {ticks} ticks in {timeout_seconds} s")
        time.sleep(poll_seconds)
    # Stop between two micro-batches where they leave a pause; one that is cut off is
    # processed again when the query resumes.
    settle = time.time() + 2
    while query.status.get("isTriggerActive") and time.time() < settle:
        time.sleep(0.05)
    query.stop()


READINGS_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("event_index", T.LongType()),
        T.StructField("house_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("power", T.DoubleType()),
    ]
)


GENERATED_KEYS = (["run_id", "house_id"], [T.LongType(), T.LongType()])

#: Ticks per second unless the caller names a rate.
RATE = 10_000
#: Events of a run that never ends.
ENDLESS = 2**63 - 1


class GeneratedAlertJob:
    """The main job as deployed: generator stream to averages to alerts.

    Outputs under ``out_dir``: ``readings`` (the generated stream) and ``alerts`` (Parquet
    file sinks), and ``averages`` (a folder for each micro-batch), each query with its own
    checkpoint. A job on the same folder, with the same runs and rate, goes on where the
    last one stopped.
    """

    def __init__(self, spark: SparkSession, runs: DataFrame, out_dir: str, rows_per_second: int = RATE) -> None:
        self.spark = spark
        self.runs = runs
        self.out_dir = out_dir
        self.rows_per_second = rows_per_second
        ensure_utc(spark)

    def start(self, *outputs: str, interval: str = "1 second") -> dict[str, StreamingQuery]:
        """Start the queries that write the named outputs; they run until stopped."""
        # The alerts query needs a folder before the first averages arrive.
        make_dirs(self.spark, f"{self.out_dir}/averages/batch-start")
        build = {"readings": self._readings, "averages": self._averages, "alerts": self._alerts}
        return {name: build[name](interval) for name in outputs}

    def _readings(self, interval: str) -> StreamingQuery:
        stream = generated_stream(self.spark, self.runs, self.rows_per_second)
        return append_to_folder(stream.select(*READINGS_STREAM_SCHEMA.names), self.out_dir, "readings", interval)

    def _averages(self, interval: str) -> StreamingQuery:
        ticks = tick_stream(self.spark, self.rows_per_second)
        writer = ticks.writeStream.foreachBatch(ClosingAverages(self.runs, self.out_dir))
        return start(writer, ticks, f"{self.out_dir}/_checkpoints/averages", interval)

    def _alerts(self, interval: str) -> StreamingQuery:
        averages = self.spark.readStream.schema(averages_schema(*GENERATED_KEYS)).parquet(self._folder("averages"))
        return append_to_folder(rising_alert_stream(averages, *GENERATED_KEYS), self.out_dir, "alerts", interval)

    def _folder(self, output: str) -> str:
        return f"{self.out_dir}/averages/batch-*" if output == "averages" else f"{self.out_dir}/{output}"

    def run(self, *outputs: str, ticks: int | None = None) -> None:
        """Write the named outputs up to a tick, by default until every run has ended.

        Alerts follow as windows close, and are complete for all averages written.
        """
        if ticks is None:
            ticks = int(valid_runs(self.runs).agg(F.max("events")).first()[0] or 0) + 2 * self.rows_per_second
        queries = self.start(*outputs)
        try:
            for name in outputs:
                if name != "alerts":
                    run_until(queries[name], ticks)
            if "alerts" in queries:
                queries["alerts"].processAllAvailable()
        finally:
            for query in queries.values():
                query.stop()

    def written(self, output: str) -> DataFrame:
        schemas = {
            "readings": READINGS_STREAM_SCHEMA,
            "averages": averages_schema(*GENERATED_KEYS),
            "alerts": alerts_schema(*GENERATED_KEYS),
        }
        return self.spark.read.schema(schemas[output]).parquet(self._folder(output))


def synthetic_readings_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rate: int = RATE
) -> DataFrame:
    """The generator as a rate-limited stream per run, run until every run has ended."""
    out = out_dir or scratch_root(spark, "synthetic_readings_stream")
    job = GeneratedAlertJob(spark, read_runs(spark, tables_dir), out, rate)
    job.run("readings")
    return job.written("readings")


def generated_window_averages_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rate: int = RATE
) -> DataFrame:
    """6-hour averages of the generator streams, each written as its run passes the window."""
    out = out_dir or scratch_root(spark, "generated_window_averages_stream")
    job = GeneratedAlertJob(spark, read_runs(spark, tables_dir), out, rate)
    job.run("averages")
    return job.written("averages")


def generated_rising_alerts_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rate: int = RATE
) -> DataFrame:
    """The main job as deployed: generator streams to averages to alerts, to the end of every run."""
    out = out_dir or scratch_root(spark, "generated_rising_alerts_stream")
    job = GeneratedAlertJob(spark, read_runs(spark, tables_dir), out, rate)
    job.run("readings", "averages", "alerts")
    return job.written("alerts")


def ticks_per_day(runs: DataFrame) -> int:
    """Ticks in which every valid run passes at least one simulated day."""
    ticks = F.ceil(F.lit(86_400_000) / F.col("step_ms")) * F.col("houses")
    return int(valid_runs(runs).agg(F.max(ticks)).first()[0] or 1)


def endless_rising_alerts_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    rate: int | None = None,
    days: tuple[int, ...] = (2, 4),
) -> DataFrame:
    """The main job on runs without an event limit: every valid run goes on until the job is stopped.

    The job is stopped once every run has passed each number of simulated ``days``, and
    resumed from its checkpoints before the next; returns the alerts raised by then. The
    run with the most households needs the most ticks for a day, and by default the rate
    grows with it, to half a day a second.
    """
    runs = read_runs(spark, tables_dir)
    day = ticks_per_day(runs)
    rate = rate or max(1_000, day // 2)
    endless = runs.withColumn("events", F.when(F.col("events") >= 0, F.lit(ENDLESS)).otherwise(F.col("events")))
    job = GeneratedAlertJob(spark, endless, out_dir or scratch_root(spark, "endless_rising_alerts_stream"), rate)
    for passed in days:
        job.run("averages", "alerts", ticks=passed * day + 2 * rate)
    return job.written("alerts")
