"""Session settings the jobs rely on, and where jobs keep their intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as every layout and window here is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    return None


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder for one job run.

    Jobs write their intermediate and output tables here so that lineage is cut
    by durable files that survive the loss of an executor. The folder must be
    shared storage, so it is the checkpoint folder that the session names. Only a
    session with a ``local`` master, all in one process, may do without one and use
    its warehouse folder.
    """
    root = checkpoint_dir(spark)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    return f"{root.rstrip('/')}/wattrise/{name}-{uuid.uuid4().hex[:12]}"


#: State store of the streaming queries; keyed alert state requires it.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def stream_settings(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streaming queries in this block with state in RocksDB, split into ``partitions``.

    A query keeps the settings it starts with, and a checkpoint the count of its first
    run. The default is the cluster's parallelism (its total cores), so a bounded run
    neither starves nor floods the state stores. The session gets its own settings back.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
