"""Batch sinks: Parquet tables and text folders, written then read back.

Jobs write each output to durable files and continue from the files, which cuts
the lineage: a lost executor never forces the upstream aggregation to rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet at ``path``; fails where something stands there already."""
    if partitions:
        df = df.repartition(partitions)
    df.write.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    write_table(df, path, partitions)
    return spark.read.parquet(path)


def write_text(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one record per line from a string column as a text folder."""
    df.select(column).write.text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a batch write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def committed_under(spark: SparkSession, pattern: str) -> list[str]:
    """Completed batch writes whose path matches ``pattern``, in the order of their names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getParent()) for s in system.globStatus(hpath) or [])


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a name that is still free; fails rather than leave it where it was."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    system = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(new) or not system.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet so that ``path`` appears once, complete, and never changes.

    A step that is repeated after an interruption finds its earlier result and leaves
    it. What an interrupted write left stays under ``_unfinished``, where no reader looks.
    """
    spark, parent = df.sparkSession, path.rsplit("/", 1)[0]
    if committed(spark, path):
        return
    aside = f"{parent}/_unfinished/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(aside)
    rename(spark, aside, path)
