"""Console preview of results, for inspection only.

The one sink that brings rows to the Spark driver, and only a bounded number of
them: ``rows`` per batch or micro-batch. Production outputs go to Parquet or text
folders (:mod:`wattrise.sinks.files` and the streaming jobs' file sinks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, rows: int = 20) -> StreamingQuery | None:
    """Print up to ``rows`` rows: at once for a table, per micro-batch for a stream.

    A stream preview runs until the caller stops the returned query.
    """
    if df.isStreaming:
        return (
            df.writeStream.format("console")
            .option("numRows", rows)
            .option("truncate", "false")
            .outputMode("append")
            .start()
        )
    df.show(rows, truncate=False)
    return None
