"""wattrise: keyed event-time analytics for household electricity readings on Spark.

The library averages each household's readings over tumbling event-time windows,
finds runs of four positive, strictly rising averages and emits them as alerts. It
does so over batch DataFrames and Structured Streaming, generates repeatable
synthetic readings at scale, parses text frames from socket feeders, and renders
every record in the project's text layouts.

Every function is DataFrame in, DataFrame out; the job functions in
:mod:`wattrise.plans` and :mod:`wattrise.streaming` read tables from a folder,
write their outputs and return the result as a DataFrame.
"""

from wattrise.session import ensure_utc, scratch_root

__all__ = ["ensure_utc", "scratch_root"]
