"""Sinks: Parquet tables and text folders."""
