"""Readers of the metering tables, synthetic generators, feeder parsing and stream sources."""
