"""Structured Streaming jobs: admission with zero-delay lateness, window closing, stateful alerts."""
