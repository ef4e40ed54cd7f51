"""Batch jobs: each reads tables from a folder and returns its result as a DataFrame."""
