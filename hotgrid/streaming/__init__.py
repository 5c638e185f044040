"""Structured Streaming jobs over landing folders of Parquet files.

Each ``start_*`` function starts a query with its checkpoint and returns the
``StreamingQuery`` (several for jobs with more than one sink). Restarting
with the same checkpoint resumes without lost or repeated rows: the sinks are
file sinks with their own commit log, or per-batch appends keyed by batch id.
"""
