"""Streaming jobs that incrementally update stored results as files arrive.

Each job is one Structured Streaming query from a file source to appended Parquet files or to running totals.
Source offsets, state and output files are committed together, so input is processed exactly once across restarts.
No job uses a watermark: deduplication keys never expire, and rows that arrive weeks late are still counted.
"""
