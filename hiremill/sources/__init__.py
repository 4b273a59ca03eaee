"""Readers and writers for Parquet tables, collector CSV and log files, the location cache and the map."""
