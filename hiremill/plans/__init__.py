"""Pipeline jobs. Each reads DataFrames, commits its output to the lake and is safe to rerun after an interruption."""
