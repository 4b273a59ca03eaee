"""Predefined queries that run the jobs and analyses on a data folder, each as `name(spark, data_dir) -> DataFrame`.

Queries that write data use a new lake in the shared scratch folder; the data folder is read-only.
Where a result can be expressed in SQL, the equivalent DuckDB statement is defined next to the query as `<NAME>_SQL`.
"""
