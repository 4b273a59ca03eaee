"""Test helpers for building input DataFrames, comparing rows and injecting failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession

from hiremill.schema import SCRAPED_SCHEMA
from hiremill.sources import filesystem
from hiremill.sources.tables import SCHEMAS, create_literal_table, table_path
from hiremill.sources.versioned import VersionedTable

FIRST_RUN_TIMESTAMP = datetime(2026, 2, 1, 5)


def scraped(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build scraped postings with row IDs from 1. By default, each row is unique and belongs to the first run."""
    full_rows = []
    for position, row in enumerate(rows, 1):
        row_id = row.get("row_id", position)
        defaults = {
            "row_id": row_id,
            "scraped_at": FIRST_RUN_TIMESTAMP,
            "id": f"id{row_id}",
            "job_url": f"url{row_id}",
            "title": f"job{row_id}",
        }
        full_rows.append(
            tuple((defaults | row).get(name) for name in SCRAPED_SCHEMA.names)
        )
    return create_literal_table(spark, full_rows, SCRAPED_SCHEMA.toDDL())


def create_input_df(spark: SparkSession, table_name: str, *rows: tuple) -> DataFrame:
    return create_literal_table(spark, rows, SCHEMAS[table_name])


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for one column or tuples for several."""
    sorted_rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(
    table: VersionedTable, after_commits: int = 0
) -> Iterator[None]:
    """Inject and expect a job failure after files are written for `table` but before they are committed."""
    original_create_text = filesystem.create_text
    allowed_commits = iter(range(after_commits))

    def failing_create_text(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(f"{table.path}/") and next(allowed_commits, None) is None:
            raise SimulatedJobFailure
        original_create_text(spark, path, text)

    with mock.patch.object(
        filesystem, "create_text", failing_create_text
    ), pytest.raises(SimulatedJobFailure):
        yield


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Make each task's first attempt fail after emitting its rows, simulating executor loss."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that is incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def without_counting_passes(spark: SparkSession) -> Iterator[None]:
    """Fail if the enclosed job calls `DataFrame.count()`, which scans a table just for its row count."""
    with mock.patch.object(
        type(spark.range(0)),
        "count",
        side_effect=AssertionError("a pass only to count rows"),
    ):
        yield


def write_files(root: Path, contents: dict[str, str]) -> list[str]:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return [str(root / name) for name in contents]
