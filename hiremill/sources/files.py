"""Read collector files from a file system using the same schemas as files shipped from other machines."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hiremill.functions.dates import format_month_str
from hiremill.sources import filesystem
from hiremill.sources.tables import SCHEMAS, create_literal_table

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _decode_binary_files(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        "path",
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").cast("string").alias("content"),
    )


def read_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return one row (path, modified_at, content) per file matching any of the glob `patterns`."""
    patterns = [
        pattern for pattern in patterns if filesystem.glob_exists(spark, pattern)
    ]
    # Spark's file scan skips zero-byte files, but they must appear in the audit.
    empty_file_rows = [
        (path, None, "")
        for pattern in patterns
        for path in filesystem.list_empty_files(spark, pattern)
    ]
    empty_files_df = create_literal_table(spark, empty_file_rows, SCHEMAS["csv_files"])
    return (
        _decode_binary_files(
            spark.read.format("binaryFile").load(patterns)
        ).unionByName(empty_files_df)
        if patterns
        else empty_files_df
    )


def read_node_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the daily and monthly files of every node directory under `root`, with paths relative to `root`."""
    files_df = read_files(
        spark, [f"{filesystem.escape_glob(root)}/*/{{scraps,data_mensual}}/*/*"]
    )
    return files_df.withColumn("path", substring_index("path", "/", -4))


def read_daily_files(
    spark: SparkSession, root: str, month: date | None = None
) -> DataFrame:
    """Read the files in the daily directories under `root`, which may be a glob matching several nodes.

    If `month` is given, directories for other months are pruned before file listing.
    """
    return read_files(
        spark, [f"{root}/scraps/{f'*-{format_month_str(month)}' if month else '*'}/*"]
    )


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age, with a soft limit of `max_bytes` per micro-batch.

    By default, Spark ignores files more than a week older than the newest file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def stream_daily_files(
    spark: SparkSession, root: str, max_bytes: int | None = None
) -> DataFrame:
    """Streaming version of `read_daily_files`. Files must be fully written before being moved into place.

    Zero-byte files never appear in the stream, so unlike in a batch run they are not reported as skipped.
    """
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA, max_bytes).format(
        "binaryFile"
    )
    return _decode_binary_files(reader.load(f"{root}/scraps/*/*.csv"))


def read_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Recursively read the `.log` files under `log_dir` as one row (line_id, path, modified_at, line) per line.

    `log_dir` may be a glob. If it does not exist, log a warning and return an empty DataFrame.

    Large files are read in splits. A split never has more lines than bytes, so its byte offset plus the
    row number within the split orders the whole file without shuffling it into a single partition.
    """
    if not filesystem.glob_exists(spark, log_dir):
        log.warning("No log folder at %s", log_dir)
        return create_literal_table(spark, [], SCHEMAS["log_lines"])
    lines_df = spark.read.text(
        log_dir, recursiveFileLookup=True, pathGlobFilter="*.log"
    ).select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("path"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("line"),
    )
    split_line_no = row_number().over(
        Window.partitionBy("path", "offset").orderBy("arrival")
    )
    line_id = when(col("offset") == 0, split_line_no - 1).otherwise(
        col("offset") + split_line_no
    )
    return lines_df.select(line_id.alias("line_id"), "path", "modified_at", "line")
