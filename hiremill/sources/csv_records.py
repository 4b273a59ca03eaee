"""Parallel record parsing for multiline CSV files of any size.

Spark reads a multiline CSV file in a single task, because an arbitrary line may start inside or outside
a quoted cell. This module evaluates each file split for both initial quote states, then scans one summary
row per split in offset order to resolve the actual state at the start of each split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from hiremill.functions import csv_text
from hiremill.sources import filesystem

_SPLIT_KEY = ["path", "offset"]

# Whether a segment (a line or a split) ends inside quotes, given a closed or an open initial quote state.
_QUOTE_STATE_COLUMNS = ("if_closed", "if_open")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as (path, record_no, cells, quote_open). Each file's header is record 0.

    Blank lines between records and any byte-order mark are dropped. Line breaks within cells are preserved.
    """
    line = col("value")
    lines_df = spark.read.text(filesystem.escape_glob(path), lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
        (line.contains('"') & csv_text.has_unclosed_quote(line)).alias("if_closed"),
        csv_text.has_unclosed_quote(concat(lit('"'), line)).alias("if_open"),
    )
    # The split summaries and the records read the same columns from this shuffle, so the files are scanned once.
    lines_df = _accumulate_quote_states(lines_df, _SPLIT_KEY, "place").withColumn(
        "blank", col("line").isin("", "\r")
    )
    resolved_df = lines_df.join(_resolve_split_starts(lines_df), _SPLIT_KEY).withColumn(
        "quote_open", _select_by_quote_state(*map(col, _QUOTE_STATE_COLUMNS))
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    record_no = col("records_before") + count_if(~col("quote_open")).over(
        preceding_window
    )
    numbered_df = resolved_df.filter("quote_open OR NOT blank").withColumn(
        "record_no", record_no
    )
    # An unterminated quote makes the rest of the file one record. One line per split is enough to report it.
    keep_line = (col("record_no") < col("records_in_file")) | lead("place").over(
        split_window
    ).isNull()
    numbered_df = numbered_df.withColumn("needed", keep_line).filter("needed")

    sorted_lines = sort_array(
        collect_list(struct("offset", "place", "line", "quote_open"))
    ).alias("lines")
    record_text = array_join("lines.line", "\n")
    return (
        numbered_df.groupBy("path", "record_no")
        .agg(sorted_lines)
        .select(
            "path",
            "record_no",
            csv_text.split_cells(regexp_replace(record_text, r"\r\z", "")).alias(
                "cells"
            ),
            element_at("lines.quote_open", -1).alias("quote_open"),
        )
    )


def _select_by_quote_state(if_closed: Column, if_open: Column) -> Column:
    return when(col("starts_open"), if_open).otherwise(if_closed)


def _accumulate_quote_states(
    segments_df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Replace `_QUOTE_STATE_COLUMNS` with the cumulative state from the partition start through each segment.

    A segment either preserves its initial quote state, inverts it, or forces a fixed state. The result
    therefore depends only on the last forcing segment and the parity of the inversion count.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if_closed, if_open, is_reversed = *map(col, _QUOTE_STATE_COLUMNS), col("reversed")
    return (
        segments_df.withColumn(
            "reversed", count_if(if_closed & ~if_open).over(running_window) % 2 == 1
        )
        .withColumn(
            "forced",
            last(when(if_closed == if_open, if_open != is_reversed), True).over(
                running_window
            ),
        )
        .withColumns(
            {
                state_col: coalesce("forced", lit(state_col == "if_open"))
                != is_reversed
                for state_col in _QUOTE_STATE_COLUMNS
            }
        )
        .drop("reversed", "forced")
    )


def _resolve_split_starts(lines_df: DataFrame) -> DataFrame:
    """Return each split's `starts_open` flag and counts of complete records (`records_before`, `records_in_file`)."""
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        *(
            max_by(state_col, "place").alias(state_col)
            for state_col in _QUOTE_STATE_COLUMNS
        ),
        *(
            count_if(~col(state_col) & ~col("blank")).alias(f"records_{state_col}")
            for state_col in _QUOTE_STATE_COLUMNS
        ),
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    record_count = _select_by_quote_state(
        *(col(f"records_{state_col}") for state_col in _QUOTE_STATE_COLUMNS)
    )
    return (
        _accumulate_quote_states(splits_df, ["path"], "offset")
        .withColumn("starts_open", lag("if_closed", 1, False).over(file_window))
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .withColumn(
            "records_in_file", F.sum(record_count).over(Window.partitionBy("path"))
        )
        .select(*_SPLIT_KEY, "starts_open", "records_before", "records_in_file")
    )
