"""Reassemble log lines (line_id, path, modified_at, line) into records, runs and files.

These operations depend on line order within a file, and one oversized file can account for much of the data.
To avoid processing a whole file in one task, lines are partitioned into blocks of consecutive line IDs.
Only one summary row per block is sorted within each file, to propagate state across block boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from hiremill.functions import log_text
from hiremill.functions.paths import parent_folder, folders_above, log_date, log_script
from hiremill.operators.dedupe import dedupe_by_key
from hiremill.operators.joins import lookup_join, measured
from hiremill.operators.ranking import top_n_per_group
from hiremill.session import rows_per_task
from hiremill.sources.workspace import materialise

SCRAPE_SCRIPT = "scrape"

# Prefix of the scrape script's final message, and the inactivity gap after which a run is considered aborted.
RUN_FINISHED_MESSAGE = "Proceso finalizado"
MAX_INACTIVITY_GAP = timedelta(minutes=15)


def with_script_and_date(df: DataFrame) -> DataFrame:
    """Keep rows whose path is a script's daily log, and add the `script` and `log_date` parsed from the path."""
    parsed = df.withColumns(
        {"script": log_script(col("path")), "log_date": log_date(col("path"))}
    )
    return parsed.filter(col("log_date").isNotNull())


def parse_record_starts(lines: DataFrame) -> DataFrame:
    """Return the lines that start a record, with `script`, `level` and `logged_at`. Supports streaming input."""
    line = col("line")
    return with_script_and_date(
        lines.filter(log_text.is_record_start(line))
    ).withColumns(
        {
            "level": log_text.parse_log_level(line),
            "logged_at": log_text.parse_log_timestamp(line, col("log_date")),
        }
    )


def _with_block(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "block",
        shiftright("line_id", rows_per_task(lines.sparkSession).bit_length() - 1),
    )


def _concat_ordered(order_col: str, text_col: str) -> Column:
    """Return an aggregate expression that joins `text_col` values with newlines, sorted by `order_col`."""
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], "\n"
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per log record, with continuation lines appended to the message.

    Lines before a file's first record form a separate record with no level or timestamp.
    """
    start_line_id = when(log_text.is_record_start(col("line")), col("line_id"))
    marked = _with_block(lines).select(
        "path", "block", "line_id", "line", start_line_id.alias("start")
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_records = marked.groupBy("path", "block").agg(
        F.max(F.max("start")).over(preceding_blocks).alias("open_record")
    )
    running_window = (
        Window.partitionBy("path", "block")
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = marked.join(open_records, ["path", "block"]).withColumn(
        "start", coalesce(F.max("start").over(running_window), "open_record")
    )
    records = forward_filled.groupBy("start", "path").agg(
        F.min("line_id").alias("line_id"),
        _concat_ordered("line_id", "line").alias("text"),
        F.count("*").cast("int").alias("line_count"),
    )
    text = col("text")
    return with_script_and_date(records).select(
        "line_id",
        "path",
        "script",
        "log_date",
        when(
            col("start").isNotNull(),
            log_text.parse_log_timestamp(text, col("log_date")),
        ).alias("logged_at"),
        log_text.parse_log_level(text).alias("level"),
        log_text.parse_log_message(text).alias("message"),
        "line_count",
    )


def sessionise_runs(
    lines: DataFrame,
    script: str = SCRAPE_SCRIPT,
    max_gap: timedelta = MAX_INACTIVITY_GAP,
) -> DataFrame:
    """Sessionise a script's logs into runs. A run ends at its completion message or a gap longer than `max_gap`."""
    record_starts = parse_record_starts(
        lines.filter(col("path").contains(f"/logs/{script}/"))
    ).filter(col("script") == script)
    records = _with_block(record_starts).select(
        "path",
        "block",
        "line_id",
        col("logged_at").alias("started_at"),
        col("logged_at").alias("ended_at"),
        lit(1).alias("records"),
        (col("level") == "ERROR").cast("int").alias("errors"),
        log_text.parse_log_message(col("line"))
        .startswith(RUN_FINISHED_MESSAGE)
        .alias("finished"),
    )
    # Records, run segments and blocks share these columns, so the same logic applies at every level.
    agg_exprs = [
        F.min("line_id").alias("line_id"),
        min_by("started_at", "line_id").alias("started_at"),
        max_by("ended_at", "line_id").alias("ended_at"),
        F.sum("records").alias("records"),
        F.sum("errors").alias("errors"),
        max_by("finished", "line_id").alias("finished"),
    ]

    def count_run_boundaries(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("line_id")
        gap = col("started_at") - lag("ended_at").over(window)
        return count_if(lag("finished").over(window) | (gap > lit(max_gap))).over(
            window
        )

    with_boundaries = records.withColumn(
        "inner_breaks", count_run_boundaries("path", "block")
    )
    segments = materialise(
        with_boundaries.groupBy("path", "block", "inner_breaks").agg(*agg_exprs)
    )
    blocks = segments.groupBy("path", "block").agg(
        F.max("inner_breaks").alias("breaks"), *agg_exprs
    )
    prior_inner_boundaries = F.sum("breaks").over(
        Window.partitionBy("path").orderBy("line_id")
    ) - col("breaks")
    block_offsets = blocks.select(
        "path",
        "block",
        (count_run_boundaries("path") + prior_inner_boundaries).alias("earlier_breaks"),
    )
    run_no = (
        (col("earlier_breaks") + col("inner_breaks") + 1).cast("int").alias("run_no")
    )
    return (
        segments.join(block_offsets, ["path", "block"])
        .groupBy("path", run_no)
        .agg(*agg_exprs)
        .drop("line_id")
    )


def tail_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return the last `count` lines of each file. `from_end` is 1 for the last line."""
    last_lines = top_n_per_group(
        lines, ["path"], [desc("line_id")], count, rank="from_end"
    )
    return last_lines.select("path", "from_end", "line_id", "line")


def latest_file_per_folder(lines: DataFrame, suffix: str = ".log") -> DataFrame:
    """Return (folder, path, modified_at) for the most recently modified file in each folder."""
    lines_by_path = lines.filter(
        col("path").endswith(suffix) & col("path").contains("/")
    ).groupBy("path")
    files = lines_by_path.agg(F.max("modified_at").alias("modified_at")).withColumn(
        "folder", parent_folder(col("path"))
    )
    latest_files = dedupe_by_key(files, ["folder"], [desc("modified_at"), desc("path")])
    return latest_files.select("folder", "path", "modified_at")


def with_file_content(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add `line_count` and `content` to `files`. Each file's content is a single value, so it must be under 2 GB."""
    files = materialise(files)
    file_lines = lookup_join(
        lines.select("path", "line_id", "line"),
        files.select("path"),
        ["path"],
        ["line_id"],
        "left_semi",
    )
    blocks = _with_block(file_lines).groupBy("path", "block")
    chunks = blocks.agg(
        F.count("*").alias("lines"), _concat_ordered("line_id", "line").alias("piece")
    )
    contents = chunks.groupBy("path").agg(
        F.sum("lines").alias("line_count"),
        _concat_ordered("block", "piece").alias("content"),
    )
    return contents.join(files, "path").select(*files.columns, "line_count", "content")


def summarise_log_tree(
    lines: DataFrame, script: str = SCRAPE_SCRIPT, count: int = 20
) -> DataFrame:
    """Summarise each folder recursively: log file count, latest file with its last `count` lines, and `script` runs.

    Lines are aggregated to one row per file before each file is exploded to its ancestor folders.
    """
    logs = lines.filter(col("path").endswith(".log"))
    unfinished_count = count_if(~col("finished")).alias("unfinished")
    run_counts = (
        sessionise_runs(logs, script)
        .groupBy("path")
        .agg(F.count("*").alias("runs"), unfinished_count)
    )
    files = (
        logs.groupBy("path")
        .agg(F.max("modified_at").alias("modified_at"))
        .join(run_counts, "path", "left")
        .fillna(0)
    )
    folders = measured(
        files.withColumn("folder", explode(folders_above(col("path"))))
        .groupBy("folder")
        .agg(
            F.count("*").alias("file_count"),
            F.max(struct("modified_at", "path"))["path"].alias("path"),
            F.max("modified_at").alias("modified_at"),
            F.sum("runs").alias("scrape_runs"),
            F.sum("unfinished").alias("unfinished_runs"),
        )
    )
    latest_file_lines = folders.look_up(
        logs.select("path", "line_id", "line"), ["path"], ["line_id"], "left_semi"
    )
    tails = (
        tail_lines(latest_file_lines, count)
        .groupBy("path")
        .agg(_concat_ordered("line_id", "line").alias("last_lines"))
    )
    return folders.rows.join(tails, "path", "left").select(
        "folder",
        "file_count",
        col("path").alias("newest_path"),
        "modified_at",
        "last_lines",
        "scrape_runs",
        "unfinished_runs",
    )
