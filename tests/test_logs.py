"""Tests for log parsing and sessionisation across block boundaries. All log lines are synthetic test data."""

from hiremill.operators import log_files
from hiremill.plans.logs import store_records
from tests.support import create_input_df, collect_sorted_values


def create_log_lines_df(spark, *lines: str, node: str = "a"):
    path = f"{node}/logs/scrape/2026-02-01.log"
    return create_input_df(
        spark,
        "log_lines",
        *((line_id, path, None, line) for line_id, line in enumerate(lines)),
    )


def test_assembles_multiline_records_across_blocks_and_when_file_starts_mid_record(
    spark, tiny_limits
):
    continuation_lines = [f"  part {i}" for i in range(30)]
    records_df = log_files.assemble_records(
        create_log_lines_df(
            spark,
            *continuation_lines,
            "05:00:00 - ERROR - a - b",
            *continuation_lines,
            "",
        )
    )
    assert collect_sorted_values(
        records_df, "line_id", "level", "message", "line_count"
    ) == [
        (0, None, "\n".join(continuation_lines), 30),
        (30, "ERROR", "\n".join(["a - b", *continuation_lines, ""]), 32),
    ]


def test_run_ends_on_completion_message_or_gap_over_fifteen_minutes(spark, tiny_limits):
    first_run_lines = ["05:00:00 - INFO - paso"] * 22 + [
        "05:15:00 - ERROR - paso",
        "05:15:00 - INFO - Proceso finalizado.",
    ]
    lines_df = create_log_lines_df(
        spark,
        *first_run_lines,
        "05:15:01 - INFO - paso",
        *["sigue"] * 20,
        "05:30:02 - INFO - paso",
    )
    assert collect_sorted_values(
        log_files.sessionise_runs(lines_df), "run_no", "records", "errors", "finished"
    ) == [
        (1, 24, 1, True),
        (2, 1, 0, False),
        (3, 1, 0, False),
    ]


def test_reingesting_log_file_preserves_records_from_other_nodes(spark, lake):
    store_records(lake, create_log_lines_df(spark, "05:00:00 - INFO - a1"))
    store_records(lake, create_log_lines_df(spark, "05:00:00 - INFO - b1", node="b"))
    stored_df = store_records(
        lake, create_log_lines_df(spark, "05:00:00 - INFO - a1", "05:00:01 - INFO - a2")
    )
    assert collect_sorted_values(stored_df, "message") == ["a1", "a2", "b1"]
