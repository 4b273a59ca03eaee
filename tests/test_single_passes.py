"""Check that jobs collect their metrics without extra passes over the data, including on edge-case rows."""

from datetime import timedelta
from unittest import mock

import pytest

from hiremill.operators.dictionary import TechDictionary
from hiremill.plans import daily, demand_report, flows, master, monthly, text
from hiremill.sources.tables import create_literal_table
from tests.support import (
    FIRST_RUN_TIMESTAMP,
    assert_same_rows,
    with_read_counter,
    create_input_df,
    scraped,
    collect_sorted_values,
    without_counting_passes,
)

BASE_POSTING = {"id": "1", "job_url": "a", "description": "SQL"}
NULL_KEY_POSTING = {"id": None, "job_url": None, "title": None}
TECH_DICTIONARY = TechDictionary(frozenset({"python", "sql"}))


@pytest.fixture
def words(spark):
    return create_input_df(
        spark, "tech_tags", ("python", 9), ("sql", 8)
    ), create_input_df(spark, "skip_words")


def test_flow_reports_row_counts_without_extra_scans(spark, lake, words, tmp_path):
    scraped(spark, BASE_POSTING, BASE_POSTING, NULL_KEY_POSTING).drop(
        "scraped_at"
    ).write.parquet(f"{tmp_path}/first")
    duplicate_row = {"row_id": 7, "description": "Python"}
    postings_df, read_counter = with_read_counter(
        scraped(
            spark,
            BASE_POSTING,
            NULL_KEY_POSTING,
            NULL_KEY_POSTING,
            duplicate_row,
            duplicate_row,
        )
    )

    with without_counting_passes(spark):
        report = flows.run_demand_flow(
            lake, "monday", postings_df, *words, f"{tmp_path}/first"
        )

    assert read_counter.value == 3 * 5
    assert report.rows == {
        "daily": (5, 4),
        "months": (4, 4),
        "master": (4, 3),
        "text": (3, 3),
    }
    assert collect_sorted_values(report.top_technologies, "term", "postings") == [
        ("python", 1),
        ("sql", 1),
    ]
    resumed_report = flows.run_demand_flow(
        lake, "monday", postings_df, *words, f"{tmp_path}/first"
    )
    assert (resumed_report.stages_run, resumed_report.rows) == ([], report.rows)


def test_daily_row_count_includes_previous_runs_and_excludes_finalised_months(
    spark, lake, words, tiny_limits
):
    monthly.store_months(
        lake, scraped(spark, {"row_id": 8}), ["02-2026"], final=["02-2026"]
    )
    daily.store_runs(
        lake,
        scraped(
            spark,
            {
                **BASE_POSTING,
                "row_id": 9,
                "scraped_at": FIRST_RUN_TIMESTAMP + timedelta(days=1),
            },
        ),
    )
    report = flows.run_demand_flow(
        lake, "monday", scraped(spark, BASE_POSTING, BASE_POSTING, {}), *words
    )
    assert report.rows == {
        "daily": (3, 3),
        "months": (3, 3),
        "master": (3, 3),
        "text": (3, 3),
    }
    assert collect_sorted_values(lake.text.read(), "row_id") == [1, 3, 8]


def test_flow_reports_zero_counts_for_empty_input(spark, lake, words):
    report = flows.run_demand_flow(lake, "monday", scraped(spark), *words)
    assert set(report.rows.values()) == {(0, 0)}


@pytest.mark.parametrize(
    ("remove_duplicates", "added", "total"), [(True, 1, 3), (False, 3, 6)]
)
def test_append_counts_master_and_batch_rows_without_extra_scans(
    spark, lake, tmp_path, remove_duplicates, added, total
):
    scraped(spark, BASE_POSTING, BASE_POSTING, NULL_KEY_POSTING).write.parquet(
        f"{tmp_path}/first"
    )
    batch_df, read_counter = with_read_counter(
        scraped(spark, BASE_POSTING, NULL_KEY_POSTING, {"row_id": None})
    )
    report = master.append(
        spark, [batch_df], f"{tmp_path}/first", lake.master.path, remove_duplicates
    )
    assert (
        report.master_rows,
        report.rows_read,
        report.rows_added,
        report.total_rows,
    ) == (3, 3, added, total)
    assert read_counter.value == 3 * (2 if remove_duplicates else 1)


@pytest.mark.parametrize("with_cache", [False, True])
def test_report_computes_all_sections_in_single_pass(spark, lake, with_cache):
    madrid = ("Madrid, ES", "España", "Madrid")
    paris = ("Paris", "France", "Paris")
    junior_row = ("entry level", True, ["python", "sql"], *madrid)
    rows = [
        junior_row,
        junior_row,
        ("director", None, ["sql", "sql", None], *madrid),
        ("N/A", True, [], *paris),
        ("director", False, None, *madrid),
        (None, True, ["go"], None, None, None),
    ]
    schema = """job_level string, is_remote boolean, technologies array<string>,
        location string, country string, city string"""
    postings_df, read_counter = with_read_counter(
        create_literal_table(spark, rows, schema)
    )
    geo_cache_df = (
        create_input_df(spark, "geo_cache", madrid, paris) if with_cache else None
    )

    sections = demand_report.report(lake, postings_df, geo_cache_df)

    assert {
        name: [tuple(row) for row in counts_df.collect()]
        for name, counts_df in sections.items()
    } == {
        "level": [("director", 2), ("entry level", 2)],
        "technology": [("sql", 4), ("python", 2), (None, 1), ("go", 1)],
        "junior_technology": [("python", 2), ("sql", 2)],
        "remote": [("España|Madrid", 2), ("France|Paris", 1)],
        "province": [("Madrid", 4)],
    }
    assert read_counter.value == len(rows)


@pytest.mark.parametrize("size", [0, 3])
def test_report_is_empty_when_all_source_columns_are_missing(spark, lake, size):
    demand_report.report(lake, spark.range(size))
    assert lake.demand.read().count() == 0


def test_text_stage_skips_change_detection_for_new_batches(spark, lake, tmp_path):
    scraped(spark, BASE_POSTING, BASE_POSTING, NULL_KEY_POSTING).drop(
        "scraped_at"
    ).write.parquet(f"{tmp_path}/first")
    text.update_text_stage(lake, TECH_DICTIONARY, f"{tmp_path}/first")
    new_batch_df = scraped(
        spark,
        {**BASE_POSTING, "description": "Python"},
        NULL_KEY_POSTING,
        {"description": "Python"},
        {},
    )
    master.append(spark, [new_batch_df], f"{tmp_path}/first", lake.master.path)

    with without_counting_passes(spark), mock.patch.object(
        text, "measured", wraps=text.measured
    ) as measured_spy:
        report = text.update_text_stage(lake, TECH_DICTIONARY)

    assert report == text.TextReport(2, rows_processed=2, rows_reused=2, rows_removed=1)
    assert collect_sorted_values(measured_spy.call_args.args[0], "row_id") == [2]
    assert collect_sorted_values(
        lake.text.read(), "origin", "row_id", "technologies"
    ) == [
        ("master", 1, ["sql"]),
        ("master", 3, None),
        ("scraped", 3, ["python"]),
        ("scraped", 4, None),
    ]


@pytest.mark.parametrize(
    ("first", "rewritten", "processed_reused_removed"),
    [
        (
            [(1, 2, "sql"), (None, None, None)],
            [(1, 2, "sql"), (None, None, None), (1, 3, "sql")],
            (1, 2, 0),
        ),
        (
            [(1, 2, "sql"), (2, 1, "sql")],
            [(1, 2, "python"), (2, 1, "sql"), (3, None, ""), (4, 5, "sql")],
            (3, 1, 1),
        ),
        (
            [(1, 0, "sql"), (2, 0, "python")] * 2,
            [(1, 0, "sql"), (1, 0, "sql"), (2, 0, "python")],
            (1, 2, 2),
        ),
        ([(1, 0, "sql")], [], (0, 0, 1)),
        ([], [], (0, 0, 0)),
    ],
    ids=["nulls", "edits", "copies", "emptied", "empty"],
)
def test_incremental_update_matches_full_refresh_on_edge_cases(
    spark, lake, tmp_path, tiny_limits, first, rewritten, processed_reused_removed
):
    for name, rows in (("first", first), ("rewritten", rewritten)):
        create_literal_table(
            spark, rows, "row_id bigint, batch_no int, description string"
        ).write.parquet(f"{tmp_path}/{name}")
        report = text.update_text_stage(lake, TECH_DICTIONARY, f"{tmp_path}/{name}")
    assert report == text.TextReport(2, *processed_reused_removed)
    assert_same_rows(
        lake.text.read(),
        [
            (row_id, batch_no, [term] if term else None)
            for row_id, batch_no, term in rewritten
        ],
    )


@pytest.mark.parametrize("size", [0, 2])
def test_text_stage_reuses_all_rows_of_unchanged_master_without_batch_no(
    spark, lake, tmp_path, size
):
    scraped(spark, *[BASE_POSTING] * size).write.parquet(f"{tmp_path}/plain")
    reports = [
        text.update_text_stage(lake, TECH_DICTIONARY, f"{tmp_path}/plain")
        for _ in range(2)
    ]
    assert reports == [
        text.TextReport(2, size),
        text.TextReport(2, 0, rows_reused=size),
    ]
    assert collect_sorted_values(lake.text.read(), "technologies") == [["sql"]] * size
