"""Tests for daily runs and monthly datasets: stored output, reports, reruns and failure recovery."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from hiremill.cli import main
from hiremill.operators.search import build_search_grid
from hiremill.plans import daily, monthly
from tests.support import (
    create_input_df,
    scraped,
    stopped_before_commit,
    collect_sorted_values,
)

RUN_TIMESTAMP = datetime(2026, 3, 20, 5)
DECEMBER = datetime(2025, 12, 1, 5)
NEW_YEARS_EVE = datetime(2025, 12, 31, 17, 30)
JANUARY = datetime(2026, 1, 1, 5)


@pytest.fixture
def listings(spark):
    ages = [
        timedelta(0),
        timedelta(seconds=1),
        timedelta(hours=2),
        timedelta(hours=24),
        timedelta(hours=24, seconds=1),
    ]
    posting = {"site": "alpha", "location": "Madrid"}
    df = scraped(
        spark,
        *(
            {
                **posting,
                "scraped_at": RUN_TIMESTAMP - age,
                "title": f"Data Engineer {age}",
            }
            for age in ages
        ),
    )
    return df.withColumnsRenamed(
        {"row_id": "listing_id", "scraped_at": "posted_at"}
    ).drop("search_location", "search_query")


@pytest.fixture
def turn_of_year(spark):
    return scraped(
        spark,
        {"scraped_at": NEW_YEARS_EVE, "job_url": "a"},
        {"scraped_at": DECEMBER, "job_url": "a"},
        {"scraped_at": NEW_YEARS_EVE},
        {"scraped_at": JANUARY, "job_url": "a"},
    )


def read_monthly_rows(lake):
    return collect_sorted_values(lake.months.read(), "month", "is_final", "row_id")


def test_default_grid_has_thirty_local_and_six_remote_searches(spark):
    assert collect_sorted_values(
        build_search_grid(spark, ["alpha"]), "search_no", "remote_only"
    ) == [(n, n > 30) for n in range(1, 37)]


def test_scrape_uses_24_hour_lookback_and_rerun_overwrites_partition(
    spark, lake, listings, caplog
):
    search_plan_df = build_search_grid(
        spark, ["alpha"], roles=["data engineer"], cities=["Madrid"]
    )
    report = daily.scrape(lake, listings, search_plan_df, RUN_TIMESTAMP, RUN_TIMESTAMP)
    assert collect_sorted_values(lake.daily.read(), "listing_id") == [2, 3, 4]
    assert collect_sorted_values(report.searches, "search_no", "returned") == [
        (1, 3),
        (2, 0),
    ]
    assert collect_sorted_values(report.runs, "rows_before", "rows_after") == [(3, 3)]
    assert [r.message for r in caplog.records if r.levelname == "WARNING"] == [
        "Run of 2026-03-20 05:00:00: 0 results for data engineer in Spain"
    ]

    daily.scrape(
        lake, listings, search_plan_df, RUN_TIMESTAMP, RUN_TIMESTAMP, results_per_site=2
    )
    assert collect_sorted_values(lake.daily.read(), "listing_id") == [2, 3]
    assert (
        lake.daily.latest()
        .folders[0]
        .endswith("/scrape_date=2026-03-20/scrape_time=05-00-00")
    )


def test_empty_run_is_reported_but_writes_no_partitions(spark, lake, listings):
    later_timestamp = datetime(2026, 5, 1, 17, 45)
    report = daily.scrape(
        lake,
        listings,
        build_search_grid(spark, ["alpha"]),
        later_timestamp,
        later_timestamp + timedelta(days=1),
    )
    assert collect_sorted_values(report.searches, "returned") == [0] * 72
    assert lake.daily.latest().folders == []


def test_overwriting_run_preserves_other_runs_on_same_day(spark, lake):
    evening_timestamp = RUN_TIMESTAMP.replace(hour=17)
    daily.dedupe_and_store_runs(
        lake,
        scraped(
            spark, {"scraped_at": RUN_TIMESTAMP}, {"scraped_at": evening_timestamp}
        ),
    )
    daily.dedupe_and_store_runs(
        lake, scraped(spark, {"row_id": 3, "scraped_at": evening_timestamp})
    )
    assert collect_sorted_values(lake.daily.read(), "row_id") == [1, 3]


def test_manual_consolidation_preserves_daily_runs_and_final_dataset(
    lake, turn_of_year, caplog
):
    daily.store_runs(lake, turn_of_year)
    for _ in range(2):
        report = monthly.consolidate_month(lake, date(2025, 12, 31))
    assert report == monthly.MonthReport("12-2025", days_read=2, rows_read=3)
    assert read_monthly_rows(lake) == [("12-2025", False, 2), ("12-2025", False, 3)]

    monthly.consolidate_month(
        lake, date(2026, 1, 1), final=True, rows=turn_of_year.filter("row_id = 1")
    )
    monthly.consolidate_month(lake, date(2025, 12, 31))
    assert read_monthly_rows(lake) == [("12-2025", True, 1)]
    assert "12-2025 is final already" in caplog.text
    assert lake.daily.read().count() == 4


def test_master_gets_only_final_rows_when_run_arrives_between_consolidations(
    spark, lake, turn_of_year
):
    daily.store_runs(lake, turn_of_year.filter("row_id IN (1, 3)"))
    monthly.consolidate_month(lake, date(2025, 12, 31))
    daily.store_runs(lake, turn_of_year.filter("row_id = 2"))
    monthly.consolidate_month(lake, date(2026, 1, 1), final=True)
    assert (
        main(["append", "--lake", lake.root, "--datasets", lake.months.path], spark)
        == 0
    )
    assert collect_sorted_values(lake.master.read(), "row_id") == [2, 3]


def test_consolidating_empty_month_is_noop(lake, turn_of_year, caplog):
    assert monthly.consolidate_month(lake, date(2025, 12, 1)) == monthly.MonthReport(
        "12-2025"
    )
    daily.store_runs(lake, turn_of_year)
    assert monthly.consolidate_month(
        lake, date(2025, 12, 1), final=True
    ) == monthly.MonthReport("11-2025")
    assert "No daily rows for 11-2025" in caplog.text
    assert lake.months.latest() is None
    assert lake.daily.read().count() == 4


def test_finalisation_recovers_from_failure_before_either_commit(lake, turn_of_year):
    daily.store_runs(lake, turn_of_year)
    for table in (lake.months, lake.daily):
        with stopped_before_commit(table):
            monthly.consolidate_month(lake, date(2026, 1, 1), final=True)
        assert lake.daily.read().count() == 4

    report = monthly.consolidate_month(lake, date(2026, 1, 1), final=True)
    monthly.consolidate_month(lake, date(2026, 1, 1), final=True)

    assert (report.days_read, len(report.retired_folders)) == (2, 2)
    assert read_monthly_rows(lake) == [("12-2025", True, 2), ("12-2025", True, 3)]
    assert collect_sorted_values(lake.daily.read(), "row_id") == [4]


def test_late_arriving_run_is_merged_into_final_dataset(lake, turn_of_year):
    for batch_filter in (col("row_id") != 2, col("row_id") == 2):
        daily.store_runs(lake, turn_of_year.filter(batch_filter))
        monthly.consolidate_month(lake, date(2026, 1, 1), final=True)
    assert read_monthly_rows(lake) == [("12-2025", True, 2), ("12-2025", True, 3)]


def test_resumed_backfill_skips_completed_months(lake, turn_of_year):
    with stopped_before_commit(lake.months, after_commits=1):
        monthly.backfill(lake, turn_of_year, "first", months_per_step=1)

    assert monthly.backfill(lake, turn_of_year, "first") == ["01-2026"]
    assert monthly.backfill(lake, turn_of_year, "first") == []
    assert monthly.backfill(lake, turn_of_year, "second") == ["12-2025", "01-2026"]
    assert read_monthly_rows(lake) == [
        ("01-2026", False, 4),
        ("12-2025", True, 2),
        ("12-2025", True, 3),
    ]


def test_overlapping_backfills_do_not_duplicate_rows(lake, turn_of_year):
    monthly.backfill(lake, turn_of_year.filter("row_id < 4"), "to December")
    monthly.backfill(lake, turn_of_year, "to January")
    assert read_monthly_rows(lake) == [
        ("01-2026", False, 4),
        ("12-2025", True, 2),
        ("12-2025", True, 3),
    ]


def test_finalising_from_files_retires_folders_after_commit_and_preserves_final_rows(
    spark, lake
):
    def create_node_files_df(node_name: str, content: str):
        files = {
            "01-02-2026/ofertas_it_05-00.csv": content,
            "01-02-2026/notes.bak": "",
            "01-03-2026/x.csv": "",
        }
        return create_input_df(
            spark,
            "csv_files",
            *(
                (f"{node_name}/scraps/{file}", None, text)
                for file, text in files.items()
            ),
        )

    node_a_df = create_node_files_df("a", "job_url,title\n1,x\n2,y\n2,z")
    node_b_df = create_node_files_df("b", "title,job_url,month\nw,3,own")
    with stopped_before_commit(lake.months):
        monthly.finalise_month_from_files(lake, node_a_df, date(2026, 3, 1))
    assert lake.report("daily_folders").latest() is None

    for files_df in (node_a_df, node_b_df, node_a_df):
        folders_df = monthly.finalise_month_from_files(lake, files_df, date(2026, 3, 1))
    final_df = lake.months.read().filter("is_final")
    assert collect_sorted_values(final_df, "job_url", "csv_month") == [
        ("1", None),
        ("2", None),
        ("3", "own"),
    ]
    assert collect_sorted_values(folders_df, *folders_df.columns) == [
        ("a/scraps/01-02-2026", "02-2026", 2, 1, 3, 2, True),
        ("a/scraps/01-03-2026", "03-2026", 1, 0, 0, 0, False),
    ]


def test_consolidate_files_skips_malformed_files_and_uncommitted_output(
    spark, lake, caplog
):
    def make_daily_file_row(day: int, content: str) -> tuple:
        return f"n/scraps/0{day}-02-2026/ofertas_it_05-00.csv", None, content

    with stopped_before_commit(lake.months):
        monthly.consolidate_files(
            lake,
            create_input_df(
                spark, "csv_files", make_daily_file_row(3, "job_url\nleftover")
            ),
        )
    # The unclosed quote in the second file is synthetic test data.
    files_df = create_input_df(
        spark,
        "csv_files",
        make_daily_file_row(1, "job_url,currency\na,EUR"),
        make_daily_file_row(2, 'job_url\n"b'),
    )
    summary_df = monthly.consolidate_files(lake, files_df)

    assert collect_sorted_values(lake.months.read(), "job_url", "currency") == [
        ("a", "EUR")
    ]
    assert collect_sorted_values(
        summary_df, "month", "files_read", "files_skipped", "days_read"
    ) == [("02-2026", 1, 1, 1)]
    assert "02-02-2026/ofertas_it_05-00.csv: unclosed quote" in caplog.text


def test_month_with_only_malformed_files_logs_each_file_and_is_not_retired(
    spark, lake, caplog
):
    # The empty files are synthetic test data.
    paths = (f"n{i}/scraps/01-02-2026/ofertas_it_05-00.csv" for i in range(1500))
    files_df = create_input_df(
        spark, "csv_files", *((path, None, "") for path in paths)
    )
    folders_df = monthly.finalise_month_from_files(lake, files_df, date(2026, 3, 1))
    assert (
        len({message for message in caplog.messages if message.endswith("no header")})
        == 1500
    )
    assert "No readable daily file" in caplog.text
    assert lake.months.latest() is None
    assert set(collect_sorted_values(folders_df, "files_read", "retired")) == {
        (0, False)
    }
