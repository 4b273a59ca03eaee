"""Tests for streaming jobs across micro-batches: late data, duplicate file delivery and interrupted batches."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from hiremill.operators.dictionary import TechDictionary
from hiremill.plans import monthly
from hiremill.schema import SCRAPED_SCHEMA
from hiremill.sources.files import stream_daily_files
from hiremill.streaming.counters import (
    ErrorWindows,
    StreamingDemandCounts,
    RollingProvinceCounts,
)
from hiremill.streaming.ingest import (
    CsvIngestJob,
    GeocodingQueue,
    StreamingMaster,
    StreamingMonthDatasets,
)
from hiremill.streaming.journal import read_parquet_stream
from tests.support import (
    create_input_df,
    scraped,
    stopped_before_commit,
    collect_sorted_values,
    write_files,
)

BASE_POSTING = {"id": "1", "job_url": "a"}
NULL_KEY_POSTING = {"id": None, "job_url": None}


@pytest.fixture
def land(spark, tmp_path):
    def append_to_stream(df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(str(tmp_path / "landing"))
        return read_parquet_stream(spark, str(tmp_path / "landing"), df.schema)

    return append_to_stream


def delete_last_checkpoint_commit(lake) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch's output is written."""
    last_commit = max(Path(lake.root).glob("streams/*/checkpoint/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_master_deduplicates_by_key_across_replays(spark, lake, land):
    master = StreamingMaster(lake)
    first_batch_df = scraped(
        spark, BASE_POSTING, NULL_KEY_POSTING, NULL_KEY_POSTING, {}
    )
    base_df = scraped(
        spark, {**BASE_POSTING, "row_id": 8}, {**BASE_POSTING, "row_id": 9}
    ).drop("scraped_at")
    master.start(land(first_batch_df), base_df).awaitTermination()
    assert collect_sorted_values(master.read(), "origin", "row_id") == [
        ("master", 8),
        ("scraped", 2),
        ("scraped", 4),
    ]

    delete_last_checkpoint_commit(lake)
    master.start(
        land(first_batch_df.union(scraped(spark, {"row_id": 5})))
    ).awaitTermination()
    assert collect_sorted_values(master.read(), "row_id") == [2, 4, 5, 8]
    assert set(SCRAPED_SCHEMA.names) < set(master.read().columns)
    assert [master.hand_over().rows_added for _ in range(2)] == [3, 0]


def test_deduplication_keeps_lowest_row_id_regardless_of_position_in_large_batch(
    spark, lake, land
):
    batch_df = spark.range(60_000, 0, -1, 4).selectExpr(
        "id AS row_id", "string(id % 3) AS id"
    )
    master = StreamingMaster(lake)
    master.start(land(batch_df.to(SCRAPED_SCHEMA))).awaitTermination()
    assert collect_sorted_values(master.read(), "row_id") == [1, 2, 3]


def test_late_row_replaces_stored_row_and_restores_dropped_duplicate(spark, lake, land):
    months = StreamingMonthDatasets(lake)
    feb_10 = datetime(2026, 2, 10)
    jan_5 = datetime(2026, 1, 5)
    rows = [{"scraped_at": feb_10, "job_url": url, "title": "same"} for url in "ab"] + [
        {"scraped_at": jan_5}
    ]
    assert months.catch_up(land(scraped(spark, *rows))) == ["01-2026", "02-2026"]
    assert collect_sorted_values(months.read(), "row_id") == [1, 3]
    (january_folder,) = [
        folder for folder in months.table.latest().folders if "01-2026" in folder
    ]

    stream_df = land(scraped(spark, {"row_id": 4, "job_url": "a", "title": "earlier"}))
    with stopped_before_commit(months.table):
        months.catch_up(stream_df)

    assert months.catch_up(stream_df) == ["02-2026"]
    assert collect_sorted_values(months.read(), "row_id") == [2, 3, 4]
    merged_version = months.table.latest()
    assert january_folder in merged_version.folders
    assert months.catch_up(stream_df) == []
    assert months.table.latest() == merged_version

    months.catch_up(land(scraped(spark, *rows)))
    assert collect_sorted_values(months.read(), "row_id") == [2, 3, 4]


def test_streaming_and_batch_months_are_isolated_and_unchanged_months_are_not_read(
    spark, lake, land
):
    months = StreamingMonthDatasets(lake)
    months.catch_up(
        land(
            scraped(
                spark, {"row_id": 3}, {"row_id": 4, "scraped_at": datetime(2026, 1, 5)}
            )
        )
    )
    monthly.consolidate_month(lake, date(2026, 2, 1), rows=scraped(spark, {}, {}))
    assert months.hand_over().rows_added == 2
    for file in Path(lake.root).glob("streams/months/**/month=01-2026/**/*.parquet"):
        file.write_text("deliberately corrupted for the test")

    assert months.catch_up(land(scraped(spark, {"row_id": 5}))) == ["02-2026"]
    assert collect_sorted_values(
        months.read().filter("month = '02-2026'"), "row_id"
    ) == [3, 5]
    assert collect_sorted_values(lake.months.read(), "row_id") == [1, 2]


def test_master_stream_uses_single_shuffle_and_reads_base_once(
    spark, lake, land, tiny_limits, capsys
):
    master = StreamingMaster(lake)
    base_df = scraped(spark, *[{}] * 50)
    for row_id in (50, 51):
        query = master.start(land(scraped(spark, {"row_id": row_id})), base_df)
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Partial" in plan and "Python" not in plan
    assert query.lastProgress["numInputRows"] == 1
    assert master.read().count() == 51


def test_long_running_query_enqueues_each_location_once(spark, lake, land):
    queue = GeocodingQueue(lake)
    cache_df = create_input_df(spark, "geo_cache", ("Madrid", "España", "Madrid"))
    stream_df = land(
        scraped(
            spark,
            *(
                {"location": location}
                for location in ("Madrid", "Lugo", "N/A", None, "Lugo")
            ),
        )
    )
    query = queue.start(stream_df, cache_df, interval="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    second_batch_df = scraped(
        spark, {"row_id": 6, "location": "Lugo"}, {"row_id": 7, "location": "lugo"}
    )
    queue.start(land(second_batch_df), cache_df).awaitTermination()
    assert collect_sorted_values(queue.read(), "first_row_id", "location") == [
        (2, "Lugo"),
        (7, "lugo"),
    ]


def test_demand_counts_only_first_row_per_posting(spark, lake, land):
    demand = StreamingDemandCounts(lake)
    dictionary = TechDictionary(frozenset({"sql", "python"}))
    demand.start(
        land(scraped(spark, {**BASE_POSTING, "description": "SQL"}, NULL_KEY_POSTING)),
        dictionary,
    ).awaitTermination()
    assert collect_sorted_values(demand.read(), "term", "postings") == [("sql", 1)]

    delete_last_checkpoint_commit(lake)
    old_timestamp = datetime(2020, 1, 1)
    second_batch_df = scraped(
        spark,
        {**BASE_POSTING, "row_id": 3, "description": "Python"},
        {**NULL_KEY_POSTING, "row_id": 4, "description": "Python"},
        {
            "row_id": 5,
            "description": "sql",
            "job_level": "entry level",
            "scraped_at": old_timestamp,
        },
    )
    demand.start(land(second_batch_df), dictionary).awaitTermination()
    assert [tuple(row) for row in demand.read().collect()] == [
        ("sql", 2, 1, old_timestamp)
    ]


def test_late_row_updates_all_windows_containing_it(spark, lake, land):
    counts = RollingProvinceCounts(lake, days=2)
    cache_df = create_input_df(spark, "geo_cache", ("M", "España", "Madrid"))
    for day in (10, 9):
        batch_df = scraped(
            spark, {"location": "M", "scraped_at": datetime(2026, 2, day)}
        )
        counts.start(land(batch_df), cache_df).awaitTermination()
    assert collect_sorted_values(counts.read(), "window_start", "sightings") == [
        (date(2026, 2, 8), 1),
        (date(2026, 2, 9), 2),
        (date(2026, 2, 10), 1),
    ]


def test_late_error_emits_window_including_previously_ingested_records(
    spark, lake, land
):
    def create_log_df(*lines: str) -> DataFrame:
        return create_input_df(
            spark,
            "log_lines",
            *((0, "n/logs/bot/2026-02-01.log", None, line) for line in lines),
        )

    windows = ErrorWindows(lake)
    windows.start(
        land(create_log_df("05:04:59 - INFO - a", "05:05:00 - INFO - b"))
    ).awaitTermination()
    assert windows.read().count() == 0
    windows.start(land(create_log_df("05:00:00 - ERROR - c"))).awaitTermination()
    window_start = datetime(2026, 2, 1, 5)
    assert [tuple(row) for row in windows.read().collect()] == [
        ("bot", window_start, 1, 2, window_start)
    ]


def test_error_windows_preserve_timestamps_in_session_time_zone_dst_gap(
    spark, lake, land
):
    windows = ErrorWindows(lake)
    assert windows.read().count() == 0
    log_df = create_input_df(
        spark,
        "log_lines",
        (0, "n/logs/bot/2026-03-29.log", None, "02:31:07 - ERROR - a"),
    )
    windows.start(land(log_df)).awaitTermination()
    timestamps = collect_sorted_values(windows.read(), "window_start", "last_error_at")
    assert timestamps == [
        (datetime(2026, 3, 29, 2, 30), datetime(2026, 3, 29, 2, 31, 7))
    ]


def test_csv_files_are_ingested_exactly_once(spark, lake, tmp_path):
    ingest_job = CsvIngestJob(lake)
    root = tmp_path / "node"
    # The record with more fields than its header is synthetic.
    for day, content in (
        ("01", "id,currency\n1,EUR\n"),
        ("02", "id\n2,3\n"),
        ("03", "title,id\nt,4\n"),
    ):
        write_files(root, {f"scraps/{day}-02-2026/ofertas_it_05-00.csv": content})
        ingest_job.start(stream_daily_files(spark, str(root))).awaitTermination()

    assert collect_sorted_values(
        ingest_job.scan().records(), "scrape_date", "id", "extra_cells"
    ) == [
        (date(2026, 2, 1), "1", {"currency": "EUR"}),
        (date(2026, 2, 3), "4", {}),
    ]
    assert collect_sorted_values(ingest_job.scan().skipped(), "reason") == [
        "record wider than the header"
    ]


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, lake, land, tmp_path
):
    ingest_job = CsvIngestJob(lake)
    queue = GeocodingQueue(lake)
    cache_df = create_input_df(spark, "geo_cache")
    for day, modified_at in ((1, datetime(2026, 2, 1)), (2, datetime(2020, 1, 1))):
        existing_paths = set(tmp_path.rglob("*"))
        write_files(
            tmp_path, {f"scraps/0{day}-02-2026/ofertas_it_05-00.csv": f"id\n{day}\n"}
        )
        stream_df = land(scraped(spark, {"location": str(day)}))
        for path in set(tmp_path.rglob("*")) - existing_paths:
            os.utime(path, (modified_at.timestamp(),) * 2)
        ingest_job.start(stream_daily_files(spark, str(tmp_path))).awaitTermination()
        queue.start(stream_df, cache_df).awaitTermination()

    assert (
        collect_sorted_values(ingest_job.scan().records(), "id")
        == collect_sorted_values(queue.read(), "location")
        == ["1", "2"]
    )
