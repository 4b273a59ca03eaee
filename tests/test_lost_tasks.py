"""Tests that results are unaffected when tasks fail after producing output and are retried, as on executor loss."""

from pyspark.sql import DataFrame

from hiremill.operators.dictionary import TechDictionary
from hiremill.plans import daily, master
from hiremill.schema import SCRAPED_SCHEMA
from hiremill.sources.files import stream_daily_files
from hiremill.sources.workspace import materialise
from hiremill.streaming.counters import StreamingDemandCounts
from hiremill.streaming.ingest import CsvIngestJob
from hiremill.streaming.journal import read_parquet_stream
from tests.support import (
    with_first_attempt_failure,
    scraped,
    collect_sorted_values,
    write_files,
)


def sightings(spark) -> DataFrame:
    return scraped(
        spark,
        *(
            {"id": str(i % 5), "job_url": str(i % 5), "description": "SQL"}
            for i in range(20)
        ),
    )


def test_batch_jobs_tolerate_task_retries(spark, lake):
    df = with_first_attempt_failure(sightings(spark).coalesce(1))
    assert materialise(df).count() == 20

    assert collect_sorted_values(
        daily.dedupe_and_store_runs(lake, df), "rows_before", "rows_after"
    ) == [(20, 5)]
    assert collect_sorted_values(lake.daily.read(), "row_id") == [1, 2, 3, 4, 5]

    report = master.append(spark, [df], lake.master.path, remove_duplicates=False)
    assert (report.rows_read, report.total_rows) == (20, 20)


def test_stateful_stream_tolerates_task_retries(spark, lake, tmp_path):
    sightings(spark).coalesce(1).write.parquet(f"{tmp_path}/landing")
    stream_df = with_first_attempt_failure(
        read_parquet_stream(spark, f"{tmp_path}/landing", SCRAPED_SCHEMA)
    )
    demand_job = StreamingDemandCounts(lake)
    demand_job.start(stream_df, TechDictionary(frozenset({"sql"}))).awaitTermination()
    assert collect_sorted_values(demand_job.read(), "term", "postings") == [("sql", 5)]


def test_csv_ingest_ignores_files_written_by_failed_task_attempts(
    spark, lake, tmp_path
):
    write_files(tmp_path, {"scraps/01-02-2026/ofertas_it_05-00.csv": "id\n1\n2\n"})
    ingest_job = CsvIngestJob(lake)
    ingest_job.start(
        with_first_attempt_failure(stream_daily_files(spark, str(tmp_path)))
    ).awaitTermination()
    assert collect_sorted_values(ingest_job.scan().records(), "id") == ["1", "2"]
