"""End-to-end tests for the CLI, invoked as a scheduler would invoke it."""

import json
from pathlib import Path

import pytest

from hiremill.cli import main
from hiremill.sources.legacy_csv import import_analysis_csv
from hiremill.sources.tables import table_path
from hiremill.streaming.ingest import CsvIngestJob, StreamingMonthDatasets
from tests.support import scraped, collect_sorted_values, write_files


@pytest.fixture
def run(spark, lake):
    def run_command(command: str) -> None:
        assert main([*command.split(), "--lake", lake.root], spark) == 0

    return run_command


def test_batch_pipeline_from_scrape_to_report(
    spark, lake, run, sample_dir, tmp_path, capsys
):
    listings_path, plan_path, tags_path, answers_path = (
        table_path(sample_dir, name)
        for name in ("board_listings", "search_plan", "tech_tags", "geocoder_answers")
    )
    run(
        f"scrape --listings {listings_path} --plan {plan_path} --days 2026-03-30 2026-04-01"
    )
    run("join --auto --run-date 2026-04-01")
    run(f"append --datasets {lake.months.path}")
    run(f"extract --tags {tags_path}")
    run(f"geocode --answers {answers_path}")
    run("clean")
    run("report")
    assert "python" in capsys.readouterr().out

    run(f"export analysis --output {tmp_path}/export")
    columns = ("scraped_at", "row_id", "technologies", "city", "company_band")
    exported_rows = collect_sorted_values(
        import_analysis_csv(spark, f"{tmp_path}/export"), *columns
    )
    assert exported_rows == collect_sorted_values(lake.analysis.read(), *columns) != []

    run("unused daily")
    unused_partitions = sorted(
        Path(folder).parent.name for folder in capsys.readouterr().out.splitlines()
    )
    assert unused_partitions == ["scrape_date=2026-03-30", "scrape_date=2026-03-31"]


def test_ingests_csv_and_log_files_from_collector_directory(
    spark, lake, run, tmp_path, capsys
):
    node_dir = tmp_path / "node"
    write_files(
        node_dir,
        {
            "scraps/28-02-2026/ofertas_it_05-00.csv": "job_url\na\na\n",
            "scraps/01-03-2026/ofertas_it_05-00.csv": "job_url\nb\n",
            "logs/scrape/2026-03-01.log": "05:00:00 - ERROR - first\n  second\n",
        },
    )
    run(f"join --auto --run-date 2026-03-01 --csv-root {node_dir}")
    assert collect_sorted_values(
        lake.months.read(), "month", "is_final", "job_url"
    ) == [("02-2026", True, "a")]
    assert capsys.readouterr().out == f"file:{node_dir}/scraps/28-02-2026\n"

    run(f"stream csv --source {node_dir}")
    assert collect_sorted_values(CsvIngestJob(lake).scan().records(), "job_url") == [
        "a",
        "a",
        "b",
    ]

    run(f"logs --root {node_dir}")
    assert collect_sorted_values(lake.log_records.read(), "script", "message") == [
        ("scrape", "first\n  second")
    ]
    assert main(["tail", "--root", str(node_dir), "--lines", "1"], spark) == 0
    assert capsys.readouterr().out.endswith("2026-03-01.log:   second\n")


def test_log_status_finds_nested_logs_with_custom_script_name(
    spark, tmp_path, capsys, caplog
):
    # The log lines are synthetic test data.
    write_files(
        tmp_path,
        {
            "a b/deep/logs/Collector/2026-03-01.log": "05:00:00 - INFO - uno\n05:00:01 - INFO - dos\n"
        },
    )
    assert (
        main(
            [
                "log-status",
                "--root",
                str(tmp_path),
                "--script",
                "Collector",
                "--lines",
                "1",
            ],
            spark,
        )
        == 0
    )
    output = capsys.readouterr().out
    assert f"file:{tmp_path}/a b: 1 files, 1 of 1 runs unfinished" in output
    assert "INFO - dos" in output and "INFO - uno" not in output
    assert main(["log-status", "--root", f"{tmp_path}/absent"], spark) == 0
    assert capsys.readouterr().out == "" and "No log folder" in caplog.text


def test_builds_report_from_legacy_text_stage_csv(lake, run, tmp_path, caplog):
    header = "description,location,job_level,is_remote,company,job_type,job_function,company_industry,date_posted"
    records = """"['aws', 'sql']",Horta,entry level,True\nno list,Horta,director,False\n['sql'],Lugo,NA,True\n"""
    legacy_path, cache_path, minimal_path = write_files(
        tmp_path,
        {
            "old.csv": f"{header},min_amount,max_amount\n{records}",
            "cache.json": json.dumps({"Horta": ["España", " L'\"Horta\\\r\n"]}),
            "bare.csv": "job_level\ndirector\n",
        },
    )
    run(
        f"clean --postings {legacy_path} --cache {cache_path} --output {tmp_path}/cleaned.csv"
    )
    run(f"report --postings {tmp_path}/cleaned.csv")
    assert collect_sorted_values(
        lake.demand.read(), "section", "label", "postings"
    ) == [
        ("junior_technology", "aws", 1),
        ("junior_technology", "sql", 1),
        ("level", "director", 1),
        ("level", "entry level", 1),
        ("province", "L'\"Horta\\\r\n", 2),
        ("remote", "España| L'\"Horta\\\r\n", 1),
        ("technology", "aws", 1),
        ("technology", "sql", 2),
    ]
    assert "is empty, because" not in caplog.text
    run(f"report --postings {minimal_path}")
    assert caplog.text.count("is empty, because") == 4


def test_streaming_jobs_process_landing_directory(
    spark, lake, run, sample_dir, tmp_path, capsys
):
    scraped(spark, {"description": "Kafka"}, {}).write.parquet(f"{tmp_path}/landing")
    run(
        f"stream demand --source {tmp_path}/landing --tags {table_path(sample_dir, 'tech_tags')}"
    )
    assert "kafka" in capsys.readouterr().out
    run(f"stream-months --source {tmp_path}/landing --max-batch-bytes 1")
    assert (
        collect_sorted_values(StreamingMonthDatasets(lake).read(), "month")
        == ["02-2026"] * 2
    )
    assert (
        len(list(Path(lake.root).glob("streams/months/checkpoint/commits/[0-9]"))) == 2
    )
    run("hand-over months")
    assert collect_sorted_values(lake.master.read(), "row_id") == [1, 2]


def test_runs_query_by_name(spark, sample_dir, capsys):
    assert main(["query", "top_technologies", sample_dir], spark) == 0
    assert "python" in capsys.readouterr().out


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(spark, lake, caplog):
    assert (
        main(["append", "--lake", lake.root, "--folder", f"{lake.root}/absent"], spark)
        == 1
    )
    assert "No such folder" in caplog.text
