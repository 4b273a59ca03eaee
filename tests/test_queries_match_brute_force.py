"""Compare exact queries that cannot be expressed in SQL with pure-Python reference implementations."""

import csv
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

from hiremill.queries import csv_files, demand, geography, sightings, stacks, streams
from tests import brute_force
from tests.support import assert_same_rows, records, run_sql


def load_csv_contents(data_dir: str) -> dict[str, str]:
    return {
        file["path"]: file["content"]
        for file in records(data_dir, "csv_files")
        if file["path"].endswith(".csv")
    }


def load_daily_records(data_dir: str) -> list[dict]:
    rows = [
        row
        | {
            "path": path,
            "record_no": record_no,
            "scraped_at": run_timestamp,
            "month": run_timestamp.strftime("%m-%Y"),
        }
        for path, content in load_csv_contents(data_dir).items()
        if (run_timestamp := brute_force.parse_run_timestamp(path))
        for record_no, row in enumerate(brute_force.parse_csv(content)[2], 1)
    ]
    return sorted(
        rows, key=lambda row: (row["scraped_at"], row["path"], row["record_no"])
    )


def assert_matches_records(result_df, expected_rows: list[dict]) -> None:
    assert expected_rows
    assert_same_rows(
        result_df,
        [
            tuple(row.get(column) for column in result_df.columns)
            for row in expected_rows
        ],
    )


def test_daily_files_are_parsed_into_typed_records(spark, data_dir):
    rows = load_daily_records(data_dir)
    for row in rows:
        for column in ("min_amount", "max_amount"):
            row[column] = (
                float(row[column])
                if re.fullmatch(r"-?[\d.]+(e\d+)?", row.get(column, ""))
                else None
            )
        row["is_remote"] = {"true": True, "false": False}.get(
            row.get("is_remote", "").lower()
        )
    assert_matches_records(csv_files.read_posting_csv(spark, data_dir), rows)


def test_monthly_consolidation_deduplicates_by_url_then_content(spark, data_dir):
    url_deduped_rows = brute_force.deduplicate_keep_first(
        load_daily_records(data_dir), "month", "job_url"
    )
    deduped_rows = brute_force.deduplicate_keep_first(
        url_deduped_rows, "month", "title", "company", "location"
    )
    assert_matches_records(
        csv_files.consolidate_csv_months(spark, data_dir), deduped_rows
    )


def test_finalises_month_before_latest_folder(spark, data_dir):
    folder_dates = {}
    folder_counts = defaultdict(Counter)
    for file in records(data_dir, "csv_files"):
        folder, _, name = file["path"].rpartition("/")
        if name and (
            day := brute_force.parse_run_timestamp(f"{folder}/ofertas_it_00-00.csv")
        ):
            is_read = bool(
                brute_force.parse_run_timestamp(file["path"])
                and brute_force.parse_csv(file["content"])[1]
            )
            folder_dates[folder] = day
            folder_counts[folder].update(files=1, files_read=is_read)
    rows = load_daily_records(data_dir)
    url_deduped_rows = brute_force.deduplicate_keep_first(rows, "month", "job_url")
    deduped_rows = brute_force.deduplicate_keep_first(
        url_deduped_rows, "month", "title", "company", "location"
    )
    for name, stage_rows in (("read", rows), ("kept", deduped_rows)):
        for row in stage_rows:
            folder_counts[row["path"].rpartition("/")[0]][name] += 1
    finalised_month = (
        f"{max(folder_dates.values()).replace(day=1) - timedelta(days=1):%m-%Y}"
    )
    is_written = any(
        folder_counts[folder]["files_read"]
        for folder, day in folder_dates.items()
        if f"{day:%m-%Y}" == finalised_month
    )
    expected = []
    for folder, day in folder_dates.items():
        month, counts = f"{day:%m-%Y}", folder_counts[folder]
        processed_counts = [
            counts[name] * (month == finalised_month)
            for name in ("files_read", "read", "kept")
        ]
        expected.append(
            (
                folder,
                month,
                counts["files"],
                *processed_counts,
                is_written and month == finalised_month,
            )
        )
    assert_same_rows(csv_files.finalise_csv_month(spark, data_dir), expected)


def test_csv_append_to_master_matches_reference(spark, data_dir):
    master_rows = sorted(
        records(data_dir, "master_postings"), key=lambda row: row["row_id"]
    )
    rows = [row | {"origin": "master", "row_no": row["row_id"]} for row in master_rows]
    for path, content in sorted(load_csv_contents(data_dir).items()):
        rows += [
            row | {"origin": path, "row_no": row_no}
            for row_no, row in enumerate(brute_force.parse_csv(content)[2], 1)
        ]
    deduped_rows = brute_force.deduplicate_keep_first(rows, "id", "job_url")
    assert_matches_records(
        csv_files.append_csv_files_to_master(spark, data_dir), deduped_rows
    )


def test_file_audit_matches_reference(spark, data_dir):
    expected = []
    for path, content in load_csv_contents(data_dir).items():
        status, header, rows = brute_force.parse_csv(content)
        key_columns = [
            column
            for column in ("id", "job_url")
            if column in header and "id" in header
        ]
        file_stats = (
            "+".join(key_columns) or "none",
            len(rows),
            len(
                brute_force.deduplicate_keep_first(rows, *key_columns)
                if key_columns
                else rows
            ),
        )
        expected.append((path, status, *(file_stats if header else [None] * 3)))
    assert_same_rows(csv_files.csv_file_audit(spark, data_dir), expected)


def test_column_union_matches_reference(spark, data_dir):
    paths_by_column, header_count = defaultdict(list), 0
    for path, content in sorted(load_csv_contents(data_dir).items()):
        lines = [
            line for line in re.split(r"\r?\n", content.removeprefix("\ufeff")) if line
        ]
        header_count += bool(lines)
        for column in dict.fromkeys(filter(None, next(csv.reader(lines[:1]), []))):
            paths_by_column[column].append(path)
    expected = [
        (column, position, paths[0], len(paths), header_count - len(paths))
        for position, (column, paths) in enumerate(paths_by_column.items(), 1)
    ]
    assert_same_rows(csv_files.csv_column_union(spark, data_dir), expected)


def test_streaming_ingest_counts_each_file_exactly_once(spark, data_dir):
    daily_counts = defaultdict(Counter)
    for path, content in load_csv_contents(data_dir).items():
        if run_timestamp := brute_force.parse_run_timestamp(path):
            _, header, rows = brute_force.parse_csv(content)
            remote_count = sum(
                row.get("is_remote", "").lower() == "true" for row in rows
            )
            daily_counts[run_timestamp.date()].update(
                loaded=bool(header),
                skipped=not header,
                records=len(rows),
                remote=remote_count,
            )
    expected = [
        (day, counts["loaded"], counts["skipped"], counts["records"], counts["remote"])
        for day, counts in daily_counts.items()
    ]
    assert_same_rows(streams.stream_csv_ingest(spark, data_dir), expected)


def test_duplicate_clusters_match_reference(spark, data_dir):
    rows_by_id = {row["row_id"]: row for row in records(data_dir, "scraped_postings")}
    edges = [(row_id, row_id) for row_id in rows_by_id] + [
        (row_id, key)
        for row_id, row in rows_by_id.items()
        for key in [(row["job_url"],), (row["title"], row["company"], row["location"])]
        if brute_force.PLACEHOLDERS.isdisjoint(key)
    ]
    expected = []
    for nodes in brute_force.components(edges):
        member_ids = [node for node in nodes if isinstance(node, int)]
        earliest_id = min(
            member_ids, key=lambda row_id: (rows_by_id[row_id]["scraped_at"], row_id)
        )
        expected += [
            (row_id, min(member_ids), len(member_ids), row_id == earliest_id)
            for row_id in member_ids
        ]
    assert_same_rows(sightings.duplicate_clusters(spark, data_dir), expected)


def test_centrality_matches_converged_page_rank(spark, data_dir):
    _, extracted_rows = run_sql(data_dir, demand.EXTRACT_TECHNOLOGIES_SQL)
    expected = brute_force.page_rank(
        terms.split(",") for _, terms, _ in extracted_rows if terms
    )
    assert_same_rows(stacks.technology_centrality(spark, data_dir), expected)


def test_provinces_by_coordinates_match_reference(spark, data_dir):
    features = [
        row["feature"]
        for row in sorted(
            records(data_dir, "province_shapes"), key=lambda r: r["feature_no"]
        )
    ]
    province_by_location = {}
    for response in sorted(
        records(data_dir, "geocoder_answers"), key=lambda row: row["answer_id"]
    ):
        point = response["longitude"], response["latitude"]
        if (
            not response["failed"]
            and None not in point
            and all(map(math.isfinite, point))
        ):
            province_by_location[response["location"]] = brute_force.find_province(
                features, *point
            )
    locations_by_province = defaultdict(list)
    for row in records(data_dir, "master_postings"):
        locations_by_province[
            province_by_location.get(row["location"], "(no point)")
        ].append(row["location"])
    expected = [
        (province, len(locations), len(set(locations) - {None}))
        for province, locations in locations_by_province.items()
    ]
    assert len(expected) > 3
    assert_same_rows(geography.provinces_by_coordinates(spark, data_dir), expected)
