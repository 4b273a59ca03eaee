"""Tests for appending batches and CSV files to the master table."""

import pytest

from hiremill.plans import master
from hiremill.schema import get_lineage_columns
from hiremill.sources.versioned import VersionedTable
from tests.support import (
    scraped,
    stopped_before_commit,
    collect_sorted_values,
    write_files,
)

BASE_POSTING = {"id": "1", "job_url": "a"}
NULL_KEY_POSTING = {"id": None, "job_url": None}


def collect_ordered_titles(table: VersionedTable) -> list[str]:
    df = table.read()
    return [row.title for row in df.orderBy(*get_lineage_columns(df)).collect()]


@pytest.fixture
def started(spark, lake):
    return master.append(
        spark,
        [
            scraped(
                spark,
                {**BASE_POSTING, "title": "old"},
                {**NULL_KEY_POSTING, "title": "bare"},
            )
        ],
        lake.master.path,
    )


def test_missing_master_is_treated_as_empty(spark, lake, caplog):
    report = master.append(
        spark, [scraped(spark, BASE_POSTING, BASE_POSTING)], lake.master.path
    )
    assert report == master.AppendReport(
        False, ("id", "job_url"), 0, rows_read=2, rows_added=1, total_rows=1
    )
    assert report.duplicates_removed == 1
    assert "No master" in caplog.text


def test_append_keeps_existing_rows_without_rewriting_files(spark, lake, started):
    folders_before = lake.master.latest().folders
    batch_df = scraped(
        spark,
        {**BASE_POSTING, "title": "edited"},
        NULL_KEY_POSTING,
        {"id": "1", "job_url": "b", "title": "new"},
    )

    first_report, second_report = (
        master.append(spark, [batch_df], lake.master.path) for _ in range(2)
    )

    assert (
        first_report.rows_added,
        first_report.duplicates_removed,
        second_report.rows_added,
    ) == (1, 2, 0)
    assert collect_ordered_titles(lake.master) == ["old", "bare", "new"]
    assert set(folders_before) < set(lake.master.latest().folders)


def test_dedupe_keeps_row_from_earliest_batch(spark, lake):
    batches = [
        scraped(spark, {**BASE_POSTING, "row_id": 9, "title": "first"}),
        scraped(spark, BASE_POSTING, {"title": "other"}),
    ]
    master.append(spark, batches, lake.master.path)
    assert collect_ordered_titles(lake.master) == ["first", "other"]


def test_separate_output_path_leaves_master_unchanged(spark, lake, started, tmp_path):
    output_table = VersionedTable(spark, str(tmp_path / "other"))
    master.append(
        spark, [scraped(spark, {"title": "new"})], lake.master.path, output_table.path
    )
    assert collect_ordered_titles(output_table) == ["old", "bare", "new"]
    assert collect_ordered_titles(lake.master) == ["old", "bare"]


def test_failure_before_commit_leaves_previous_version_readable(spark, lake, started):
    with stopped_before_commit(lake.master):
        master.append(spark, [scraped(spark, {"title": "new"})], lake.master.path)
    assert collect_ordered_titles(lake.master) == ["old", "bare"]


def test_default_append_removes_existing_duplicates(spark, lake, started):
    master.append(
        spark,
        [scraped(spark, {**BASE_POSTING, "title": "again"})],
        lake.master.path,
        remove_duplicates=False,
    )
    assert collect_ordered_titles(lake.master) == ["old", "bare", "again"]
    master.append(spark, [scraped(spark, {"title": "new"})], lake.master.path)
    assert collect_ordered_titles(lake.master) == ["old", "bare", "new"]


@pytest.mark.parametrize(
    ("dropped", "key", "total"), [(["job_url"], ("id",), 1), (["id"], (), 3)]
)
def test_dedupe_key_depends_on_available_columns(spark, lake, dropped, key, total):
    report = master.append(
        spark,
        [scraped(spark, BASE_POSTING, BASE_POSTING, {"id": "1"}).drop(*dropped)],
        lake.master.path,
    )
    assert (report.key, report.total_rows) == (key, total)


def test_batch_without_job_url_uses_master_dedupe_key(spark, lake, started):
    batch_df = scraped(
        spark, {**BASE_POSTING, "title": "no address"}, NULL_KEY_POSTING
    ).drop("job_url")
    master.append(spark, [batch_df], lake.master.path)
    assert collect_ordered_titles(lake.master) == ["old", "bare", "no address"]


def test_unversioned_master_is_imported_but_never_overwritten(spark, lake, tmp_path):
    (path,) = write_files(
        tmp_path, {"master.csv": 'id,job_url,title\n1,a,"old\nad"\n1,a,repeat\n'}
    )
    batch_df = scraped(spark, BASE_POSTING, {"title": "new"})
    with pytest.raises(ValueError, match="another output"):
        master.append(spark, [batch_df], path)
    master.append(spark, [batch_df], path, lake.master.path)
    assert collect_ordered_titles(lake.master) == ["old\nad", "new"]


def test_appends_files_in_given_order_and_skips_invalid_files(lake, tmp_path, caplog):
    # The malformed files are synthetic test data.
    malformed_files = {"bad.csv": 'id\n"2', "none.csv": ""}
    contents = {
        "z.csv": "id,title\n1,z\n1,twice\n",
        **malformed_files,
        "a.csv": "title,id,x\na,1\nb,2,y",
    }
    report = master.append_csv_files(
        lake, [str(tmp_path / "absent.csv"), *write_files(tmp_path, contents)]
    )

    assert (report.rows_read, report.duplicates_removed) == (4, 2)
    assert collect_sorted_values(lake.master.read(), "id", "title", "x") == [
        ("1", "z", None),
        ("2", "b", "y"),
    ]
    assert "absent.csv: skipped, no such file" in caplog.text
    assert "bad.csv: skipped, unclosed quote" in caplog.text
    assert "none.csv: skipped, no header" in caplog.text
    assert "2 rows read, 1 repeated in the file" in collect_sorted_values(
        lake.report("appended_files").read(), "outcome"
    )


def test_master_schema_includes_all_columns_from_valid_files_only(lake, tmp_path):
    columns = [
        "id",
        "status",
        "reason",
        "month",
        "path",
        *(f"extra{i}" for i in range(250)),
    ]
    header = ",".join([*columns, "origin"])
    # The unclosed quote is synthetic test data.
    write_files(
        tmp_path / "in", {"bad.csv": 'junk\n"', "good.csv": f"{header}\n{header}"}
    )
    master.append_csv_files(lake, folder=str(tmp_path / "in"))
    stored_row = (
        lake.master.read().drop("batch_no", "origin", "row_id").first().asDict()
    )
    assert stored_row == dict(zip(columns, columns, strict=True)) | {
        "csv_origin": "origin"
    }


def test_dedupe_handles_non_unique_row_ids(spark, lake, started):
    duplicate_row = {"row_id": 7, "title": "twice"}
    master.append(
        spark,
        [scraped(spark, duplicate_row, duplicate_row, {**BASE_POSTING, "row_id": 7})],
        lake.master.path,
    )
    assert collect_ordered_titles(lake.master) == ["old", "bare", "twice"]


def test_folder_append_sorts_by_filename_and_skips_dedupe_without_key(lake, tmp_path):
    write_files(
        tmp_path / "in",
        {"b.csv": "title\nb\nb\n", "a.csv": "title\na\n", "c.txt": "title\nc\n"},
    )
    master.append_csv_files(lake, folder=str(tmp_path / "in"))
    assert collect_ordered_titles(lake.master) == ["a", "b", "b"]


def test_raises_on_missing_folder_or_no_csv_files(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        master.append_csv_files(lake, folder=str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="No CSV files"):
        master.append_csv_files(lake, folder=str(tmp_path))
    with pytest.raises(ValueError, match="No CSV files"):
        master.append_csv_files(lake)
