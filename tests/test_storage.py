"""Tests for versioned tables, checkpoint directories and file formats. All malformed files are synthetic."""

import json
import random
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from hiremill.analytics.folders import retention_status
from hiremill.operators.shapes import find_containing_shapes, parse_named_shapes
from hiremill.sources import files, posting_csv, workspace
from hiremill.sources.geo_files import load_cache, read_geojson, write_cache_json
from hiremill.sources.legacy_csv import export_csv, import_analysis_csv
from hiremill.sources.tables import find_dataset, create_literal_table
from hiremill.sources.versioned import VersionedTable
from tests import brute_force
from tests.awkward_tables import GEO_CACHE
from tests.support import (
    assert_same_rows,
    create_input_df,
    settings,
    stopped_before_commit,
    collect_sorted_values,
    write_files,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "odd [name] 100%"), ["part"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_table(spark, values, "part string, value int")


def test_table_can_be_overwritten_by_query_on_itself(table, rows):
    table.replace(rows(("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("value > 1"))
    assert collect_sorted_values(table.read(), "value") == [2]
    assert collect_sorted_values(snapshot_df, "value") == [1, 2]


def test_replace_partitions_overwrites_only_written_partitions(table, rows):
    table.replace_partitions(rows(("a/b=c", 1), ("007", 2), ("ñ{1,2}%20", 4)))
    table.replace_partitions(rows(("a/b=c", 3)))
    assert collect_sorted_values(table.read(), "part", "value") == [
        ("007", 2),
        ("a/b=c", 3),
        ("ñ{1,2}%20", 4),
    ]


def test_append_allows_new_and_missing_columns(spark, table, rows):
    table.append(rows(("a", 1)))
    table.append(create_literal_table(spark, [("x", "a")], "extra string, part string"))
    assert collect_sorted_values(table.read(), "value", "extra") == [
        (None, "x"),
        (1, None),
    ]


def test_uncommitted_write_is_not_visible(spark, table, rows):
    with stopped_before_commit(table):
        table.replace(rows(("a", 1)))
    assert find_dataset(spark, table.path) is None

    table.replace(rows(("a", 2)))
    with stopped_before_commit(table):
        table.append(rows(("a", 3)))
    assert collect_sorted_values(table.read(), "value") == [2]
    assert len(table.unused_folders()) == 2


def test_retire_soft_deletes_partitions_and_preserves_schema(table, rows):
    table.replace(rows(("a:1", 1)))
    assert (
        len(table.retire(lambda partition_values: partition_values == {"part": "a:1"}))
        == 1
    )
    assert table.read().columns == ["part", "value"]
    assert table.read().count() == 0
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True]


def test_identical_rows_are_split_into_row_groups_for_parallel_reads(spark, lake):
    lake.master.replace(
        spark.range(0, 300_000, 1, 1).selectExpr("'the same ad' AS description")
    )
    (file,) = Path(lake.master.path).rglob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups == 5


def test_checkpoint_path_uses_configured_directory():
    session = mock.Mock(**{"conf.get.return_value": "s3a://bucket/scratch/"})
    assert workspace.new_checkpoint_path(session, "step").startswith(
        "s3a://bucket/scratch/hiremill-"
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            mock.Mock(sparkContext=context, **{"conf.get.return_value": None})
        )


def test_daily_files_are_filtered_by_month_and_parsed_with_per_file_headers(
    spark, tmp_path
):
    write_files(
        tmp_path / "node/scraps",
        {
            "31-12-2025/ofertas_it_05-00.csv": "id\nold\n",
            "01-01-2026/ofertas_it_05-00.csv": 'id,title,pay.unit\n1,"two\r\nlines",EUR\n',
            "02-01-2026/ofertas_it_05-00.csv": "title,Title,id\nlower,upper,2\n",
            "03-01-2026/ofertas_it_05-00.csv": "",
            "04-01-2026/ofertas_it_05-00.csv": "id\n3\n4,too wide\n",
            "05-01-2026/ofertas_it_05-00.csv": 'id\n5\n"6\n',
        },
    )
    january_files_df = files.read_daily_files(spark, f"{tmp_path}/*", date(2026, 1, 15))
    scan = posting_csv.scan_csv(
        posting_csv.filter_daily_files(january_files_df)
    ).stored()

    assert collect_sorted_values(
        scan.postings(), "id", "title", "`pay.unit`", "csv_Title"
    ) == [
        ("1", "two\r\nlines", "EUR", None),
        ("2", "lower", None, "upper"),
    ]
    assert collect_sorted_values(scan.skipped(), "reason") == [
        "no header",
        "record wider than the header",
        "unclosed quote",
    ]


def test_large_csv_file_is_parsed_across_multiple_partitions(spark):
    files_df = create_input_df(
        spark,
        "csv_files",
        ("f.csv", None, "id\n" + "".join(f"{i}\n" for i in range(1, 9001))),
    )
    parsed_rows = (
        posting_csv.scan_csv(files_df)
        .records()
        .select("record_no", "id", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in parsed_rows) == [
        (i, str(i)) for i in range(1, 9001)
    ]
    assert len({row[2] for row in parsed_rows}) > 4


def test_retention_status_for_folders_on_disk(spark, tmp_path):
    final_csv = "data_mensual/resultado_01-2026/dataset_01-2026_F.csv"
    write_files(tmp_path, {f"{node}/scraps/05-01-2026/x.bak": "" for node in "ab"})
    write_files(tmp_path, {f"a/{final_csv}": "id", f"b/{final_csv}": ""})
    status_df = retention_status(files.read_node_files(spark, str(tmp_path)))
    assert collect_sorted_values(status_df, "folder", "retire") == [
        ("a/scraps/05-01-2026", True),
        ("b/scraps/05-01-2026", False),
    ]


def test_log_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 100 > 60 else "" for i in range(400)]
    write_files(tmp_path, {"logs/scrape/2026-02-01.log": "\n".join(lines) + "\n"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "25"}):
        actual = collect_sorted_values(
            files.read_log_lines(spark, str(tmp_path)), "line_id", "line"
        )
    assert [line for _, line in actual] == lines
    assert len(dict(actual)) == len(lines)


@pytest.mark.parametrize("entries", [GEO_CACHE, []], ids=["filled", "empty"])
def test_cache_is_written_as_single_json_object(spark, tmp_path, entries):
    path = tmp_path / "cache.json"
    cache_df = create_input_df(spark, "geo_cache", *entries)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_cache_json(cache_df, str(path))

    text = path.read_text(encoding="utf-8")
    assert json.loads(text) == {
        location: [country, city] for location, country, city in entries
    }
    assert ("España" in text) == bool(entries)
    assert_same_rows(load_cache(spark, str(path)), entries)
    with pytest.raises(FileExistsError):
        write_cache_json(cache_df, str(path))


def test_missing_or_corrupt_cache_loads_as_empty(spark, tmp_path, caplog):
    invalid_json_files = {
        "cut.json": '{"a": ["b", "c"], "d": ["e"',
        "list.json": "[1]",
        "none.json": "",
    }
    write_files(
        tmp_path, invalid_json_files | {"t/x.parquet": "no Parquet", "none.parquet": ""}
    )
    for name in (
        "cut.json",
        "list.json",
        "none.json",
        "t",
        "none.parquet",
        "absent.json",
        "absent",
    ):
        assert load_cache(spark, str(tmp_path / name)).count() == 0
        assert f"{name} is missing, corrupt or empty" in caplog.text


def test_legacy_import_parses_technologies_from_description(spark, tmp_path):
    content = """description,location,is_remote\n"['aws', 'sql']","['España', ""L'Horta""]",True\nno list,Remote,\n"""
    (path,) = write_files(tmp_path, {"old.csv": content})
    imported_df = import_analysis_csv(spark, path)
    assert collect_sorted_values(
        imported_df, "row_id", "technologies", "city", "is_remote"
    ) == [
        (0, ["aws", "sql"], "L'Horta", True),
        (1, None, None, None),
    ]


def test_windows_csv_preserves_line_breaks_in_quoted_fields(spark, tmp_path):
    (path,) = write_files(
        tmp_path,
        {"old.csv": '\ufeffid,description\r\n1,"a\r\nb\nc\\"\r\n\r\n#2,NA\r\n'},
    )
    assert collect_sorted_values(find_dataset(spark, path), "id", "description") == [
        ("#2", None),
        ("1", "a\r\nb\nc\\"),
    ]


def test_csv_directory_is_unioned_by_column_name_and_ordered_by_path(spark, tmp_path):
    write_files(
        tmp_path / "all.csv",
        {"b.csv": "title,id,status\nlong title,3,open\n", "a.csv": "id,title\n1,x\n2"},
    )
    actual = collect_sorted_values(
        find_dataset(spark, f"{tmp_path}/all.csv"), "row_id", "id", "title", "status"
    )
    assert actual == [
        (0, "1", "x", None),
        (1, "2", None, None),
        (2, "3", "long title", "open"),
    ]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        ('id,title\n1,"open\n2,b\n\n', "unclosed quote"),
        ("id\n1\n2,b\n", "wider than the header"),
        ("", "no header"),
    ],
)
def test_malformed_csv_raises_error_with_reason(spark, tmp_path, content, reason):
    (path,) = write_files(tmp_path, {"broken.csv": content})
    with pytest.raises(ValueError, match=f"broken.csv: .*{reason}"):
        find_dataset(spark, path)


def test_csv_read_in_multiple_splits_matches_reference_parser(spark, tmp_path):
    rng = random.Random(1)
    cells = [
        "",
        "plain",
        '5" disk',
        '"a,b"',
        '"\n\n"',
        '"x\r\n""y"",\n""\nz"',
        '"\n,"',
        '"' + "line\n" * 60 + '"',
    ]
    line_endings = ["\n", "\r\n", "\n\n"]
    records = (
        f"{i},{rng.choice(cells)},{rng.choice(cells)}{rng.choice(line_endings)}"
        for i in range(120)
    )
    content = "id,title,company\n" + "".join(records)
    (path,) = write_files(tmp_path, {"large.csv": content})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "120"}):
        actual = collect_sorted_values(
            find_dataset(spark, path), "row_id", "id", "title", "company"
        )
    expected = brute_force.parse_csv(content)[2]
    assert actual == [
        (i, row["id"], row.get("title"), row.get("company"))
        for i, row in enumerate(expected)
    ]
    assert len(actual) == 120


def test_csv_export_preserves_whitespace_and_serializes_nested_columns(spark, tmp_path):
    df = spark.range(1).selectExpr(
        "id AS row_id", "' Firm, S.L. ' AS company", "map('Title', 'x') AS extra_cells"
    )
    export_csv(df, str(tmp_path / "export"))
    assert_same_rows(
        import_analysis_csv(spark, str(tmp_path / "export")),
        [(0, " Firm, S.L. ", '{"Title":"x"}')],
    )


def test_geojson_polygon_supports_point_in_polygon_lookup(spark, tmp_path):
    geometry = {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [0, 4], [0, 0]]]}
    collection = {
        "features": [
            {"properties": {}},
            {"properties": {"name": "Ávila"}, "geometry": geometry},
        ]
    }
    (path,) = write_files(tmp_path, {"map.geojson": json.dumps(collection, indent=2)})
    schema = "location string, longitude double, latitude double"
    points_df = create_literal_table(
        spark, [("in", 1.0, 2.0), ("out", 3.0, 3.0)], schema
    )
    assert_same_rows(
        find_containing_shapes(
            points_df, parse_named_shapes(read_geojson(spark, path))
        ),
        [("in", "Ávila")],
    )
