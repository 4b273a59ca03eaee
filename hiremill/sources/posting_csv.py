"""Parse posting records from collector CSV files, using each file's own header.

The input is a batch or streaming DataFrame with one (path, content) row per file. The task that reads a file
only splits it into records and validates it. The records are then repartitioned in chunks, so that the far
more expensive cell parsing is spread across all tasks, even for a single huge file.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField

from hiremill.functions import csv_text
from hiremill.functions.paths import run_time
from hiremill.schema import LINEAGE_COLUMNS, POSTING_SCHEMA
from hiremill.session import task_count
from hiremill.sources.versioned import WRITE_ID
from hiremill.sources.workspace import materialise

EXTRA_CELLS = "extra_cells"

_FILE_COLUMNS = ("status", "reason", "header")
_RECORDS_PER_CHUNK = 256


def resolve_column_names(
    header_names: Sequence[str], existing_names: Collection[str]
) -> dict[str, str]:
    """Map each header name to a column name, prefixing it with `csv_` if it collides or is reserved.

    Spark column names are case-insensitive, so `Title` collides with `title`. A leading underscore is
    reserved for the jobs' internal columns.
    """
    used_names = {name.lower() for name in (*existing_names, WRITE_ID)}
    column_names = {}
    for header_name in header_names:
        name = header_name
        while name.lower() in used_names or name.startswith("_"):
            name = f"csv_{name}"
        used_names.add(name.lower())
        column_names[header_name] = name
    return column_names


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep only the files with a `.csv` extension."""
    return files_df.filter(col("path").endswith(".csv"))


def filter_daily_files(files_df: DataFrame) -> DataFrame:
    """Keep only the files from daily runs, adding the run timestamp parsed from the path as `scraped_at`."""
    return files_df.withColumn("scraped_at", run_time(col("path"))).filter(
        col("scraped_at").isNotNull()
    )


def is_skipped() -> Column:
    """Return a predicate that is true for files the scan rejected."""
    return col("reason").isNotNull()


@dataclass(frozen=True)
class CsvScan:
    """Parsed CSV files: one row per record, plus a row with null `record_no` for each file that yields no records."""

    rows: DataFrame
    file_columns: Sequence[str]

    def stored(self) -> "CsvScan":
        """Materialise the scan so that a job can reuse it without parsing the files again."""
        return CsvScan(materialise(self.rows), self.file_columns)

    def records(self) -> DataFrame:
        """Return the records of the readable files, numbered from 1 within each file."""
        return self.rows.filter(col("record_no").isNotNull()).drop(*_FILE_COLUMNS)

    def with_all_columns(
        self, records_df: DataFrame, reserved: Collection[str] = ()
    ) -> DataFrame:
        """Expand `extra_cells` into one column per header name of a readable file that is not in the posting schema."""
        headers_df = (
            self.files()
            .filter(~is_skipped())
            .select("path", posexplode("header").alias("place", "name"))
        )
        extra_headers = headers_df.filter(
            ~col("name").isin("", *POSTING_SCHEMA.names)
        ).groupBy("name")
        first_seen = sorted(
            extra_headers.agg(F.min(struct("path", "place"))).collect(),
            key=lambda row: row[1],
        )
        base_columns = [name for name in records_df.columns if name != EXTRA_CELLS]
        aliases = resolve_column_names(
            [row.name for row in first_seen],
            [*base_columns, *POSTING_SCHEMA.names, *reserved],
        )
        return records_df.select(
            *base_columns,
            *(col(EXTRA_CELLS)[header].alias(name) for header, name in aliases.items()),
        )

    def postings(self, reserved: Collection[str] = ()) -> DataFrame:
        """Return the records with all columns, with the file path as `origin` and the record number as `row_id`."""
        records_df = self.records().withColumnsRenamed(
            {"path": "origin", "record_no": "row_id"}
        )
        return self.with_all_columns(records_df, [*LINEAGE_COLUMNS, *reserved])

    def files(self) -> DataFrame:
        """Return one row per file with its `status`, its `header` and, if it was skipped, the `reason`."""
        return self.rows.filter(coalesce("record_no", lit(1)) == 1).select(
            *self.file_columns, *_FILE_COLUMNS
        )

    def skipped(self) -> DataFrame:
        """Return the path and rejection reason of each skipped file."""
        return self.files().filter(is_skipped()).select("path", "reason")

    def audit(self) -> DataFrame:
        """Return each file's deduplication key, based on its header, and record counts before and after applying it."""
        dedup_key = (
            when(
                array_contains("header", "id") & array_contains("header", "job_url"),
                "id+job_url",
            )
            .when(array_contains("header", "id"), "id")
            .when(col("header").isNotNull(), "none")
        )
        # job_url is null in every row of a file that lacks the column, so one groupBy covers both keys.
        per_key_df = self.rows.groupBy("path", "status", "reason", "id", "job_url").agg(
            count("record_no").alias("records"), F.max(dedup_key).alias("key_used")
        )
        per_file_df = per_key_df.groupBy("path", "status", "reason").agg(
            F.max("key_used").alias("key_used"),
            F.sum("records").alias("records"),
            count_if(col("records") > 0).alias("keys"),
        )
        metrics = {
            "key_used": col("key_used"),
            "records": col("records"),
            "rows_to_add": when(col("key_used") == "none", col("records")).otherwise(
                col("keys")
            ),
        }
        return per_file_df.select(
            "path",
            "status",
            "reason",
            *(
                when(~is_skipped(), value).alias(name)
                for name, value in metrics.items()
            ),
        )


def scan_csv(files_df: DataFrame) -> CsvScan:
    """Parse files against the posting schema in one lazy plan that works for both batch and streaming input.

    A file with a missing header, an unclosed quote or a record wider than its header is skipped
    entirely. Values of columns outside the schema are kept in the `extra_cells` map.
    """
    file_columns = [
        name for name in files_df.columns if name not in ("content", "modified_at")
    ]
    chunks_df = _chunk_records(files_df, file_columns).repartition(
        task_count(files_df.sparkSession), "path", "bundle_no"
    )
    indices = transform(
        lit(POSTING_SCHEMA.names),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    records_df = chunks_df.withColumn("places", indices).select(
        "*", posexplode_outer("bundle").alias("index", "text")
    )
    record_no = col("bundle_no").cast("long") * _RECORDS_PER_CHUNK + col("index") + 1
    cells = transform(
        csv_text.split_cells(col("text")),
        lambda cell: csv_text.cast_cell(cell, StringType()),
    )

    def parse_field(index: int, field: StructField) -> Column:
        cell = get("cells", get("places", index))
        return (
            cell
            if field.dataType == StringType()
            else csv_text.cast_cell(cell, field.dataType)
        ).alias(field.name)

    parsed_df = records_df.withColumns(
        {"cells": cells, "record_no": record_no}
    ).withColumn(EXTRA_CELLS, _extra_cells_map())
    scan_df = parsed_df.select(
        *file_columns,
        "status",
        "reason",
        when(coalesce("record_no", lit(1)) == 1, col("header")).alias("header"),
        "record_no",
        *(parse_field(index, field) for index, field in enumerate(POSTING_SCHEMA)),
        EXTRA_CELLS,
    )
    return CsvScan(scan_df, file_columns)


def _chunk_records(files_df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Return one row per chunk of records (`bundle`), with the file's `header`, `status` and `reason`.

    A skipped file, or one without records, yields a single row with a null `bundle`.
    """
    split_df = files_df.select(
        *file_columns, csv_text.split_records(col("content")).alias("all")
    )
    with_header_df = split_df.select(
        *file_columns,
        csv_text.split_cells(get("all", 0)).alias("header"),
        csv_text.has_unclosed_quote(try_element_at("all", lit(-1))).alias("quote_open"),
        F.slice("all", 2, size("all")).alias("texts"),
    )
    no_header = col("header").isNull()
    too_wide = exists(
        "texts", lambda text: csv_text.has_too_many_cells(text, size("header"))
    )
    status = (
        when(no_header, "no_header")
        .when(is_skipped(), "unreadable")
        .when(size("texts") == 0, "no_records")
    )
    validated_df = with_header_df.withColumn(
        "reason", csv_text.rejection_reason(no_header, col("quote_open"), too_wide)
    )
    chunk_starts = when(
        col("status") == "ok", sequence(lit(1), size("texts"), lit(_RECORDS_PER_CHUNK))
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("texts", start, _RECORDS_PER_CHUNK)
    )
    return validated_df.withColumn("status", status.otherwise("ok")).select(
        *file_columns,
        *_FILE_COLUMNS,
        posexplode_outer(chunks).alias("bundle_no", "bundle"),
    )


def _extra_cells_map() -> Column:
    """Map header names outside the posting schema to their values. For duplicate names, the first is used."""

    def build_entry(name: Column, index: Column) -> Column:
        is_extra = (
            (name != "")
            & ~array_contains("places", index)
            & (array_position("header", name) == index + 1)
        )
        return when(
            is_extra, struct(name.alias("name"), get("cells", index).alias("cell"))
        )

    return map_from_entries(array_compact(transform("header", build_entry)))
