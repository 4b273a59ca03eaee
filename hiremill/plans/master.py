"""Maintain the master dataset: one row per posting. Existing rows take precedence over new rows with the same key."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from hiremill.operators.dedupe import Census, resolve_dedupe_key, dedupe_wide_table
from hiremill.operators.joins import union_by_name
from hiremill.operators.ranking import with_global_row_number
from hiremill.plans.reporting import publish_report
from hiremill.schema import POSTING_SCHEMA, get_lineage_columns, require_columns
from hiremill.sources import filesystem
from hiremill.sources.files import read_files
from hiremill.sources.lake import Lake
from hiremill.sources.posting_csv import CsvScan, is_skipped, scan_csv
from hiremill.sources.tables import (
    find_dataset,
    has_unversioned_data,
    create_literal_table,
)
from hiremill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_INPUT_ROW_COUNT = "_offered"


@dataclass(frozen=True)
class AppendReport:
    """Row counts for one append. `key` is empty if no deduplication was done."""

    master_found: bool
    key: tuple[str, ...]
    master_rows: int
    rows_read: int
    rows_added: int
    total_rows: int

    @property
    def duplicates_removed(self) -> int:
        """Number of rows dropped from the inputs and, on its first append, from a master with duplicate keys."""
        return self.master_rows + self.rows_read - self.total_rows


def with_batch_lineage(df: DataFrame, origin: str, batch_offset: int = 0) -> DataFrame:
    """Add the lineage columns that order rows in the master, keeping any `origin` and offsetting any `batch_no`."""
    require_columns(df, "row_id", purpose="An append")
    batch_no = col("batch_no") if "batch_no" in df.columns else lit(0)
    existing_origin = col("origin") if "origin" in df.columns else lit(None)
    return df.withColumns(
        {
            "batch_no": batch_no + batch_offset,
            "origin": coalesce(existing_origin, lit(origin)),
        }
    )


def append(
    spark: SparkSession,
    batches: Sequence[DataFrame],
    master_path: str,
    output_path: str | None = None,
    remove_duplicates: bool = True,
    **metadata,
) -> AppendReport:
    """Append batches to the master in the order given, matching columns by name.

    The master is updated in place unless `output_path` is given; a missing master is treated as empty. A master
    in plain Parquet or CSV is read-only, so it requires an `output_path`.

    Deduplication compares only the key columns. A master written by this function is known to have unique keys, so
    an in-place append writes only the new rows. The master's keys are scanned, and shuffled only if the batch's
    keys are too many to broadcast.
    """
    target = VersionedTable(spark, output_path or master_path)
    if has_unversioned_data(spark, target.path):
        raise ValueError(
            f"{target.path} holds data that cannot be replaced safely; choose another output"
        )
    master = find_dataset(spark, master_path)
    in_place = master is not None and target.path == master_path
    stored_count, first_new_batch, master_dfs = 0, 1, []
    if master is None:
        log.warning("No master at %s; starting a new one", master_path)
    else:
        master_dfs = [with_batch_lineage(master, "master")]
        # An imported master without batch numbers is batch 0, and is counted below together with the batches.
        if in_place or "batch_no" in master.columns:
            next_batch = coalesce(F.max("batch_no"), lit(0)) + 1
            stored_count, first_new_batch = (
                master_dfs[0].agg(count("*"), next_batch).first()
            )

    new_dfs = [
        batch.withColumn(_INPUT_ROW_COUNT, lit(True))
        for batch in _numbered_batches(batches, first_new_batch)
    ]
    combined_df = union_by_name([*master_dfs, *new_dfs])
    key = resolve_dedupe_key(combined_df.columns) if remove_duplicates else ()
    if in_place and (not key or target.notes().get("unique_on") == list(key)):
        df = union_by_name([master_dfs[0].limit(0), *new_dfs])
        existing_df = master
        write = target.append
        untouched_count = stored_count
    else:
        df = combined_df
        existing_df = None
        write = target.replace
        untouched_count = 0
    write_metrics = Observation()
    count_exprs = count("*").alias("rows"), count_if(
        col("batch_no") >= first_new_batch
    ).alias("added")
    if key:
        input_stats = Census.of(df, get_lineage_columns(df), col(_INPUT_ROW_COUNT))
        deduped_df = dedupe_wide_table(
            df.drop(_INPUT_ROW_COUNT),
            key,
            get_lineage_columns(df),
            existing_df,
            input_stats,
        )
        write(
            deduped_df.observe(write_metrics, *count_exprs), unique_on=key, **metadata
        )
        rows_processed = input_stats.rows
        rows_read = input_stats.matching
    else:
        write(
            df.observe(
                write_metrics, *count_exprs, count(_INPUT_ROW_COUNT).alias("read")
            ).drop(_INPUT_ROW_COUNT),
            unique_on=key,
            **metadata,
        )
        rows_processed = write_metrics.get["rows"]
        rows_read = write_metrics.get["read"]

    master_rows = untouched_count + rows_processed - rows_read
    total_rows = untouched_count + write_metrics.get["rows"]
    report = AppendReport(
        master is not None,
        key,
        master_rows,
        rows_read,
        write_metrics.get["added"],
        total_rows,
    )
    log.info(
        "Read %d rows, removed %d duplicates, added %d; the master now has %d rows",
        report.rows_read,
        report.duplicates_removed,
        report.rows_added,
        report.total_rows,
    )
    return report


def concatenate(master: DataFrame, scraped: DataFrame, output: VersionedTable) -> None:
    """Write the master followed by `scraped` to `output` without deduplicating, numbering the rows as `row_no`."""
    combined_df = union_by_name(
        _numbered_batches(
            [with_batch_lineage(master, "master"), scraped], first_number=0
        )
    )
    output.replace(
        with_global_row_number(combined_df, get_lineage_columns(combined_df), "row_no")
    )


def _numbered_batches(
    batches: Sequence[DataFrame], first_number: int
) -> list[DataFrame]:
    if not batches:
        raise ValueError("Nothing to append")
    numbered_dfs = [with_batch_lineage(batches[0], "scraped", first_number)]
    for previous_df, current_df in pairwise(batches):
        max_batch_no = (
            previous_df.agg(F.max("batch_no")).first()[0]
            if "batch_no" in previous_df.columns
            else 0
        )
        first_number += (max_batch_no or 0) + 1
        numbered_dfs.append(with_batch_lineage(current_df, "scraped", first_number))
    return numbered_dfs


def append_csv_contents(
    lake: Lake,
    files: DataFrame,
    master_path: str | None = None,
    output_path: str | None = None,
    remove_duplicates: bool = True,
) -> AppendReport:
    """Append a DataFrame of CSV files (path, content) to the master in path order. See `append`.

    Writes the `appended_files` report to the lake and logs a warning for each skipped file.
    """
    scan = scan_csv(files).stored()
    audit_df = scan.audit().withColumn(
        "outcome",
        when(is_skipped(), concat(lit("skipped, "), "reason")).otherwise(
            format_string(
                "%d rows read, %d repeated in the file",
                "records",
                col("records") - col("rows_to_add"),
            )
        ),
    )
    publish_report(
        audit_df, lake.report("appended_files"), "{path}: {outcome}", where=is_skipped()
    )
    records = scan.postings().drop(*_missing_columns(scan))
    return append(
        lake.spark,
        [records],
        master_path or lake.master.path,
        output_path,
        remove_duplicates,
    )


def _missing_columns(scan: CsvScan) -> list[str]:
    """Return the posting columns absent from every readable file. An all-null `id` would be mistaken for a key."""
    presence_exprs = [
        bool_or(array_contains("header", name)).alias(name)
        for name in POSTING_SCHEMA.names
    ]
    is_present = scan.files().filter(~is_skipped()).agg(*presence_exprs).first()
    return [name for name in POSTING_SCHEMA.names if not is_present[name]]


def append_csv_files(
    lake: Lake,
    files: Sequence[str] = (),
    folder: str | None = None,
    master_path: str | None = None,
    output_path: str | None = None,
    remove_duplicates: bool = True,
) -> AppendReport:
    """Append the CSV files directly under `folder` in name order, or else `files` in the order given. See `append`.

    Missing or unreadable files are skipped with a warning. Raises if the folder is missing or there are no files.
    """
    spark = lake.spark
    if folder is not None:
        if not filesystem.is_folder(spark, folder):
            raise FileNotFoundError(f"No such folder: {folder}")
        pattern = f"{filesystem.escape_glob(folder)}/*.csv"
        if not filesystem.glob_exists(spark, pattern):
            raise ValueError(f"No CSV files to append in {folder}")
        contents = read_files(spark, [pattern])
    elif files:
        paths = list(
            dict.fromkeys(
                filesystem.qualify_path(spark, path)
                for path in files
                if _path_exists(spark, path)
            )
        )
        file_order_df = create_literal_table(
            spark, list(enumerate(paths)), "batch_no int, path string"
        )
        contents = read_files(
            spark, [filesystem.escape_glob(path) for path in paths]
        ).join(file_order_df, "path")
    else:
        raise ValueError("No CSV files to append")
    return append_csv_contents(
        lake, contents, master_path, output_path, remove_duplicates
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    is_file = filesystem.exists(spark, path) and not filesystem.is_folder(spark, path)
    if not is_file:
        log.warning("%s: skipped, no such file", path)
    return is_file
