"""Build monthly datasets by merging and deduplicating the daily rows of each calendar month.

Each month has one dataset at a time. A provisional dataset is overwritten by the next write. A final one may be
the only remaining copy of its daily rows, so late-arriving rows are merged into it and it always stays final.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    trunc,
    when,
)

from hiremill.analytics.folders import daily_folders
from hiremill.functions import dates
from hiremill.functions.paths import parent_folder
from hiremill.operators.dedupe import cascade_kept_rows
from hiremill.operators.joins import union_by_name
from hiremill.plans.reporting import publish_report, report_skipped_files
from hiremill.schema import SCRAPED_SCHEMA, get_lineage_columns
from hiremill.sources.lake import Lake
from hiremill.sources.posting_csv import (
    CsvScan,
    filter_daily_files,
    is_skipped,
    scan_csv,
)
from hiremill.sources.tables import create_literal_table

log = logging.getLogger(__name__)

DELIVERY_ID = "_delivery"


@dataclass(frozen=True)
class MonthReport:
    """Summary of one monthly run. A month without daily rows reports zero days and writes nothing."""

    month: str
    days_read: int = 0
    rows_read: int = 0
    retired_folders: tuple[str, ...] = ()


def with_month(rows: DataFrame) -> DataFrame:
    """Add the `month` in which each row was scraped, formatted as MM-yyyy."""
    return rows.withColumn("month", dates.format_month("scraped_at"))


def build_month_datasets(
    rows: DataFrame,
    is_final: Column | bool = False,
    input_metrics: Observation | None = None,
) -> DataFrame:
    """Deduplicate `rows` independently within each month.

    If the same row may have been delivered twice, a `DELIVERY_ID` column must distinguish the copies.
    `input_metrics` records the input row count, counting only delivery 0 if there are several deliveries.
    """
    scraped_df = with_month(rows.drop("scrape_date", "scrape_time"))
    order_cols = get_lineage_columns(rows) + (
        [DELIVERY_ID] if DELIVERY_ID in rows.columns else []
    )
    count_expr = (
        count_if(col(DELIVERY_ID) == 0) if DELIVERY_ID in rows.columns else count("*")
    )
    deduped_df = cascade_kept_rows(scraped_df, ["month"], order_cols).keep(
        scraped_df, input_metrics, count_expr.alias("rows")
    )
    return deduped_df.drop(DELIVERY_ID).withColumn("is_final", lit(is_final))


def finalised_months(lake: Lake) -> set[str]:
    """Return the months whose stored dataset is final."""
    return {
        partition["month"]
        for partition in lake.months.partitions()
        if partition["is_final"] == "true"
    }


def store_months(
    lake: Lake,
    rows: DataFrame,
    months: Collection[str],
    final: Collection[str] = (),
    **metadata
) -> int:
    """Write the datasets for `months` and return the input row count.

    All `rows` must fall within `months`. The months listed in `final` are finalised.
    """
    already_final = sorted(finalised_months(lake).intersection(months))
    if already_final:
        stored_df = lake.months.read().filter(
            col("month").isin(already_final) & col("is_final")
        )
        deliveries = (rows, stored_df.drop(*lake.months.partition_by))
        rows = union_by_name(
            [df.withColumn(DELIVERY_ID, lit(i)) for i, df in enumerate(deliveries)]
        )
    input_metrics = Observation()
    lake.months.replace_partitions(
        build_month_datasets(
            rows, col("month").isin([*final, *already_final]), input_metrics
        ),
        **metadata
    )
    return input_metrics.get["rows"]


def _unfinalised_months(lake: Lake, months: Collection[str]) -> list[str]:
    already_final = finalised_months(lake)
    for month in sorted(already_final.intersection(months)):
        log.warning("%s is final already; only an automatic run adds to it", month)
    return [month for month in months if month not in already_final]


def consolidate_month(
    lake: Lake, run_date: date, final: bool = False, rows: DataFrame | None = None
) -> MonthReport:
    """Merge one month of the lake's daily runs, or of the given `rows`, into a monthly dataset.

    By default, writes a provisional dataset for the month of `run_date` and retains the daily runs.
    With `final`, finalises the previous month and retires the lake's runs for that month once the dataset
    is committed. Late-arriving runs are merged into the final dataset by the next such call.
    """
    month_start = (
        dates.previous_month(run_date) if final else dates.month_start(run_date)
    )
    month = dates.format_month_str(month_start)
    if not final and not _unfinalised_months(lake, [month]):
        return MonthReport(month)
    from_lake = rows is None
    daily_df = (
        read_daily_runs(lake, [month_start])
        if from_lake
        else rows.filter(
            dates.in_month_range(col("scraped_at"), month_start, month_start)
        )
    )
    days_read, rows_read = daily_df.agg(
        count_distinct(to_date("scraped_at")), count("*")
    ).first()
    if rows_read == 0:
        log.warning("No daily rows for %s; nothing was written or retired", month)
        return MonthReport(month)

    store_months(lake, daily_df, [month], final=[month] if final else [])
    retired_folders = []
    if final and from_lake:
        retired_folders = lake.daily.retire(
            lambda partition: dates.month_start(
                date.fromisoformat(partition["scrape_date"])
            )
            == month_start
        )
    log.info(
        "Month %s: read %d rows of %d days, retired %d run folders",
        month,
        rows_read,
        days_read,
        len(retired_folders),
    )
    return MonthReport(month, days_read, rows_read, tuple(retired_folders))


def read_daily_runs(lake: Lake, month_starts: Sequence[date]) -> DataFrame:
    """Read the lake's daily runs for the months beginning on `month_starts`. Other partitions are pruned."""
    if lake.daily.latest() is None:
        return create_literal_table(lake.spark, [], SCRAPED_SCHEMA.toDDL())
    return lake.daily.read().filter(
        trunc("scrape_date", "month").isin(list(month_starts))
    )


def distinct_scrape_months(rows: DataFrame) -> list[date]:
    """Return the first day of every month in which a row was scraped, in ascending order."""
    return sorted(
        row[0]
        for row in rows.select(trunc(to_date("scraped_at"), "month"))
        .distinct()
        .collect()
    )


def backfill(
    lake: Lake, rows: DataFrame, run_id: str, months_per_step: int = 12
) -> list[str]:
    """Build the dataset for every month in `rows`, finalising all but the latest. Returns the months written.

    Months are committed in batches. Rerunning with the same `run_id` processes only the unfinished months.
    """
    month_starts = distinct_scrape_months(rows)
    metadata = lake.months.notes()
    finished_months = metadata["finished"] if metadata.get("backfill") == run_id else []
    pending_starts = [
        start
        for start in month_starts
        if dates.format_month_str(start) not in finished_months
    ]
    for offset in range(0, len(pending_starts), months_per_step):
        step_starts = pending_starts[offset : offset + months_per_step]
        step_df = rows.filter(
            dates.in_month_range(col("scraped_at"), step_starts[0], step_starts[-1])
        )
        step_months = [dates.format_month_str(start) for start in step_starts]
        finished_months = [*finished_months, *step_months]
        final_months = set(step_months) - {dates.format_month_str(month_starts[-1])}
        store_months(
            lake,
            step_df,
            step_months,
            final_months,
            backfill=run_id,
            finished=finished_months,
        )
        log.info(
            "Backfill %s: %d of %d months done",
            run_id,
            len(finished_months),
            len(month_starts),
        )
    return [dates.format_month_str(start) for start in pending_starts]


def consolidate_files(lake: Lake, files: DataFrame, final: bool = False) -> DataFrame:
    """Build the monthly datasets directly from daily CSV files. Returns file and day counts per month.

    A row's `origin` is its source file and its `row_id` is its position in that file. Malformed files are
    reported and skipped, and a month without a readable file is not written.
    """
    return _consolidate_scan(lake, scan_csv(filter_daily_files(files)).stored(), final)[
        0
    ]


def _consolidate_scan(
    lake: Lake, scan: CsvScan, final: bool
) -> tuple[DataFrame, list[str]]:
    """Write the monthly datasets for `scan`. Returns the `month_files` report and the months written."""
    report_skipped_files(lake, scan)
    summary_df = (
        with_month(scan.files())
        .groupBy("month")
        .agg(
            count_if(~is_skipped()).alias("files_read"),
            count_if(is_skipped()).alias("files_skipped"),
            count_distinct(when(~is_skipped(), to_date("scraped_at"))).alias(
                "days_read"
            ),
        )
    )
    summary_df = publish_report(summary_df, lake.report("month_files"))
    months = []
    for row in summary_df.collect():
        log.info("Month %s: read %d files and skipped %d, of %d days", *row)
        months += [row.month] if row.files_read else []
    if not months:
        log.warning("No readable daily file; nothing was written or retired")
    months = months if final else _unfinalised_months(lake, months)
    if months:
        postings = scan.postings(
            reserved=[*lake.daily.partition_by, *lake.months.partition_by]
        )
        rows = postings.filter(dates.format_month("scraped_at").isin(months))
        store_months(lake, rows, months, final=months if final else [])
    return summary_df, months


def finalise_month_from_files(
    lake: Lake, files: DataFrame, run_date: date
) -> DataFrame:
    """Finalise the month before that of `run_date` from the `files` in the collectors' daily folders.

    The `daily_folders` report is written and returned only after the final dataset is committed. It counts
    each folder's files, the files and records read and the records kept, and marks the month's folders as
    `retired`. Nothing is deleted. A month without a readable file is neither written nor retired.
    """
    month_start = dates.previous_month(run_date)
    scan = scan_csv(
        filter_daily_files(files).filter(
            dates.in_month_range(col("scraped_at"), month_start, month_start)
        )
    ).stored()
    _, written_months = _consolidate_scan(lake, scan, final=True)

    read_counts = (
        scan.rows.filter(~is_skipped())
        .groupBy("path")
        .agg(count("record_no").alias("read"))
    )
    stored_df = (
        lake.months.read().filter(col("month").isin(written_months))
        if written_months
        else scan.postings()
    )
    kept_counts = stored_df.groupBy(col("origin").alias("path")).agg(
        count("*").alias("kept")
    )
    agg_exprs = {
        "files_read": count("*"),
        "records_read": F.sum("read"),
        "records_kept": F.sum("kept"),
    }
    by_folder = read_counts.join(kept_counts, "path", "left").groupBy(
        parent_folder(col("path")).alias("folder")
    )
    folder_counts = by_folder.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    folders_df = (
        daily_folders(files)
        .join(folder_counts, "folder", "left")
        .fillna(0, list(agg_exprs))
    )
    return publish_report(
        folders_df.withColumn("retired", col("month").isin(written_months)),
        lake.report("daily_folders"),
    )
