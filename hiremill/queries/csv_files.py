"""Queries over the CSV files ingested from the collector nodes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hiremill.analytics import folders
from hiremill.functions.paths import daily_folder_date
from hiremill.plans import master, monthly
from hiremill.plans.reporting import report_skipped_files
from hiremill.schema import AD_KEY, VACANCY_KEY
from hiremill.sources.lake import Lake
from hiremill.sources.posting_csv import filter_csv_files, filter_daily_files, scan_csv
from hiremill.sources.tables import load, table_path


def read_posting_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable daily files into one typed DataFrame and report any skipped files."""
    scan = scan_csv(filter_daily_files(load(spark, data_dir, "csv_files"))).stored()
    report_skipped_files(Lake.scratch(spark), scan)
    detail_columns = (
        "date_posted",
        "job_level",
        "min_amount",
        "max_amount",
        "is_remote",
        "description",
    )
    records_df = scan.with_all_columns(scan.records())
    return records_df.select(
        "path",
        "record_no",
        "scraped_at",
        "id",
        "site",
        "job_url",
        *VACANCY_KEY,
        *detail_columns
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file before an append: readability, available deduplication key and row count."""
    return (
        scan_csv(filter_csv_files(load(spark, data_dir, "csv_files")))
        .audit()
        .drop("reason")
    )


def csv_column_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the union of all CSV header columns and the number of files missing each."""
    return folders.header_drift(load(spark, data_dir, "csv_files"))


def consolidate_csv_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the monthly datasets directly from the daily files."""
    lake = Lake.scratch(spark)
    files_df = load(spark, data_dir, "csv_files")
    monthly.consolidate_files(lake, files_df)
    # Nothing is written when no file is readable, so fall back to the empty scan result for the schema.
    monthly_df = (
        lake.months.read()
        if lake.months.latest()
        else monthly.with_month(scan_csv(filter_daily_files(files_df)).postings())
    )
    return monthly_df.select(
        "month",
        col("origin").alias("path"),
        col("row_id").alias("record_no"),
        *AD_KEY,
        *VACANCY_KEY
    )


def finalise_csv_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalise the month preceding the latest daily folder's month and report on every daily folder."""
    files_df = load(spark, data_dir, "csv_files")
    latest_day = (
        files_df.agg(F.max(daily_folder_date(col("path")))).first()[0] or date.today()
    )
    return monthly.finalise_month_from_files(Lake.scratch(spark), files_df, latest_day)


def append_csv_files_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every readable CSV file to the master table and write the result."""
    lake = Lake.scratch(spark)
    files_df = filter_csv_files(load(spark, data_dir, "csv_files"))
    master.append_csv_contents(
        lake, files_df, table_path(data_dir, "master_postings"), lake.master.path
    )
    return lake.master.read().select(
        "origin", col("row_id").alias("row_no"), *AD_KEY, *VACANCY_KEY
    )


def daily_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day count, file count and total bytes pending in the daily folders, per month."""
    return folders.pending_file_stats(load(spark, data_dir, "csv_files"))


DAILY_FOLDER_INVENTORY_SQL = r"""
WITH files AS (
    SELECT *, try_strptime(
        regexp_extract(path, '/scraps/(\d{2}-\d{2}-\d{4}/ofertas_it_\d{2}-\d{2})\.csv$', 1),
        '%d-%m-%Y/ofertas_it_%H-%M') AS run_at
    FROM csv_files)
SELECT strftime(run_at, '%m-%Y') AS month, count(DISTINCT run_at::DATE) AS day_count, count(*) AS file_count,
    sum(strlen(content))::BIGINT AS total_bytes, min(run_at) AS first_run, max(run_at) AS last_run,
    count(*) FILTER (modified_at::DATE > run_at::DATE) AS late_files
FROM files WHERE run_at IS NOT NULL
GROUP BY ALL
"""


def daily_folder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the daily folders that are eligible for cleanup because their month has a finalised dataset."""
    return folders.retention_status(load(spark, data_dir, "csv_files"))


DAILY_FOLDER_RETENTION_SQL = r"""
WITH folders AS (
    SELECT split_part(path, '/', 1) AS node, split_part(path, '/', 3) AS day, count(*) AS file_count
    FROM csv_files
    WHERE regexp_full_match(path, '[^/]+/scraps/\d{2}-\d{2}-\d{4}/[^/]+')
      AND try_strptime(split_part(path, '/', 3), '%d-%m-%Y') IS NOT NULL
    GROUP BY ALL)
SELECT node || '/scraps/' || day AS folder, day[4:] AS month, file_count,
    printf('%s/data_mensual/resultado_%s/dataset_%s_F.csv', node, day[4:], day[4:])
        IN (SELECT path FROM csv_files WHERE content <> '') AS retire
FROM folders
"""
