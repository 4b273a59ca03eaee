"""File inventory reports for the collectors' folders. The input has one row (path, modified_at, content) per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    octet_length,
    posexplode,
    struct,
    substring_index,
    to_date,
)

from hiremill.functions import csv_text, paths
from hiremill.functions.dates import format_month
from hiremill.operators.ranking import with_global_row_number
from hiremill.sources.posting_csv import filter_csv_files, filter_daily_files
from hiremill.sources.workspace import materialise


def pending_file_stats(files: DataFrame) -> DataFrame:
    """Summarise the daily folders per month: days, files, bytes and late files (modified after the scrape date)."""
    scrape_date = to_date("scraped_at")
    return (
        filter_daily_files(files)
        .groupBy(format_month("scraped_at").alias("month"))
        .agg(
            count_distinct(scrape_date).alias("day_count"),
            count("*").alias("file_count"),
            F.sum(octet_length("content")).alias("total_bytes"),
            F.min("scraped_at").alias("first_run"),
            F.max("scraped_at").alias("last_run"),
            count_if(to_date("modified_at") > scrape_date).alias("late_files"),
        )
    )


def daily_folders(files: DataFrame) -> DataFrame:
    """Return each daily `folder` with its `month` and `file_count`, counting all files regardless of name."""
    path = col("path")
    return (
        files.select(
            paths.parent_folder(path).alias("folder"),
            format_month(paths.daily_folder_date(path)).alias("month"),
        )
        .dropna()
        .groupBy("folder", "month")
        .agg(count("*").alias("file_count"))
    )


def retention_status(files: DataFrame) -> DataFrame:
    """Flag each daily folder as safe to retire only if the same node has a non-empty final dataset for its month.

    Paths must start with the node directory.
    """
    path = col("path")
    folders = daily_folders(files.filter(path.rlike(r"\A[^/]+/scraps/[^/]+/[^/]+\z")))
    node = substring_index("folder", "/", 1)
    final_datasets = files.filter(
        path.endswith("_F.csv") & (col("content") != "")
    ).select(path.alias("final_path"))
    joined = folders.withColumn(
        "wanted_path", paths.final_dataset_path(node, col("month"))
    ).join(final_datasets, col("wanted_path") == col("final_path"), "left")
    return joined.select(
        "folder", "month", "file_count", col("final_path").isNotNull().alias("retire")
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Return the columns of the merged schema of all CSV files, in order, with the number of files that have each."""
    header = csv_text.split_cells(nullif(csv_text.first_line(col("content")), lit("")))
    # Prepend an empty name to every header as a sentinel that counts the files. Empty column names collapse into it.
    exploded_header = posexplode(array_distinct(array_prepend(header, ""))).alias(
        "place", "column_name"
    )
    column_counts = materialise(
        filter_csv_files(files)
        .select("path", exploded_header)
        .groupBy("column_name")
        .agg(
            F.min(struct("path", "place")).alias("first"),
            count("*").alias("files_with"),
        )
    )
    file_count = column_counts.agg(F.max("files_with")).scalar()
    return with_global_row_number(
        column_counts.filter(col("column_name") != ""), ["first"], "column_no"
    ).select(
        "column_name",
        col("column_no").cast("int"),
        col("first.path").alias("first_path"),
        "files_with",
        (file_count - col("files_with")).alias("files_without"),
    )
