"""Write job reports as tables and log their warnings for anyone monitoring the run."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, lit

from hiremill.sources.lake import Lake
from hiremill.sources.posting_csv import CsvScan
from hiremill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def publish_report(
    report: DataFrame,
    table: VersionedTable,
    warning_template: str = "",
    where: Column | bool = True,
) -> DataFrame:
    """Write `report` and log its row count. Rows matching `where` are logged using `warning_template`, if given.

    Warnings are fetched one partition at a time, so they need not all fit in driver memory.
    """
    should_warn = lit(where if warning_template else False)
    metrics = Observation()
    table.replace(
        report.observe(
            metrics, count("*").alias("rows"), count_if(should_warn).alias("warnings")
        )
    )
    stored_df = table.read()
    if metrics.get["warnings"]:
        for row in (
            stored_df.filter(should_warn)
            .sortWithinPartitions(*stored_df.columns)
            .toLocalIterator()
        ):
            log.warning("%s", warning_template.format_map(row.asDict()))
    log.info(
        "Reported %d rows with %d warnings in %s",
        metrics.get["rows"],
        metrics.get["warnings"],
        table.path,
    )
    return stored_df


def report_skipped_files(lake: Lake, scan: CsvScan) -> DataFrame:
    """Write the `skipped_files` report and log a warning for each file in it."""
    return publish_report(
        scan.skipped(), lake.report("skipped_files"), "Skipped {path}: {reason}"
    )
