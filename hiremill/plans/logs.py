"""Load the collectors' logs into a table that can be queried by script and day."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.operators.joins import measured
from hiremill.operators.log_files import (
    SCRAPE_SCRIPT,
    assemble_records,
    summarise_log_tree,
    with_script_and_date,
)
from hiremill.sources.files import read_log_lines
from hiremill.sources.lake import Lake


def store_records(lake: Lake, lines: DataFrame) -> DataFrame:
    """Parse log lines into records and store them. Re-ingesting a file replaces its existing records."""
    table = lake.log_records
    records = assemble_records(lines)
    if table.latest():
        # Each (script, day) partition is overwritten in full, so carry over the other nodes' files for that day.
        input_files = measured(with_script_and_date(lines.select("path").distinct()))
        existing_df = input_files.look_up(
            table.read(), table.partition_by, ["path", "line_id"], "left_semi"
        )
        records = records.unionByName(
            input_files.look_up(existing_df, ["path"], ["line_id"], "left_anti")
        )
    table.replace_partitions(records.hint("rebalance", *table.partition_by))
    return table.read()


def report_log_status(
    spark: SparkSession, folder: str, script: str = SCRAPE_SCRIPT, count: int = 20
) -> DataFrame:
    """Run `summarise_log_tree` on the log files under `folder`. A missing folder gives a warning and no rows."""
    return summarise_log_tree(read_log_lines(spark, folder), script, count)
