"""Daily run: search the job boards, deduplicate results from overlapping searches, and store the run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hiremill.functions.dates import format_time
from hiremill.operators import search
from hiremill.operators.dedupe import cascade_kept_rows, dedupe_by_key
from hiremill.operators.joins import measured, union_by_name
from hiremill.plans.reporting import publish_report
from hiremill.sources.lake import Lake
from hiremill.sources.workspace import materialise


@dataclass(frozen=True)
class ScrapeReport:
    """Scrape statistics. `searches` has one row per run and search; `runs` has one row per non-empty run."""

    searches: DataFrame
    runs: DataFrame


def store_runs(lake: Lake, rows: DataFrame, **metadata) -> None:
    """Write scraped rows partitioned by run date and time, overwriting any existing partition for the same run."""
    scraped_at = col("scraped_at")
    with_partition_cols = rows.withColumns(
        {"scrape_date": scraped_at.cast("date"), "scrape_time": format_time(scraped_at)}
    )
    # Rebalance so that a small run produces one file and a large run is split across tasks.
    lake.daily.replace_partitions(
        with_partition_cols.hint("rebalance", "scraped_at"), **metadata
    )


def count_rows_per_run(rows: DataFrame) -> DataFrame:
    """Count each run's rows prior to deduplication, in a column named `before`."""
    return rows.groupBy("scraped_at").agg(count("*").alias("before"))


def dedupe_and_store_runs(
    lake: Lake, rows: DataFrame, row_counts: DataFrame | None = None, **metadata
) -> DataFrame:
    """Deduplicate and store each run, returning its row counts before and after deduplication.

    Pass the materialised output of `count_rows_per_run` as `row_counts` to avoid an extra scan of `rows`.
    """
    dedupe_result = cascade_kept_rows(rows, scope=["scraped_at"])
    store_runs(lake, dedupe_result.keep(rows), **metadata)
    counts_before = (
        rows.select("scraped_at", lit(1).alias("before"))
        if row_counts is None
        else row_counts
    )
    partial_counts = union_by_name(
        [counts_before, dedupe_result.partial_counts("after")]
    )
    run_stats = partial_counts.groupBy("scraped_at").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after")
    )
    return publish_report(run_stats, lake.report("runs"))


def scrape(
    lake: Lake,
    listings: DataFrame,
    plan: DataFrame,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
    results_per_site: int = search.RESULTS_PER_SITE,
) -> ScrapeReport:
    """Run the search `plan` once per day from `first_run` to `last_run`, defaulting to all days with listings.

    All days are processed in one batch. Runs without results are not stored.
    """
    run_listings = search.assign_listings_to_runs(listings, first_run, last_run)
    matches = materialise(search.match_searches(run_listings, plan))
    runs = search.run_times(run_listings, first_run, last_run)
    search_stats = publish_report(
        search.count_results(runs, matches, plan, results_per_site).join(
            plan.drop("sites"), "search_no"
        ),
        lake.report("searches"),
        "Run of {run_at}: {returned} results for {term} in {place}",
        where=col("returned") == 0,
    )

    # Matching used only a few narrow columns. Join back to get the full rows for the returned listings.
    results = measured(search.select_search_results(matches, plan, results_per_site))
    full_listings = run_listings.join(results.for_join, "listing_id").withColumnRenamed(
        "run_at", "scraped_at"
    )
    rows = materialise(
        dedupe_by_key(full_listings, ["listing_id", "search_no"], ["row_id"])
    )
    return ScrapeReport(search_stats, dedupe_and_store_runs(lake, rows))
