"""Build the daily search grid and evaluate it against job board listings."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    contains,
    count,
    count_if,
    date_add,
    desc,
    explode,
    least,
    lit,
    lower,
    make_dt_interval,
    row_number,
    when,
)

from hiremill.functions.dates import timestamp_ntz_literal
from hiremill.operators.joins import broadcast_if_small
from hiremill.operators.ranking import top_n_per_group
from hiremill.sources.tables import SCHEMAS, create_literal_table

DAILY_RUN_TIME = time(5, 0)
LOOKBACK_WINDOW = timedelta(hours=24)
RESULTS_PER_SITE = 40

# The default grid: every role in every city, followed by a nationwide remote search for every role.
ROLES = (
    "Data Engineer",
    "Data Analyst",
    "Python Developer",
    "Backend Engineer",
    "Software Developer",
    "IA Engineer",
)
CITIES = ("Málaga", "Granada", "Sevilla", "Madrid", "Barcelona")
REMOTE_LOCATION = "Spain"
REMOTE_LABEL = "Remote (Spain)"


def build_search_grid(
    spark: SparkSession,
    sites: Sequence[str],
    roles: Sequence[str] = ROLES,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Build a search plan that queries `sites` for each role in each city, plus a remote search per role."""
    places = [*((city, False) for city in cities), (REMOTE_LOCATION, True)]
    searches = [
        (role, place, remote_only, list(sites))
        for place, remote_only in places
        for role in roles
    ]
    return create_literal_table(
        spark,
        [(search_no, *search) for search_no, search in enumerate(searches, 1)],
        SCHEMAS["search_plan"],
    )


def assign_listings_to_runs(
    listings: DataFrame,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
) -> DataFrame:
    """Return the listings covered by the daily runs from `first_run` to `last_run`, with the run time as `run_at`.

    Each run covers the preceding 24 hours, so `run_at` is derived from `posted_at` without a range join.
    Runs start at the time of day of the given bounds. Omitting a bound leaves that end of the range open.
    """
    reference_run = first_run or last_run
    start_time = reference_run.time() if reference_run else DAILY_RUN_TIME
    since_midnight = lit(datetime.combine(datetime.min, start_time) - datetime.min)
    posted_at = col("posted_at")
    in_range = posted_at.isNotNull()
    if first_run:
        in_range &= posted_at >= timestamp_ntz_literal(first_run - LOOKBACK_WINDOW)
    if last_run:
        in_range &= posted_at < timestamp_ntz_literal(
            datetime.combine(last_run, start_time)
        )
    run_date = date_add((posted_at - since_midnight).cast("date"), 1)
    return listings.filter(in_range).withColumn(
        "run_at", run_date.cast("timestamp_ntz") + since_midnight
    )


def run_times(
    run_listings: DataFrame,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
) -> DataFrame:
    """Return `run_at` for every run in the range if both bounds are given, otherwise for runs that have listings."""
    if not (first_run and last_run):
        return run_listings.select("run_at").distinct()
    days = run_listings.sparkSession.range(
        (last_run.date() - first_run.date()).days + 1
    )
    return days.select(
        (
            timestamp_ntz_literal(first_run) + make_dt_interval(col("id").cast("int"))
        ).alias("run_at")
    )


def match_searches(run_listings: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one narrow row per matching listing and search pair. Duplicate listings count once."""
    searches = plan.select(
        "search_no",
        "remote_only",
        lower("term").alias("term"),
        lower("place").alias("place"),
        explode(array_distinct("sites")).alias("site"),
    )
    listings = run_listings.select(
        "listing_id",
        "run_at",
        "posted_at",
        "site",
        "is_remote",
        lower("title").alias("title"),
        lower("location").alias("location"),
    )
    location_matches = when(col("remote_only"), col("is_remote")).otherwise(
        contains("location", "place")
    )
    matches = listings.join(broadcast_if_small(searches), "site").filter(
        contains("title", "term") & location_matches
    )
    return matches.select(
        "run_at", "search_no", "site", "posted_at", "listing_id"
    ).distinct()


def select_search_results(
    matches: DataFrame, plan: DataFrame, limit: int = RESULTS_PER_SITE
) -> DataFrame:
    """Return the latest `limit` matches per run, search and site, tagged with the search query and location.

    `row_id` orders the results within a run. Each run has at most searches x sites x `limit` results.
    """
    latest_matches = top_n_per_group(
        matches,
        ["run_at", "search_no", "site"],
        [desc("posted_at"), "listing_id"],
        limit,
    )
    search_tags = plan.select(
        "search_no",
        when(col("remote_only"), REMOTE_LABEL)
        .otherwise(col("place"))
        .alias("search_location"),
        col("term").alias("search_query"),
    )
    run_window = Window.partitionBy("run_at").orderBy(
        "search_no", desc("posted_at"), "listing_id"
    )
    numbered = latest_matches.select(
        "listing_id",
        "search_no",
        row_number().over(run_window).cast("long").alias("row_id"),
    )
    return numbered.join(search_tags, "search_no")


def count_results(
    runs: DataFrame, matches: DataFrame, plan: DataFrame, limit: int = RESULTS_PER_SITE
) -> DataFrame:
    """Count matches, returned results and sites exceeding `limit` per run and search, including empty searches."""
    site_counts = (
        matches.groupBy("run_at", "search_no", "site")
        .agg(count("*").alias("found"))
        .drop("site")
    )
    runs = runs.withColumn("planned", plan.agg(collect_list("search_no")).scalar())
    zero_counts = runs.select(
        "run_at", explode("planned").alias("search_no"), lit(0).alias("found")
    )
    return (
        site_counts.unionByName(zero_counts)
        .groupBy("run_at", "search_no")
        .agg(
            F.sum("found").alias("matches"),
            F.sum(least("found", lit(limit))).alias("returned"),
            count_if(col("found") > limit).alias("capped_sites"),
        )
    )
