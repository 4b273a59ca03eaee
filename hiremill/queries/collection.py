"""Queries for the daily scrape runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hiremill.operators import search
from hiremill.operators.dedupe import cascade_stats
from hiremill.plans import daily
from hiremill.queries.sql_parts import CASCADE_SQL
from hiremill.schema import AD_KEY, VACANCY_KEY
from hiremill.sources.lake import Lake
from hiremill.sources.tables import load

_MATCHES_SQL = """
seen AS (
    SELECT DISTINCT *, date_trunc('day', posted_at - INTERVAL 5 HOUR)::TIMESTAMP + INTERVAL 29 HOUR AS run_at
    FROM board_listings WHERE posted_at IS NOT NULL),
matches AS (
    SELECT *, row_number() OVER (PARTITION BY run_at, search_no, site ORDER BY posted_at DESC, listing_id) AS age_rank
    FROM seen JOIN (SELECT DISTINCT * EXCLUDE (sites), unnest(sites) AS site FROM search_plan) USING (site)
    WHERE contains(lower(title), lower(term))
      AND CASE WHEN remote_only THEN is_remote ELSE contains(lower(location), lower(place)) END)"""

_CLOSED_RUNS_SQL = CASCADE_SQL.format(rows="scraped_postings", scope="scraped_at")


def daily_scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search plan against each day's job board listings, then deduplicate and write each run."""
    lake = Lake.scratch(spark)
    daily.scrape(
        lake,
        load(spark, data_dir, "board_listings"),
        load(spark, data_dir, "search_plan"),
    )
    search_columns = ("search_no", "search_query", "search_location")
    return lake.daily.read().select(
        col("scraped_at").alias("run_at"),
        "listing_id",
        *search_columns,
        "site",
        "job_url",
        *VACANCY_KEY,
    )


DAILY_SCRAPE_RUNS_SQL = f"""
WITH {_MATCHES_SQL},
results AS (
    SELECT *, run_at AS scraped_at, row_number() OVER (ORDER BY search_no, posted_at DESC, listing_id) AS row_id
    FROM matches WHERE age_rank <= 40)
SELECT run_at, listing_id, search_no, term AS search_query,
    CASE WHEN remote_only THEN 'Remote (Spain)' ELSE place END AS search_location,
    site, job_url, title, company, location
FROM {CASCADE_SQL.format(rows="results", scope="run_at")}
"""


def search_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per run and search, including empty searches and sites truncated by the result limit."""
    listings_df = search.assign_listings_to_runs(
        load(spark, data_dir, "board_listings")
    )
    plan_df = load(spark, data_dir, "search_plan")
    return search.count_results(
        search.run_times(listings_df),
        search.match_searches(listings_df, plan_df),
        plan_df,
    )


SEARCH_RESULT_COUNTS_SQL = f"""
WITH {_MATCHES_SQL},
planned AS (
    SELECT run_at, unnest((SELECT list(search_no) FROM search_plan)) AS search_no
    FROM (SELECT DISTINCT run_at FROM seen))
SELECT run_at, search_no, count(listing_id) AS matches,
    count(*) FILTER (age_rank <= 40) AS returned, count(*) FILTER (age_rank = 41) AS capped_sites
FROM planned LEFT JOIN matches USING (run_at, search_no)
GROUP BY ALL
"""


def daily_run_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each daily run across its overlapping searches and write it partitioned by day."""
    lake = Lake.scratch(spark)
    daily.dedupe_and_store_runs(lake, load(spark, data_dir, "scraped_postings"))
    return lake.daily.read().select(
        "row_id", "scraped_at", *AD_KEY, *VACANCY_KEY, "search_location", "search_query"
    )


DAILY_RUN_DEDUPE_SQL = f"""
SELECT row_id, scraped_at, id, job_url, title, company, location, search_location, search_query
FROM {_CLOSED_RUNS_SQL}
"""


def run_dedupe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily run's row counts before and after deduplication, and the rows removed by each pass."""
    return cascade_stats(
        load(spark, data_dir, "scraped_postings"), scope=["scraped_at"]
    )


RUN_DEDUPE_STATS_SQL = f"""
SELECT scraped_at, rows_before, rows_before - urls AS url_duplicates,
    urls - rows_after AS content_duplicates, rows_after
FROM (SELECT scraped_at, count(*) AS rows_before, count(DISTINCT [job_url]) AS urls FROM scraped_postings GROUP BY ALL)
JOIN (SELECT scraped_at, count(*) AS rows_after FROM {_CLOSED_RUNS_SQL} GROUP BY ALL) USING (scraped_at)
"""
