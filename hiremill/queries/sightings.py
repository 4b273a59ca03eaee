"""Ad, job board and search metrics computed from raw scraped postings."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.analytics import sightings
from hiremill.queries.sql_parts import PLACEHOLDERS_SQL
from hiremill.sources.tables import load


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's first and last seen timestamps, scrape counts, and first and last title."""
    return sightings.ad_lifetimes(load(spark, data_dir, "scraped_postings"))


POSTING_LIFETIMES_SQL = """
SELECT job_url, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
    (max(scraped_at)::DATE - min(scraped_at)::DATE + 1)::INT AS days_listed,
    count(*) AS sightings, count(DISTINCT scraped_at) AS runs,
    first(title ORDER BY scraped_at, row_id) AS first_title, last(title ORDER BY scraped_at, row_id) AS last_title
FROM scraped_postings WHERE job_url IS NOT NULL
GROUP BY job_url
"""


def repost_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each vacancy into hiring episodes, starting a new one after a gap of more than seven days."""
    return sightings.hiring_episodes(load(spark, data_dir, "scraped_postings"))


REPOST_EPISODES_SQL = """
WITH seen AS (SELECT title, company, location, scraped_at::DATE AS day, job_url FROM scraped_postings),
pauses AS (
    SELECT *, day - lag(day) OVER (PARTITION BY title, company, location ORDER BY day) AS pause
    FROM (SELECT DISTINCT * EXCLUDE (job_url) FROM seen)),
episodes AS (
    SELECT *, 1 + count(*) FILTER (pause > 7) OVER (PARTITION BY title, company, location ORDER BY day) AS episode
    FROM pauses)
SELECT title, company, location, episode::INT AS episode_no, min(day) AS first_day, max(day) AS last_day,
    count(*) AS sightings, count(DISTINCT job_url) AS urls
FROM seen JOIN episodes USING (title, company, location, day)
GROUP BY ALL
"""


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows into vacancies: connected components linked by matching URL or content."""
    return sightings.vacancy_clusters(load(spark, data_dir, "scraped_postings"))


def site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vacancies shared by each pair of job boards."""
    return sightings.board_overlap(load(spark, data_dir, "scraped_postings"))


SITE_OVERLAP_SQL = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY site) AS vacancies
    FROM (SELECT DISTINCT title, company, location, site FROM scraped_postings)
    WHERE COLUMNS(*) NOT IN {PLACEHOLDERS_SQL})
SELECT a.site AS site_a, b.site AS site_b, count(*) AS shared, a.vacancies AS vacancies_a, b.vacancies AS vacancies_b,
    count(*) / (a.vacancies + b.vacancies - count(*)) AS jaccard
FROM listed a JOIN listed b USING (title, company, location) WHERE a.site < b.site
GROUP BY a.site, b.site, a.vacancies, b.vacancies
"""


def search_unique_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each (location, query) search, count the ads that no other search returns."""
    return sightings.exclusive_urls_by_search(load(spark, data_dir, "scraped_postings"))


SEARCH_UNIQUE_YIELD_SQL = """
SELECT search_location, search_query, count(*) AS results, count(DISTINCT job_url) AS urls,
    count(DISTINCT job_url) FILTER (finders = 1) AS exclusive_urls, exclusive_urls / nullif(urls, 0) AS exclusive_share
FROM scraped_postings
LEFT JOIN (
    SELECT job_url, count(DISTINCT [search_location, search_query]) AS finders FROM scraped_postings GROUP BY ALL)
    USING (job_url)
GROUP BY search_location, search_query
"""


def missing_scrape_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no results for a search. Runs have a one-day lookback, so gaps cannot be backfilled."""
    return sightings.search_gaps(load(spark, data_dir, "scraped_postings"))


MISSING_SCRAPE_DAYS_SQL = """
WITH found AS (SELECT DISTINCT search_location, search_query, scraped_at::DATE AS day FROM scraped_postings),
missing AS (
    SELECT *, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM found))::DATE AS day
    FROM (SELECT DISTINCT search_location, search_query FROM found)
    EXCEPT SELECT * FROM found)
SELECT search_location, search_query, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY search_location, search_query ORDER BY day))::INT AS stretch
    FROM missing)
GROUP BY search_location, search_query, stretch
"""
