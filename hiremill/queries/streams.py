"""Streaming jobs backfilled from the stored tables.

Each table is replayed in several batches. The job stops after each batch and resumes from its checkpoint
for the next, as it does when triggered by a scheduler.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, unix_date

from hiremill.queries.inputs import load_dictionary
from hiremill.queries.sql_parts import (
    LOG_LINES_SQL,
    MENTIONS_IN_SQL,
    MONTH_DATASETS_SQL,
    PLACEHOLDERS_SQL,
    PROVINCES_SQL,
    SCRAPE_MONTH_SQL,
    TERMS_SQL,
)
from hiremill.schema import AD_KEY, SCRAPE_ORDER, SCRAPED_SCHEMA, VACANCY_KEY
from hiremill.sources.lake import Lake
from hiremill.sources.tables import load
from hiremill.streaming.counters import (
    ErrorWindows,
    StreamingDemandCounts,
    RollingProvinceCounts,
)
from hiremill.streaming.ingest import (
    CsvIngestJob,
    GeocodingQueue,
    StreamingMaster,
    StreamingMonthDatasets,
)
from hiremill.streaming.journal import replay


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each daily CSV file exactly once as it arrives, and return counts per scrape date."""
    job = CsvIngestJob(Lake.scratch(spark))
    for files_stream in replay(
        load(spark, data_dir, "csv_files"), unix_date(to_date("modified_at"))
    ):
        job.start(files_stream).awaitTermination()
    return job.read()


def stream_month_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally deduplicate the monthly datasets, correcting them for late-arriving runs."""
    job = StreamingMonthDatasets(Lake.scratch(spark))
    for scraped_stream in replay(
        load(spark, data_dir, "scraped_postings"), col("row_id")
    ):
        job.catch_up(scraped_stream)
    return job.read().select("month", "row_id", "scraped_at", "job_url", *VACANCY_KEY)


STREAM_MONTH_DATASETS_SQL = f"""
SELECT {SCRAPE_MONTH_SQL} AS month, row_id, scraped_at, job_url, title, company, location FROM {MONTH_DATASETS_SQL}
"""


def stream_master_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append scraped rows to the master table, inserting each key only once."""
    job = StreamingMaster(Lake.scratch(spark))
    master_df = load(spark, data_dir, "master_postings")
    for scraped_stream in replay(
        load(spark, data_dir, "scraped_postings").to(SCRAPED_SCHEMA), col("row_id")
    ):
        job.start(scraped_stream, master_df).awaitTermination()
    return job.read().select("origin", "row_id", *AD_KEY, *VACANCY_KEY)


STREAM_MASTER_APPEND_SQL = """
SELECT origin, row_id, id, job_url, title, company, location
FROM (
    SELECT 'master' AS origin, * FROM master_postings
    UNION ALL BY NAME SELECT 'scraped' AS origin, * FROM scraped_postings)
QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY origin, row_id) = 1
"""


def stream_geo_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each uncached location for geocoding exactly once, when it first arrives."""
    queue = GeocodingQueue(Lake.scratch(spark))
    geo_cache_df = load(spark, data_dir, "geo_cache")
    scraped_df = load(spark, data_dir, "scraped_postings").select(
        *SCRAPE_ORDER, "location"
    )
    for scraped_stream in replay(scraped_df, col("row_id")):
        queue.start(scraped_stream, geo_cache_df).awaitTermination()
    return queue.read()


STREAM_GEO_MISSES_SQL = f"""
SELECT location, min(row_id) AS first_row_id, arg_min(scraped_at, row_id) AS scraped_at
FROM scraped_postings ANTI JOIN geo_cache USING (location) WHERE location NOT IN {PLACEHOLDERS_SQL}
GROUP BY location
"""


def stream_technology_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running technology counts as postings arrive, counting each ad once."""
    job = StreamingDemandCounts(Lake.scratch(spark))
    dictionary = load_dictionary(spark, data_dir)
    scraped_df = load(spark, data_dir, "scraped_postings").select(
        *SCRAPE_ORDER, *AD_KEY, "job_level", "description"
    )
    for scraped_stream in replay(scraped_df, col("row_id")):
        job.start(scraped_stream, dictionary).awaitTermination()
    return job.read()


STREAM_TECHNOLOGY_DEMAND_SQL = f"""
WITH {TERMS_SQL},
ads AS (SELECT * FROM scraped_postings QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY row_id) = 1)
SELECT term, count(*) AS postings, count(*) FILTER (job_level = 'entry level') AS junior_postings,
    min(scraped_at) AS first_seen
FROM ads JOIN {MENTIONS_IN_SQL.format(rows="ads")} USING (row_id)
GROUP BY term
"""


def stream_weekly_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scraped rows per province over seven-day sliding windows."""
    job = RollingProvinceCounts(Lake.scratch(spark))
    geo_cache_df = load(spark, data_dir, "geo_cache")
    scraped_df = load(spark, data_dir, "scraped_postings").select(
        *SCRAPE_ORDER, "location", "is_remote"
    )
    for scraped_stream in replay(scraped_df, col("row_id")):
        job.start(scraped_stream, geo_cache_df).awaitTermination()
    return job.read()


STREAM_WEEKLY_PROVINCE_COUNTS_SQL = f"""
WITH {PROVINCES_SQL}
SELECT window_start, province, count(*) AS sightings, count(*) FILTER (is_remote) AS remote_sightings
FROM (
    SELECT province, is_remote, scraped_at::DATE - unnest(range(7))::INT AS window_start
    FROM scraped_postings JOIN provinces USING (location))
GROUP BY window_start, province
"""


def stream_log_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs and return the five-minute tumbling windows in which a script logged errors."""
    job = ErrorWindows(Lake.scratch(spark))
    for log_stream in replay(load(spark, data_dir, "log_lines"), col("line_id")):
        job.start(log_stream).awaitTermination()
    return job.read()


STREAM_LOG_ERROR_WINDOWS_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT script, time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, count(*) FILTER (level = 'ERROR') AS errors,
    count(*) AS records, max(logged_at) FILTER (level = 'ERROR') AS last_error_at
FROM lines WHERE level IS NOT NULL
GROUP BY script, window_start HAVING errors > 0
"""
