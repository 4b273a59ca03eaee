"""Queries that append scraped postings to the master table."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.analytics import appends
from hiremill.plans import flows, master
from hiremill.queries.sql_parts import (
    CASCADE_SQL,
    MENTIONS_IN_SQL,
    SCRAPE_MONTH_SQL,
    TERMS_SQL,
)
from hiremill.schema import AD_KEY, VACANCY_KEY
from hiremill.sources.lake import Lake
from hiremill.sources.tables import load, table_path

_BOTH_SQL = """
    (SELECT 'master' AS origin, * FROM master_postings UNION ALL BY NAME SELECT 'scraped' AS origin, * FROM {rows})"""
_MASTER_WINS_SQL = "QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY origin, scraped_at, row_id) = 1"


def append_to_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scraped rows into the master table and write the result. Existing rows take precedence."""
    output_table = Lake.scratch(spark).master
    scraped_df = load(spark, data_dir, "scraped_postings")
    master.append(
        spark, [scraped_df], table_path(data_dir, "master_postings"), output_table.path
    )
    return output_table.read().select(
        "origin",
        "row_id",
        *AD_KEY,
        *VACANCY_KEY,
        "date_posted",
        "scraped_at",
        "listing_type",
    )


APPEND_TO_MASTER_SQL = f"""
SELECT origin, row_id, id, job_url, title, company, location, date_posted, scraped_at, listing_type
FROM {_BOTH_SQL.format(rows="scraped_postings")} {_MASTER_WINS_SQL}
"""


def master_append_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master rows followed by all scraped rows, numbered in that order and without deduplication."""
    output_table = Lake.scratch(spark).master
    master.concatenate(
        load(spark, data_dir, "master_postings"),
        load(spark, data_dir, "scraped_postings"),
        output_table,
    )
    return output_table.read().select(
        "row_no", "origin", "row_id", *AD_KEY, "title", "scraped_at", "listing_type"
    )


MASTER_APPEND_KEEP_DUPLICATES_SQL = f"""
SELECT row_number() OVER (ORDER BY origin, scraped_at, row_id) AS row_no,
    origin, row_id, id, job_url, title, scraped_at, listing_type
FROM {_BOTH_SQL.format(rows="scraped_postings")}
"""


def master_append_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate rows, inserted rows and running total for each monthly append."""
    scraped_df = load(spark, data_dir, "scraped_postings")
    return appends.monthly_append_stats(
        load(spark, data_dir, "master_postings"), scraped_df
    )


MASTER_APPEND_STATS_SQL = """
WITH offers AS (SELECT date_trunc('month', scraped_at) AS month_start, [id, job_url] AS ad FROM scraped_postings),
old AS (SELECT DISTINCT [id, job_url] AS ad FROM master_postings),
added AS (
    SELECT month_start, count(*) AS rows_added
    FROM (SELECT min(month_start) AS month_start FROM offers ANTI JOIN old ON offers.ad IS NOT DISTINCT FROM old.ad
          GROUP BY ad)
    GROUP BY ALL)
SELECT strftime(month_start, '%m-%Y') AS month, rows_read, rows_offered, coalesce(rows_added, 0) AS rows_added,
    ((SELECT count(*) FROM old) + sum(coalesce(added.rows_added, 0)) OVER (ORDER BY month_start))::BIGINT AS master_rows
FROM (SELECT month_start, count(*) AS rows_read, count(DISTINCT ad) AS rows_offered FROM offers GROUP BY ALL)
LEFT JOIN added USING (month_start)
"""


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates an append would discard because master rows take precedence over newer rows."""
    return appends.find_discarded_updates(
        load(spark, data_dir, "master_postings"),
        load(spark, data_dir, "scraped_postings"),
    )


MASTER_CONFLICTS_SQL = """
WITH winners AS (
    SELECT * FROM master_postings WHERE id IS NOT NULL OR job_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY row_id) = 1)
SELECT * FROM (
    SELECT s.row_id,
        unnest(['title', 'company', 'location', 'date_posted', 'job_level', 'description']) AS column_name,
        m.row_id AS master_row_id,
        unnest([m.title, m.company, m.location, m.date_posted, m.job_level, m.description]) AS master_value,
        unnest([s.title, s.company, s.location, s.date_posted, s.job_level, s.description]) AS scraped_value
    FROM scraped_postings s
    JOIN winners m ON s.id IS NOT DISTINCT FROM m.id AND s.job_url IS NOT DISTINCT FROM m.job_url)
WHERE master_value IS DISTINCT FROM scraped_value
"""


def scrapes_to_top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, writing each stage: daily runs, monthly datasets, master, text, top 10 technologies."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("scraped_postings", "tech_tags", "skip_words")
    )
    initial_master_path = table_path(data_dir, "master_postings")
    return flows.run_demand_flow(
        Lake.scratch(spark), "whole flow", *input_dfs, initial_master_path
    ).top_technologies


_CONSOLIDATED_SQL = CASCADE_SQL.format(
    rows=CASCADE_SQL.format(rows="scraped_postings", scope="scraped_at"),
    scope=SCRAPE_MONTH_SQL,
)

SCRAPES_TO_TOP_TECHNOLOGIES_SQL = f"""
WITH {TERMS_SQL},
grown AS (SELECT * FROM {_BOTH_SQL.format(rows=_CONSOLIDATED_SQL)} {_MASTER_WINS_SQL}),
texts AS (SELECT origin || row_id AS row_id, description FROM grown)
SELECT (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS ranking, term, count(*) AS postings
FROM {MENTIONS_IN_SQL.format(rows="texts")}
GROUP BY term QUALIFY ranking <= 10
"""
