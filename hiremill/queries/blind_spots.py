"""Queries that measure the impact of the strict rules for terms, duplicates, dates and locations."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.analytics import blind_spots
from hiremill.analytics.geography import with_posting_counts
from hiremill.queries.demand import EXTRACT_TECHNOLOGY_PHRASES_SQL
from hiremill.queries.inputs import load_dictionary
from hiremill.queries.sql_parts import (
    MASTER_MENTIONS_SQL,
    MENTIONS_IN_SQL,
    PLACEHOLDERS_SQL,
    POSTED_DATE_SQL,
    RESOLVED_SQL,
)
from hiremill.sources.tables import load


def short_term_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many postings are missed for go, r and c# because short terms match only in lower case."""
    return blind_spots.case_sensitive_undercount(
        load(spark, data_dir, "master_postings"), load_dictionary(spark, data_dir)
    )


SHORT_TERM_UNDERCOUNT_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
lowered AS (SELECT row_id, lower(description) AS description FROM master_postings)
SELECT term, count(mentions.row_id) AS postings, count(*) AS any_case, 1 - postings / any_case AS missed_share
FROM {MENTIONS_IN_SQL.format(rows="lowered")} LEFT JOIN mentions USING (row_id, term)
WHERE length(term) <= 2
GROUP BY term
"""


def vacancy_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vacancies that deduplication keeps more than once because of spelling variants."""
    return blind_spots.spelling_variants(load(spark, data_dir, "scraped_postings"))


VACANCY_SPELLING_VARIANTS_SQL = f"""
SELECT min(s.row_id) AS row_id, arg_min(s.title, s.row_id) AS title, arg_min(s.company, s.row_id) AS company,
    arg_min(s.location, s.row_id) AS location,
    count(DISTINCT [s.title, s.company, s.location]) AS spellings, count(*) AS sightings
FROM scraped_postings s WHERE COLUMNS(['title', 'company', 'location']) NOT IN {PLACEHOLDERS_SQL}
GROUP BY [lower(nfc_normalize(trim(part, ' '))) FOR part IN [s.title, s.company, s.location]]
HAVING spellings > 1
"""


def unreadable_date_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date formats that cleaning cannot parse, per job board, to show which would be worth supporting."""
    return blind_spots.unparseable_date_formats(
        load(spark, data_dir, "scraped_postings")
    )


UNREADABLE_DATE_FORMS_SQL = f"""
SELECT site, regexp_replace(date_posted, '[0-9]', '9', 'g') AS form, count(*) AS postings, min(date_posted) AS example
FROM scraped_postings WHERE date_posted NOT IN {PLACEHOLDERS_SQL} AND {POSTED_DATE_SQL} IS NULL
GROUP BY ALL
"""


def stale_geo_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cached locations that the geocoder now resolves differently and count the postings each affects."""
    stale_df = blind_spots.find_stale_cache_entries(
        load(spark, data_dir, "geo_cache"), load(spark, data_dir, "geocoder_answers")
    )
    return with_posting_counts(stale_df, load(spark, data_dir, "master_postings"))


STALE_GEO_CACHE_ENTRIES_SQL = f"""
SELECT location, cached.country, cached.city, fresh.country AS new_country, fresh.city AS new_city,
    count(row_id) AS postings
FROM geo_cache cached
JOIN {RESOLVED_SQL.format(rows="geo_cache")} fresh USING (location)
LEFT JOIN master_postings USING (location)
WHERE status = 'resolved' AND (cached.country <> fresh.country OR cached.city <> fresh.city)
GROUP BY ALL
"""


def phrase_demand_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the technologies undercounted by single-token matching and their rank once phrases are included."""
    return blind_spots.phrase_undercount(
        load(spark, data_dir, "master_postings"), load_dictionary(spark, data_dir)
    )


PHRASE_DEMAND_GAIN_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
found AS (SELECT row_id, unnest(string_split(technologies, ',')) AS term FROM ({EXTRACT_TECHNOLOGY_PHRASES_SQL}))
SELECT term, count(*) AS postings, count(mentions.row_id) AS token_postings,
    (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS ranking
FROM found LEFT JOIN mentions USING (row_id, term)
GROUP BY term QUALIFY postings > token_postings
"""
