"""Queries for data profiling, cleaning and categorical encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, lit
from pyspark.sql.types import StructType

from hiremill.operators import cleaning, encoding, geo
from hiremill.plans import flows
from hiremill.plans.cleaning import clean
from hiremill.queries.geography import REFRESH_GEO_CACHE_SQL
from hiremill.queries.inputs import load_master_with_terms
from hiremill.queries.sql_parts import (
    MASTER_MENTIONS_SQL,
    PLACEHOLDERS_SQL,
    POSTED_DATE_SQL,
)
from hiremill.schema import VACANCY_KEY
from hiremill.sources.lake import Lake
from hiremill.sources.legacy_csv import export_csv, import_analysis_csv
from hiremill.sources.tables import load, table_path
from hiremill.sources.workspace import new_checkpoint_path

_CATEGORIES = ("job_type", "job_level", "job_function", "company_industry")

# Defines the `usable` CTE: the master table with placeholders replaced by null and dates parsed.
_USABLE_SQL = f"""
usable AS (
    SELECT row_id, is_remote, {POSTED_DATE_SQL} AS date_posted,
        nullif(nullif(COLUMNS('_amount$'), 0), 'NaN'::DOUBLE),
        list_filter(
            [COLUMNS(* EXCLUDE (row_id, is_remote, date_posted, min_amount, max_amount))],
            lambda cell: cell NOT IN {PLACEHOLDERS_SQL})[1]
    FROM master_postings)"""

# Defines the `bands` CTE, which buckets the companies in `{rows}` by posting count.
_BANDS_SQL = """
bands AS (
    SELECT *, CASE WHEN postings >= high THEN 2 WHEN postings <= low THEN 0 ELSE 1 END AS band
    FROM (
        SELECT company, count(*) AS postings,
            floor(quantile_cont(count(*), 0.975) OVER () + 1e-7)::BIGINT AS high,
            floor(quantile_cont(count(*), 0.025) OVER () + 1e-7)::BIGINT AS low
        FROM {rows} WHERE company IS NOT NULL GROUP BY company))"""

# Defines the `cleaned` CTE, in which pruned columns are all null.
_CLEANED_SQL = f"""{_USABLE_SQL},
pruned AS (SELECT CASE WHEN 5 * count(COLUMNS(*)) OVER () >= count(*) OVER () THEN COLUMNS(*) END FROM usable),
{_BANDS_SQL.format(rows="pruned")},
codes AS (
    SELECT site, (row_number() OVER (ORDER BY min(row_id)) - 1)::INT AS code
    FROM pruned WHERE site IS NOT NULL GROUP BY site),
cleaned AS (
    SELECT pruned.*,
        CASE WHEN EXISTS (FROM codes) THEN coalesce(code, -1) END AS site_code,
        CASE WHEN EXISTS (FROM bands) THEN coalesce(band, 1) END AS company_band
    FROM pruned LEFT JOIN codes USING (site) LEFT JOIN bands USING (company))"""


def _with_pruned_as_null(analysis_df: DataFrame, schema_ddl: str) -> DataFrame:
    return analysis_df.to(StructType.fromDDL(schema_ddl))


def normalise_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders with null in the scraped postings, parse dates and flag the unparseable ones."""
    normalised_df = cleaning.normalise(
        cleaning.flag_bad_dates(load(spark, data_dir, "scraped_postings"))
    )
    return normalised_df.select(
        "row_id",
        "site",
        *VACANCY_KEY,
        "date_posted",
        "bad_date",
        *_CATEGORIES,
        *cleaning.AMOUNT_COLUMNS,
    )


NORMALISE_MISSING_VALUES_SQL = f"""
WITH {_USABLE_SQL.replace("master_postings", "scraped_postings")}
SELECT row_id, site, title, company, location, date_posted,
    date_posted IS NULL AND coalesce(written NOT IN {PLACEHOLDERS_SQL}, false) AS bad_date,
    job_type, job_level, job_function, company_industry, min_amount, max_amount
FROM usable JOIN (SELECT row_id, date_posted AS written FROM scraped_postings) USING (row_id)
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each master table column: data type, valid value count and whether cleaning would prune it."""
    return cleaning.profile_columns(load(spark, data_dir, "master_postings"))


COLUMN_PROFILE_SQL = f"""
WITH {_USABLE_SQL}
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
    (SELECT count(*) FROM master_postings) AS total_rows, non_null, filled AS usable,
    CASE WHEN filled = 0 THEN 'empty' WHEN 5 * filled < (SELECT count(*) FROM master_postings) THEN 'sparse'
        ELSE 'kept' END AS verdict
FROM (DESCRIBE master_postings)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM master_postings) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    USING (column_name)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM usable) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    USING (column_name)
WHERE column_name <> 'row_id'
"""


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each analysis column of the master table, to identify what needs cleaning."""
    columns = (
        "site",
        *cleaning.TEXT_COLUMNS,
        "date_posted",
        *cleaning.AMOUNT_COLUMNS,
        "is_remote",
    )
    return cleaning.profile_values(
        load(spark, data_dir, "master_postings"),
        (*columns, "search_query", "listing_type"),
    )


VALUE_PROFILE_SQL = """
SELECT column_name, text_value, NULL::DOUBLE AS number_value, count(*) AS postings
FROM (
    UNPIVOT (
        SELECT site, company, location, date_posted, job_type, job_level, job_function, company_industry,
            is_remote::VARCHAR AS is_remote, search_query, listing_type
        FROM master_postings)
    ON COLUMNS(*) INTO NAME column_name VALUE text_value)
GROUP BY ALL
UNION ALL
SELECT column_name, NULL, CASE WHEN amount = 0 THEN 0 ELSE amount END, count(*)
FROM (UNPIVOT (SELECT min_amount, max_amount FROM master_postings) ON COLUMNS(*) INTO NAME column_name VALUE amount)
WHERE NOT isnan(amount)
GROUP BY ALL
"""


def site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table used to label-encode `site`."""
    return encoding.build_site_codes(load(spark, data_dir, "master_postings"))


SITE_CODES_SQL = f"""
WITH {_USABLE_SQL}
SELECT (CASE WHEN site IS NULL THEN -1 ELSE row_number() OVER (ORDER BY site IS NULL, min(row_id)) - 1 END)::INT
        AS site_code,
    site, min(row_id) AS first_row_id, count(*) AS postings
FROM usable GROUP BY site
"""


def company_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to a high, middle or low band by posting count."""
    return encoding.band_companies(load(spark, data_dir, "master_postings"))


COMPANY_BANDS_SQL = (
    f"WITH {_USABLE_SQL}, {_BANDS_SQL.format(rows='usable')} SELECT * FROM bands"
)


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the master table and write the result. Pruned columns are returned as all null."""
    lake = Lake.scratch(spark)
    clean(
        lake,
        load(spark, data_dir, "master_postings"),
        load(spark, data_dir, "geo_cache"),
    )
    return _with_pruned_as_null(
        lake.analysis.read(),
        """row_id bigint, site_code int, company_band int, country string, city string, date_posted date,
        job_type string, job_level string, job_function string, company_industry string, min_amount double,
        max_amount double, is_remote boolean, search_query string, listing_type string""",
    )


CLEAN_POSTINGS_SQL = f"""
WITH {_CLEANED_SQL}
SELECT row_id, site_code, company_band, country, city, date_posted, job_type, job_level, job_function,
    company_industry, min_amount, max_amount, is_remote, search_query, listing_type
FROM cleaned LEFT JOIN geo_cache USING (location)
"""


def build_analysis_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write the text, geo cache refresh and cleaning stages. Pruned columns are returned as all null."""
    lake = Lake.scratch(spark)
    flows.run_analysis_flow(
        lake,
        "analysis",
        *(
            load(spark, data_dir, name)
            for name in ("tech_tags", "skip_words", "geocoder_answers")
        ),
        master_path=table_path(data_dir, "master_postings"),
        cache_path=table_path(data_dir, "geo_cache"),
    )
    return _with_pruned_as_null(
        lake.analysis.read(),
        """row_id bigint, technologies array<string>, site_code int, company_band int, country string, city string,
        date_posted date, job_level string, is_remote boolean""",
    ).withColumn("technologies", array_join("technologies", ","))


BUILD_ANALYSIS_DATASET_SQL = f"""
WITH {MASTER_MENTIONS_SQL}, {_CLEANED_SQL},
stacks AS (SELECT row_id, string_agg(term, ',' ORDER BY term) AS stack FROM mentions GROUP BY row_id)
SELECT row_id, CASE WHEN 5 * count(stack) OVER () >= count(*) OVER () THEN stack END AS technologies,
    site_code, company_band, country, city, date_posted, job_level, is_remote
FROM cleaned LEFT JOIN stacks USING (row_id) LEFT JOIN ({REFRESH_GEO_CACHE_SQL}) USING (location)
"""


def legacy_list_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export technologies and locations to CSV with lists serialised as strings, then read the export back."""
    enriched_df = geo.enrich_with_location(
        load_master_with_terms(spark, data_dir), load(spark, data_dir, "geo_cache")
    )
    export_path = new_checkpoint_path(spark, "export")
    export_csv(
        enriched_df.select("row_id", "technologies", "country", "city"), export_path
    )
    term_count = coalesce(array_size("technologies"), lit(0))
    return import_analysis_csv(spark, export_path).select(
        "row_id", "terms_text", term_count.alias("term_count"), "country", "city"
    )


LEGACY_LIST_TEXT_ROUND_TRIP_SQL = f"""
WITH {MASTER_MENTIONS_SQL}
SELECT row_id,
    '[' || string_agg(printf(if(contains(term, ''''), '"%s"', '''%s'''), term), ', ' ORDER BY term) || ']'
        AS terms_text,
    count(term)::INT AS term_count, country, city
FROM master_postings LEFT JOIN mentions USING (row_id) LEFT JOIN geo_cache USING (location)
GROUP BY row_id, country, city
"""
