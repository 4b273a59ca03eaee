"""Queries that extract technologies from job descriptions and measure demand for them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, lit

from hiremill.analytics import demand
from hiremill.functions.values import has_valid_values
from hiremill.operators.dictionary import classify_candidates
from hiremill.plans import master, text
from hiremill.plans.demand_report import TOP_TECHNOLOGIES, report
from hiremill.queries.inputs import load_dictionary, load_master_with_terms
from hiremill.queries.sql_parts import (
    MASTER_MENTIONS_SQL,
    MENTIONS_IN_SQL,
    PLACEHOLDERS_SQL,
    POSTED_MONTH_SQL,
    PROVINCES_SQL,
    TERMS_SQL,
)
from hiremill.sources.lake import Lake
from hiremill.sources.tables import load, table_path

# Defines the `segments` CTE (segment, ranking, term, postings); requires the `mentions` CTE.
_SEGMENTS_SQL = """
segments AS (
    SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, term))::INT AS ranking,
        term, count(*) AS postings
    FROM (
        SELECT 'all' AS segment, term FROM mentions
        UNION ALL
        SELECT 'junior', term FROM mentions JOIN master_postings USING (row_id) WHERE job_level = 'entry level')
    GROUP BY segment, term)"""


def tech_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate terms for the technology dictionary, with the reason each is included or excluded."""
    return classify_candidates(
        load(spark, data_dir, "tech_tags"), load(spark, data_dir, "skip_words")
    )


TECH_DICTIONARY_SQL = """
WITH candidates AS (
    SELECT lower(name) AS term FROM (SELECT name FROM tech_tags ORDER BY popularity DESC, name LIMIT 200)
    UNION SELECT 'go' UNION SELECT 'r'),
judged AS (
    SELECT term,
        CASE WHEN term IN ('go', 'r') THEN 'exception'
             WHEN term IN (SELECT word FROM skip_words WHERE kind = 'noise') THEN 'noise'
             WHEN term IN (SELECT word FROM skip_words) THEN 'stop_word' ELSE 'tag' END AS status
    FROM candidates)
SELECT *, status IN ('exception', 'tag') AS active,
    CASE WHEN NOT active THEN NULL WHEN length(term) <= 2 THEN 'exact' ELSE 'ignore_case' END AS match_mode
FROM judged
"""


def _term_summary_columns() -> list[Column]:
    term_count = coalesce(array_size("technologies"), lit(0))
    return [
        array_join("technologies", ",").alias("technologies"),
        term_count.alias("term_count"),
    ]


def extract_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the technologies mentioned in each master table description and write the text stage."""
    lake = Lake.scratch(spark)
    tags_df = load(spark, data_dir, "tech_tags")
    skip_words_df = load(spark, data_dir, "skip_words")
    text.extract(lake, tags_df, skip_words_df, table_path(data_dir, "master_postings"))
    return lake.text.read().select("row_id", *_term_summary_columns())


EXTRACT_TECHNOLOGIES_SQL = f"""
WITH {MASTER_MENTIONS_SQL}
SELECT row_id, string_agg(term, ',' ORDER BY term) AS technologies, count(term)::INT AS term_count
FROM master_postings LEFT JOIN mentions USING (row_id)
GROUP BY row_id
"""


def incremental_text_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table's text stage, append the scraped rows, and extract terms from the new rows only."""
    lake = Lake.scratch(spark)
    dictionary = load_dictionary(spark, data_dir)
    initial_master_path = table_path(data_dir, "master_postings")
    text.update_text_stage(lake, dictionary, initial_master_path)
    master.append(
        spark,
        [load(spark, data_dir, "scraped_postings")],
        initial_master_path,
        lake.master.path,
    )
    text.update_text_stage(lake, dictionary)
    return lake.text.read().select(
        "origin", "row_id", "id", "job_url", "job_level", *_term_summary_columns()
    )


INCREMENTAL_TEXT_STAGE_SQL = f"""
WITH {TERMS_SQL},
grown AS (
    SELECT * FROM (
        SELECT 'master' AS origin, * FROM master_postings
        UNION ALL BY NAME SELECT 'scraped' AS origin, * FROM scraped_postings)
    QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY origin, scraped_at, row_id) = 1),
texts AS (SELECT origin || row_id AS row_id, description FROM grown)
SELECT origin, grown.row_id, id, job_url, job_level,
    string_agg(term, ',' ORDER BY term) AS technologies, count(term)::INT AS term_count
FROM grown LEFT JOIN {MENTIONS_IN_SQL.format(rows="texts")} AS mentions ON mentions.row_id = origin || grown.row_id
GROUP BY ALL
"""


def extract_technology_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write a text stage that also matches multi-token terms, such as CI/CD or SQL Server."""
    lake = Lake.scratch(spark)
    text.extract_phrases(
        lake, load_dictionary(spark, data_dir), table_path(data_dir, "master_postings")
    )
    return lake.text.read().select("row_id", *_term_summary_columns())


EXTRACT_TECHNOLOGY_PHRASES_SQL = rf"""
WITH {MASTER_MENTIONS_SQL},
phrases AS (
    SELECT term, translate(term, '/-', '  ') AS spaced FROM (FROM terms UNION SELECT 'ci/cd')
    WHERE length(term) > 2 AND contains(spaced, ' ')),
texts AS MATERIALIZED (
    SELECT row_id, lower(description) AS text, translate(lower(description), '/-', '  ') AS spaced
    FROM master_postings),
candidates AS MATERIALIZED (
    SELECT row_id, text, term, replace(regexp_escape(phrases.spaced), '\ ', '[ /-]') AS pattern
    FROM texts JOIN phrases ON contains(texts.spaced, phrases.spaced)),
found AS (
    FROM mentions UNION SELECT row_id, term FROM candidates
    WHERE regexp_matches(text, '(^|[\s\v,;:/()*"])' || pattern || '[.!?]*([\s\v,;:/()*"]|$)'))
SELECT row_id, string_agg(term, ',' ORDER BY term) AS technologies, count(term)::INT AS term_count
FROM master_postings LEFT JOIN found USING (row_id)
GROUP BY row_id
"""


def top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten technologies in the master table by posting count."""
    return demand.top_terms(load_master_with_terms(spark, data_dir), TOP_TECHNOLOGIES)


TOP_TECHNOLOGIES_SQL = f"""
WITH {MASTER_MENTIONS_SQL}, {_SEGMENTS_SQL}
SELECT ranking, term, postings FROM segments WHERE segment = 'all' AND ranking <= 10
"""


def top_technologies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five technologies for all postings and for junior postings."""
    return demand.top_terms_by_segment(load_master_with_terms(spark, data_dir), limit=5)


TOP_TECHNOLOGIES_BY_SEGMENT_SQL = f"""
WITH {MASTER_MENTIONS_SQL}, {_SEGMENTS_SQL}
SELECT * FROM segments WHERE ranking <= 5
"""


def technology_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that mention each technology, overall and at junior level."""
    return demand.term_counts(load_master_with_terms(spark, data_dir))


TECHNOLOGY_COUNTS_SQL = f"""
WITH {MASTER_MENTIONS_SQL}
SELECT term, count(*) AS postings, count(*) FILTER (job_level = 'entry level') AS junior_postings,
    count(*) / (SELECT count(*) FROM master_postings) AS share
FROM mentions JOIN master_postings USING (row_id)
GROUP BY term
"""


def demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demand report: job levels, top technologies, junior technologies, remote locations and provinces."""
    lake = Lake.scratch(spark)
    report(
        lake,
        load_master_with_terms(spark, data_dir),
        load(spark, data_dir, "geo_cache"),
    )
    return lake.demand.read().select("section", "label", "postings")


DEMAND_REPORT_SQL = f"""
WITH {MASTER_MENTIONS_SQL}, {_SEGMENTS_SQL}, {PROVINCES_SQL}
SELECT 'level' AS section, job_level AS label, count(*) AS postings
FROM master_postings WHERE job_level NOT IN {PLACEHOLDERS_SQL} GROUP BY ALL
UNION ALL
SELECT if(segment = 'all', 'technology', 'junior_technology'), term, postings FROM segments WHERE ranking <= 10
UNION ALL
SELECT 'remote', country || '|' || city, count(*)
FROM master_postings JOIN geo_cache USING (location) WHERE is_remote GROUP BY ALL
UNION ALL
SELECT 'province', province, count(*) FROM master_postings JOIN provinces USING (location) GROUP BY ALL
"""


def technology_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's share of postings per month."""
    return demand.monthly_trend(load_master_with_terms(spark, data_dir))


TECHNOLOGY_MONTHLY_TREND_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
dated AS (SELECT row_id, {POSTED_MONTH_SQL} AS month_start FROM master_postings WHERE month_start IS NOT NULL),
counts AS (SELECT month_start, term, count(*) AS mentioned FROM dated JOIN mentions USING (row_id) GROUP BY ALL),
shares AS (
    SELECT month_start, term, coalesce(mentioned, 0) AS postings, month_postings, postings / month_postings AS share
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT term) FROM counts)) AS term
        FROM (SELECT month_start, count(*) AS month_postings FROM dated GROUP BY ALL))
    LEFT JOIN counts USING (month_start, term))
SELECT shares.*, earlier.share AS previous_share
FROM shares
LEFT JOIN shares earlier ON earlier.term = shares.term AND earlier.month_start + INTERVAL 1 MONTH = shares.month_start
"""


def forecast_technology_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each technology's share of next month's postings using linear regression."""
    return demand.forecast_term_shares(load_master_with_terms(spark, data_dir))


FORECAST_TECHNOLOGY_DEMAND_SQL = f"""
SELECT term, count(*)::INT AS months, forecast_month,
    CASE WHEN count(*) > 1
        THEN least(1, greatest(0, regr_intercept(share, date_diff('month', forecast_month, month_start)))) END
        AS forecast_share
FROM (
    SELECT *, (max(month_start) OVER () + INTERVAL 1 MONTH)::DATE AS forecast_month
    FROM ({TECHNOLOGY_MONTHLY_TREND_SQL}))
GROUP BY term, forecast_month
"""


def rising_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's growth as its share of newly scraped ads relative to its master table share."""
    dictionary = load_dictionary(spark, data_dir)
    master_df = load(spark, data_dir, "master_postings")
    scraped_df = load(spark, data_dir, "scraped_postings")
    return demand.term_growth(
        dictionary.extract(master_df), dictionary.extract(scraped_df)
    )


RISING_TECHNOLOGIES_SQL = f"""
WITH {TERMS_SQL},
old AS (SELECT * FROM master_postings QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY row_id) = 1),
fresh AS (
    SELECT * FROM scraped_postings s
    ANTI JOIN old ON s.id IS NOT DISTINCT FROM old.id AND s.job_url IS NOT DISTINCT FROM old.job_url
    QUALIFY row_number() OVER (PARTITION BY id, job_url ORDER BY scraped_at, row_id) = 1)
SELECT term, old_postings, new_postings,
    new_postings / nullif((SELECT count(*) FROM fresh), 0) / (nullif(old_postings, 0) / (SELECT count(*) FROM old))
        AS growth
FROM (
    SELECT term, count(*) FILTER (NOT is_new) AS old_postings, count(*) FILTER (is_new) AS new_postings
    FROM (
        SELECT term, false AS is_new FROM {MENTIONS_IN_SQL.format(rows="old")}
        UNION ALL SELECT term, true FROM {MENTIONS_IN_SQL.format(rows="fresh")})
    GROUP BY term)
"""


def junior_technology_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's lift in junior postings relative to other job levels."""
    valid_level_df = load(spark, data_dir, "master_postings").filter(
        has_valid_values("job_level")
    )
    return demand.junior_lift(load_dictionary(spark, data_dir).extract(valid_level_df))


JUNIOR_TECHNOLOGY_LIFT_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
levelled AS (
    SELECT row_id, job_level = 'entry level' AS junior,
        count(*) FILTER (job_level = 'entry level') OVER () AS juniors, count(*) OVER () AS everyone
    FROM master_postings WHERE job_level NOT IN {PLACEHOLDERS_SQL})
SELECT term, count(*) FILTER (junior) AS junior_postings, count(*) FILTER (NOT junior) AS other_postings,
    junior_postings / nullif(juniors, 0) / (nullif(other_postings, 0) / (everyone - juniors)) AS lift
FROM levelled JOIN mentions USING (row_id)
GROUP BY term, juniors, everyone
"""


def province_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's location quotient per province: its provincial share over its national share."""
    return demand.province_location_quotients(
        load_master_with_terms(spark, data_dir), load(spark, data_dir, "geo_cache")
    )


PROVINCE_SPECIALISATION_SQL = f"""
WITH {MASTER_MENTIONS_SQL}, {PROVINCES_SQL},
placed AS (
    SELECT row_id, province, count(*) OVER (PARTITION BY province) AS province_postings, count(*) OVER () AS everyone
    FROM master_postings JOIN provinces USING (location))
SELECT province, term, count(*) AS postings, province_postings,
    count(*) / province_postings / (sum(count(*)) OVER (PARTITION BY term) / everyone) AS quotient
FROM placed JOIN mentions USING (row_id)
GROUP BY province, term, province_postings, everyone
"""


def role_top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten technologies for each searched role by distinct ad count."""
    scraped_df = load_dictionary(spark, data_dir).extract(
        load(spark, data_dir, "scraped_postings")
    )
    return demand.top_terms_by_role(scraped_df, TOP_TECHNOLOGIES)


ROLE_TOP_TECHNOLOGIES_SQL = f"""
WITH {TERMS_SQL},
seen AS (
    SELECT row_id, search_query, job_url, count(DISTINCT job_url) OVER (PARTITION BY search_query) AS urls
    FROM scraped_postings WHERE job_url IS NOT NULL),
counts AS (
    SELECT search_query, term, urls, count(DISTINCT job_url) AS ads
    FROM seen JOIN {MENTIONS_IN_SQL.format(rows="scraped_postings")} USING (row_id) GROUP BY ALL)
SELECT search_query, (row_number() OVER (PARTITION BY search_query ORDER BY ads DESC, term))::INT AS ranking,
    term, ads, ads / urls AS share
FROM counts QUALIFY ranking <= 10
"""


def company_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's technology stack from its postings."""
    return demand.company_stacks(load_master_with_terms(spark, data_dir))


COMPANY_STACKS_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
stacks AS (
    SELECT company, count(*) AS term_count,
        array_to_string(list(term ORDER BY mentioned DESC, term)[:5], ',') AS top_terms
    FROM (SELECT company, term, count(*) AS mentioned FROM master_postings JOIN mentions USING (row_id) GROUP BY ALL)
    GROUP BY company)
SELECT company, count(*) AS postings, coalesce(stacks.term_count, 0) AS term_count, top_terms
FROM master_postings LEFT JOIN stacks USING (company) WHERE company NOT IN {PLACEHOLDERS_SQL}
GROUP BY ALL
"""
