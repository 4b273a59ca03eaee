"""Shared DuckDB SQL fragments used to compose the query statements."""

PLACEHOLDERS_SQL = "('', '[]', 'nan', 'None', 'Unknown', 'N/A', '<NA>')"

HAS_PAY_SQL = "(isfinite(min_amount) AND min_amount > 0)"

POSTED_DATE_SQL = r"""
    (CASE WHEN regexp_full_match(date_posted, '\d{4}-\d{2}-\d{2}') AND date_posted NOT LIKE '0000%'
          THEN try_cast(date_posted AS DATE) END)"""

POSTED_MONTH_SQL = f"date_trunc('month', {POSTED_DATE_SQL})::DATE"

SCRAPE_MONTH_SQL = "strftime(scraped_at, '%m-%Y')"

# CTE `provinces` (location, province).
PROVINCES_SQL = """
provinces AS (
    SELECT location, trim(split_part(city, ',', 1), ' ') AS province
    FROM geo_cache WHERE country = 'España' AND city <> 'España')"""

# CTE `terms` (term).
TERMS_SQL = """
terms AS (
    SELECT lower(name) AS term FROM (SELECT name FROM tech_tags ORDER BY popularity DESC, name LIMIT 200)
    WHERE lower(name) NOT IN (SELECT word FROM skip_words)
    UNION SELECT 'go' UNION SELECT 'r')"""

# Subquery (row_id, term) over the postings in `{rows}`. Requires the `terms` CTE.
MENTIONS_IN_SQL = r"""
    (SELECT DISTINCT row_id, term
     FROM (SELECT row_id, rtrim(unnest(regexp_split_to_array(description, '[ \t\n\r\f\v,;:/()*"]')), '.!?') AS token
           FROM {rows})
     JOIN terms ON lower(token) = term AND (length(term) > 2 OR token = term))"""

# CTEs `terms` and `mentions` (row_id, term) for the master table.
MASTER_MENTIONS_SQL = f"""{TERMS_SQL},
mentions AS {MENTIONS_IN_SQL.format(rows="master_postings")}"""

# Subquery that deduplicates `{rows}` within each `{scope}`, first by URL and then by vacancy key.
CASCADE_SQL = """
    (SELECT * FROM (
        SELECT * FROM {rows}
        QUALIFY row_number() OVER (PARTITION BY {scope}, job_url ORDER BY scraped_at, row_id) = 1)
     QUALIFY row_number() OVER (PARTITION BY {scope}, title, company, location ORDER BY scraped_at, row_id) = 1)"""

MONTH_DATASETS_SQL = CASCADE_SQL.format(rows="scraped_postings", scope=SCRAPE_MONTH_SQL)

# Subquery (location, country, city, status) resolving each location in `{rows}` from its latest geocoder response.
RESOLVED_SQL = """
    (SELECT location,
        CASE status WHEN 'error' THEN 'Error' WHEN 'not_found' THEN 'Desconocido' ELSE coalesce(
            nullif(coalesce(attributes.country, attributes.cntry_name), ''),
            trim(split_part(address, ',', -1), ' ')) END AS country,
        CASE status WHEN 'error' THEN 'Error' WHEN 'not_found' THEN 'Desconocido' ELSE coalesce(
            nullif(coalesce(attributes.city, attributes.region, attributes.district), ''),
            trim(split_part(address, ',', 1), ' ')) END AS city,
        status
     FROM (
        SELECT location, address, attributes,
            CASE WHEN failed IS NOT FALSE THEN 'error' WHEN address IS NULL THEN 'not_found'
                 ELSE 'resolved' END AS status
        FROM {rows} LEFT JOIN geocoder_answers USING (location)
        QUALIFY row_number() OVER (PARTITION BY location ORDER BY answer_id DESC) = 1))"""

# CTE `lines`: lines from dated log files. `level` and `logged_at` are set only on the first line of a record.
LOG_LINES_SQL = r"""
lines AS (
    SELECT *, CASE WHEN level IS NOT NULL THEN log_date + try_cast(line[:8] AS TIME) END AS logged_at
    FROM (
        SELECT line_id, path, line,
            regexp_extract(path, '/logs/([^/]+)/[^/]+$', 1) AS script,
            try_cast(regexp_extract(path, '/logs/[^/]+/(\d{4}-\d{2}-\d{2})\.log$', 1) AS DATE) AS log_date,
            nullif(regexp_extract(line, '^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d - (INFO|WARNING|ERROR) - ', 1), '') AS level
        FROM log_lines)
    WHERE log_date IS NOT NULL)"""
