"""Queries over the collector logs."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.analytics import collector_health
from hiremill.operators import log_files
from hiremill.plans.logs import store_records
from hiremill.queries.sql_parts import LOG_LINES_SQL
from hiremill.sources.lake import Lake
from hiremill.sources.tables import load


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into records, merging multi-line messages, and write them by script and day."""
    records_df = store_records(Lake.scratch(spark), load(spark, data_dir, "log_lines"))
    return records_df.select(
        "line_id", "path", "script", "logged_at", "level", "message", "line_count"
    )


PARSE_LOG_RECORDS_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT min(l.line_id) AS line_id, path, script, max(l.logged_at) AS logged_at, max(l.level) AS level,
    string_agg(if(l.level IS NULL, line, line[length(l.level) + 15:]), chr(10) ORDER BY l.line_id) AS message,
    count(*)::INT AS line_count
FROM (SELECT *, count(level) OVER (PARTITION BY path ORDER BY line_id) AS record_no FROM lines) l
GROUP BY path, script, record_no
"""


def log_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 lines of each log file."""
    return log_files.tail_lines(load(spark, data_dir, "log_lines"), count=20)


LOG_TAILS_SQL = """
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY line_id DESC))::INT AS from_end, line_id, line
FROM log_lines QUALIFY from_end <= 20
"""


def newest_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified log file in each folder, with its full content."""
    lines_df = load(spark, data_dir, "log_lines")
    return log_files.with_file_content(
        lines_df, log_files.latest_file_per_folder(lines_df)
    )


NEWEST_LOG_TEXT_SQL = """
SELECT * FROM (
    SELECT regexp_replace(path, '/[^/]*$', '') AS folder, path, max(modified_at) AS modified_at,
        count(*) AS line_count, string_agg(line, chr(10) ORDER BY line_id) AS content
    FROM log_lines WHERE path LIKE '%/%.log' GROUP BY path)
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path DESC) = 1
"""


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count INFO, WARNING and ERROR records per script and day, across all collectors."""
    return collector_health.level_counts(load(spark, data_dir, "log_lines"))


LOG_LEVEL_COUNTS_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT script, log_date, count(DISTINCT path) AS files, count(*) FILTER (level = 'INFO') AS infos,
    count(*) FILTER (level = 'WARNING') AS warnings, count(*) FILTER (level = 'ERROR') AS errors,
    count(*) FILTER (level IS NULL) AS other_lines
FROM lines GROUP BY script, log_date
"""


def search_outcomes_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful, empty and failed executions of each search recorded in the logs."""
    return collector_health.search_outcomes(load(spark, data_dir, "log_lines"))


SEARCH_OUTCOMES_FROM_LOGS_SQL = r"""
WITH messages AS (
    SELECT line[12:] AS message FROM log_lines WHERE regexp_matches(line, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d - ')),
parsed AS (
    SELECT 'saved' AS outcome, unnest(regexp_extract(
        message, '(?s)^INFO - Éxito y Guardado: (\d{1,9}) empleos en (.+?) para (.+?)\.$', ['n', 'place', 'term']))
    FROM messages
    UNION ALL BY NAME
    SELECT 'saved' AS outcome, 'Spain' AS place, unnest(regexp_extract(
        message, '(?s)^INFO - Éxito y Guardado: (\d{1,9}) empleos remotos para (.+?)\.$', ['n', 'term']))
    FROM messages
    UNION ALL BY NAME
    SELECT 'empty' AS outcome, unnest(regexp_extract(
        message, '(?s)^WARNING - No se encontraron resultados para (.+?) en (.+?)\.$', ['term', 'place']))
    FROM messages
    UNION ALL BY NAME
    SELECT 'failed' AS outcome, unnest(regexp_extract(
        message, '(?s)^ERROR - Error en búsqueda de (.+?) en (.+?): ', ['term', 'place']))
    FROM messages)
SELECT term, place, count(*) FILTER (outcome = 'saved') AS saved_searches,
    count(*) FILTER (outcome = 'empty') AS empty_searches, count(*) FILTER (outcome = 'failed') AS failed_searches,
    coalesce(sum(try_cast(n AS BIGINT)), 0)::BIGINT AS postings_saved
FROM parsed WHERE term <> ''
GROUP BY term, place
"""


def scrape_runs_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise log records into scrape runs with start time, end time, error count and completion status."""
    return log_files.sessionise_runs(load(spark, data_dir, "log_lines"))


SCRAPE_RUNS_FROM_LOGS_SQL = f"""
WITH {LOG_LINES_SQL},
starts AS (
    SELECT *, starts_with(line[length(level) + 15:], 'Proceso finalizado') AS closes
    FROM lines WHERE script = 'scrape' AND level IS NOT NULL),
marked AS (
    SELECT *, lag(closes, 1, true) OVER in_file OR logged_at > lag(logged_at) OVER in_file + INTERVAL 15 MINUTE AS opens
    FROM starts WINDOW in_file AS (PARTITION BY path ORDER BY line_id))
SELECT path, run::INT AS run_no, arg_min(logged_at, line_id) AS started_at, arg_max(logged_at, line_id) AS ended_at,
    count(*) AS records, count(*) FILTER (level = 'ERROR') AS errors, arg_max(closes, line_id) AS finished
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY path ORDER BY line_id) AS run FROM marked)
GROUP BY path, run
"""


def log_tree_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each log folder recursively: its latest file, that file's tail and the unfinished scrape run count."""
    return log_files.summarise_log_tree(load(spark, data_dir, "log_lines"))


LOG_TREE_STATUS_SQL = f"""
WITH files AS (
    SELECT path, max(modified_at) AS modified_at,
        array_to_string(list(line ORDER BY line_id)[greatest(count(*) - 19, 1):], chr(10)) AS last_lines
    FROM log_lines WHERE path LIKE '%.log' GROUP BY path),
runs AS (
    SELECT path, count(*) AS runs, count(*) FILTER (NOT finished) AS unfinished
    FROM ({SCRAPE_RUNS_FROM_LOGS_SQL}) GROUP BY path),
placed AS (
    SELECT *, unnest([path[:place - 1] FOR place IN range(2, length(path) + 1) IF path[place] = '/']) AS folder
    FROM files LEFT JOIN runs USING (path))
SELECT folder, count(*) OVER own AS file_count, path AS newest_path, modified_at, last_lines,
    coalesce(sum(runs) OVER own, 0)::BIGINT AS scrape_runs,
    coalesce(sum(unfinished) OVER own, 0)::BIGINT AS unfinished_runs
FROM placed WINDOW own AS (PARTITION BY folder)
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path DESC) = 1
"""
