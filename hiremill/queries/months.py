"""Queries that build monthly datasets from scraped postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from hiremill.operators.dedupe import explain_dropped_rows
from hiremill.plans import daily, monthly
from hiremill.queries.sql_parts import MONTH_DATASETS_SQL, SCRAPE_MONTH_SQL
from hiremill.schema import AD_KEY, VACANCY_KEY
from hiremill.sources.lake import Lake
from hiremill.sources.tables import load

_MONTHS_SQL = f"""
months AS (
    SELECT {SCRAPE_MONTH_SQL} AS month, months_ago > 0 AS is_final,
        row_id, scraped_at, id, job_url, title, company, location, months_ago
    FROM (
        SELECT *, date_diff('month', scraped_at, (SELECT max(scraped_at) FROM scraped_postings)) AS months_ago
        FROM {MONTH_DATASETS_SQL}))"""


def _latest_scrape_date(scraped: DataFrame) -> date:
    return scraped.agg(to_date(F.max("scraped_at"))).first()[0] or date.today()


def _read_month_datasets(lake: Lake, scraped: DataFrame) -> DataFrame:
    months_df = (
        lake.months.read()
        if lake.months.latest()
        else monthly.build_month_datasets(scraped.limit(0))
    )
    return months_df.select(
        "month", "is_final", "row_id", "scraped_at", *AD_KEY, *VACANCY_KEY
    )


def consolidate_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the manual monthly job as of the latest scrape date, producing that month's provisional dataset."""
    lake = Lake.scratch(spark)
    scraped_df = load(spark, data_dir, "scraped_postings")
    monthly.consolidate_month(lake, _latest_scrape_date(scraped_df), rows=scraped_df)
    return _read_month_datasets(lake, scraped_df)


CONSOLIDATE_CURRENT_MONTH_SQL = (
    f"WITH {_MONTHS_SQL} SELECT * EXCLUDE (months_ago) FROM months WHERE months_ago = 0"
)


def finalise_previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled monthly job on a copy of the daily runs: finalise last month, then remove its runs."""
    lake = Lake.scratch(spark)
    scraped_df = load(spark, data_dir, "scraped_postings")
    daily.store_runs(lake, scraped_df)
    monthly.consolidate_month(lake, _latest_scrape_date(scraped_df), final=True)
    return _read_month_datasets(lake, scraped_df)


FINALISE_PREVIOUS_MONTH_SQL = (
    f"WITH {_MONTHS_SQL} SELECT * EXCLUDE (months_ago) FROM months WHERE months_ago = 1"
)


def backfill_month_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the dataset for every month."""
    lake = Lake.scratch(spark)
    scraped_df = load(spark, data_dir, "scraped_postings")
    monthly.backfill(lake, scraped_df, run_id="all months")
    return _read_month_datasets(lake, scraped_df)


BACKFILL_MONTH_DATASETS_SQL = (
    f"WITH {_MONTHS_SQL} SELECT * EXCLUDE (months_ago) FROM months"
)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row dropped by monthly deduplication, with the matching rule and the row kept in its place."""
    return explain_dropped_rows(
        monthly.with_month(load(spark, data_dir, "scraped_postings")), scope=["month"]
    )


DUPLICATE_AUDIT_SQL = f"""
WITH by_url AS (
    SELECT *, first_value(row_id) OVER (PARTITION BY month, job_url ORDER BY scraped_at, row_id) AS url_winner
    FROM (SELECT *, {SCRAPE_MONTH_SQL} AS month FROM scraped_postings)),
by_content AS (
    SELECT *,
        first_value(row_id) OVER (PARTITION BY month, title, company, location ORDER BY scraped_at, row_id) AS kept
    FROM by_url WHERE row_id = url_winner)
SELECT u.row_id, u.month, 'url' AS reason, u.url_winner AS displaced_by, c.kept AS kept_row_id,
    u.job_url IS NULL AS null_key
FROM by_url u JOIN by_content c ON c.row_id = u.url_winner WHERE u.row_id <> u.url_winner
UNION ALL
SELECT row_id, month, 'content', kept, kept, title IS NULL OR company IS NULL OR location IS NULL
FROM by_content WHERE row_id <> kept
"""
