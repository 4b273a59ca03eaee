"""Posting schemas, keys and sort orders shared by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# date_posted remains a string until cleaning because job boards use different date formats.
POSTING_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("site", StringType()),
        StructField("job_url", StringType()),
        StructField("job_url_direct", StringType()),
        StructField("title", StringType()),
        StructField("company", StringType()),
        StructField("location", StringType()),
        StructField("date_posted", StringType()),
        StructField("job_type", StringType()),
        StructField("job_level", StringType()),
        StructField("job_function", StringType()),
        StructField("company_industry", StringType()),
        StructField("min_amount", DoubleType()),
        StructField("max_amount", DoubleType()),
        StructField("is_remote", BooleanType()),
        StructField("description", StringType()),
        StructField("emails", StringType()),
        StructField("company_url", StringType()),
        StructField("company_logo", StringType()),
        StructField("company_url_direct", StringType()),
        StructField("company_description", StringType()),
        StructField("search_location", StringType()),
        StructField("search_query", StringType()),
    ]
)

# A scraped row is a posting plus its ingestion sequence number and the start time of its scrape run.
SCRAPED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("scraped_at", TimestampNTZType()),
        *POSTING_SCHEMA,
    ]
)

URL_KEY = ("job_url",)
VACANCY_KEY = ("title", "company", "location")
AD_KEY = ("id", "job_url")

SCRAPE_ORDER = ("scraped_at", "row_id")

# Identify the source of a master row and define the master table's sort order.
LINEAGE_COLUMNS = ("batch_no", "scraped_at", "origin", "row_id")

JUNIOR_LEVEL = "entry level"
JOB_LEVELS = ("internship", JUNIOR_LEVEL, "associate", "mid-senior level", "director")


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns present in `df`, in order of sort precedence."""
    return [name for name in LINEAGE_COLUMNS if name in df.columns]


def require_columns(df: DataFrame, *columns: str, purpose: str) -> None:
    """Fail fast with a ValueError if `df` is missing any of `columns`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{purpose} needs the missing column(s): {', '.join(missing)}")
