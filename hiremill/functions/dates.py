"""Date and time helpers.

Timestamps in this library are timezone-naive wall-clock times. Spark's formatting and truncation functions
convert through the session time zone, where some wall-clock times don't exist, so these helpers avoid them.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    lit,
    month,
    substring_index,
    to_date,
    translate,
    trunc,
    when,
    year,
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def iso_date(text: Column) -> Column:
    """Parse `text` as a strict yyyy-MM-dd date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def posted_month() -> Column:
    """Truncate `date_posted` to the first day of its month, for raw or cleaned postings."""
    return trunc(iso_date(col("date_posted").cast("string")), "month")


def format_month(timestamp: Column | str) -> Column:
    """Format the month as MM-yyyy, the format used in monthly dataset names."""
    return date_format(to_date(timestamp), "MM-yyyy")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def format_time(timestamp: Column) -> Column:
    """Format the time of day as HH-mm-ss, with fractional seconds only when non-zero."""
    return translate(substring_index(timestamp.cast("string"), " ", -1), ":", "-")


def combine_date_time(day: Column, time_of_day: Column) -> Column:
    """Combine `day` and `time_of_day` (HH:mm or HH:mm:ss) into a timestamp; null if either is null."""
    return concat(day.cast("string"), lit(" "), time_of_day).try_cast("timestamp_ntz")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(day: date) -> date:
    """Return the first day of the month containing `day`."""
    return date(day.year, day.month, 1)


def previous_month(day: date) -> date:
    """Return the first day of the previous month."""
    return month_start(month_start(day) - timedelta(days=1))


def next_month(day: date) -> date:
    """Return the first day of the next month."""
    return month_start(month_start(day) + timedelta(days=31))


def format_month_str(day: date) -> str:
    """Format a Python date as MM-yyyy, matching `format_month`."""
    return f"{day.month:02d}-{day.year:04d}"


def in_month_range(timestamp: Column, first_month: date, last_month: date) -> Column:
    """Build a filter for an inclusive range of whole months that supports Parquet predicate pushdown."""
    return (timestamp >= timestamp_ntz_literal(month_start(first_month))) & (
        timestamp < timestamp_ntz_literal(next_month(last_month))
    )
