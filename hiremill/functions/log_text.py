"""Parse collector log lines in the format `HH:MM:SS - LEVEL - message`."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, substring

from hiremill.functions.dates import combine_date_time

LINE_START_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d - "
_RECORD_START_PATTERN = LINE_START_PATTERN + "(INFO|WARNING|ERROR) - "


def is_record_start(line: Column) -> Column:
    """Check whether a line starts a log record rather than continuing a multiline message."""
    return line.rlike(_RECORD_START_PATTERN)


def parse_log_level(line: Column) -> Column:
    """Extract the log level, or null if the line does not start a record."""
    return nullif(regexp_extract(line, _RECORD_START_PATTERN, 1), lit(""))


def parse_log_message(text: Column) -> Column:
    """Strip the time and level prefix from a record. Any other text is returned unchanged."""
    return regexp_replace(text, _RECORD_START_PATTERN, "")


def parse_log_timestamp(line: Column, file_date: Column) -> Column:
    """Build a record's timestamp from the time on its first line and the log file's date."""
    return combine_date_time(file_date, substring(line, 1, len("HH:MM:SS")))
