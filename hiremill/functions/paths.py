"""Extract file metadata from the collectors' folder layout.

    <node>/scraps/DD-MM-YYYY/ofertas_it_HH-MM.csv                 one daily run
    <node>/data_mensual/resultado_MM-YYYY/dataset_MM-YYYY_F.csv   a final monthly dataset
    <node>/logs/<script>/YYYY-MM-DD.log                           a script's daily log

Dates and times are null if the path does not match the layout or contains an invalid date or time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from hiremill.functions.dates import combine_date_time, iso_date

_DAILY_FILE_PATTERN = (
    r"/scraps/(\d{2}-\d{2}-\d{4})/ofertas_it_((?:[01]\d|2[0-3])-[0-5]\d)\.csv\z"
)
_DAILY_FOLDER_PATTERN = r"/scraps/(\d{2}-\d{2}-\d{4})/[^/]+\z"
_LOG_FILE_PATTERN = r"/logs/([^/]++)/(?!0000)(\d{4}-\d{2}-\d{2})\.log\z"


def _parse_day_first_date(text: Column) -> Column:
    return iso_date(array_join(reverse(split(text, "-")), "-"))


def parent_folder(path: Column) -> Column:
    """Return the path up to its last slash, or null if it has no slash."""
    return when(path.contains("/"), regexp_replace(path, r"/[^/]*+\z", ""))


def folders_above(path: Column) -> Column:
    """Return all ancestor folders, i.e. every non-empty prefix of the path that ends just before a slash."""
    depths = F.filter(
        sequence(lit(0), size(split(path, "/")) - 1), lambda depth: depth > 0
    )
    return array_remove(
        transform(
            depths,
            lambda depth: call_function("substring_index", path, lit("/"), depth),
        ),
        "",
    )


def run_time(path: Column) -> Column:
    """Extract the run's start timestamp from a daily file path."""
    time_of_day = translate(regexp_extract(path, _DAILY_FILE_PATTERN, 2), "-", ":")
    return combine_date_time(
        _parse_day_first_date(regexp_extract(path, _DAILY_FILE_PATTERN, 1)), time_of_day
    )


def daily_folder_date(path: Column) -> Column:
    """Extract the date of the daily folder containing a file, regardless of the file's name or type."""
    return _parse_day_first_date(regexp_extract(path, _DAILY_FOLDER_PATTERN, 1))


def final_dataset_path(node: Column, month: Column) -> Column:
    """Build the path of a node's final dataset for `month` (MM-yyyy)."""
    return format_string(
        "%s/data_mensual/resultado_%s/dataset_%s_F.csv", node, month, month
    )


def log_script(path: Column) -> Column:
    """Extract the script name from a log file path."""
    return regexp_extract(path, _LOG_FILE_PATTERN, 1)


def log_date(path: Column) -> Column:
    """Extract the date from a log file path."""
    return regexp_extract(path, _LOG_FILE_PATTERN, 2).try_cast("date")
