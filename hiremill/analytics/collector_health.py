"""Collector health metrics parsed from log lines. The results do not depend on line order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from hiremill.functions.log_text import LINE_START_PATTERN, parse_log_level
from hiremill.operators.log_files import with_script_and_date
from hiremill.operators.search import REMOTE_LOCATION

# Messages the scraper logs at the end of a search. Atomic groups prevent backtracking past the first
# separator, so even very long lines are matched in linear time.
_SAVED_PATTERN = r"INFO - Éxito y Guardado: (\d{1,9}) empleos (?>remotos para |en (.+?) para )(.+)\.\z"
_NO_RESULTS_PATTERN = (
    r"WARNING - No se encontraron resultados para (?>(.+?) en )(.+)\.\z"
)
_FAILED_PATTERN = r"ERROR - Error en búsqueda de (?>(.+?) en )(.+?): "

_LEVEL_COLUMNS = {
    "infos": "INFO",
    "warnings": "WARNING",
    "errors": "ERROR",
    "other_lines": None,
}


def level_counts(lines: DataFrame) -> DataFrame:
    """Count log files, records at each log level and continuation lines per script and day."""
    levels = lines.select("path", parse_log_level(col("line")).alias("level"))
    counts_by_file = levels.groupBy("path").agg(
        *(
            count_if(col("level").eqNullSafe(level)).alias(name)
            for name, level in _LEVEL_COLUMNS.items()
        )
    )
    by_script_day = with_script_and_date(counts_by_file).groupBy("script", "log_date")
    return by_script_day.agg(
        count("*").alias("files"), *(F.sum(name).alias(name) for name in _LEVEL_COLUMNS)
    )


def _parse_outcome(
    outcome: str, message_pattern: str, term: int, place: int, saved: int | None = None
) -> Column:
    """Parse a matching line into a struct, or null if no match. `term`, `place` and `saved` are regex group indexes."""
    pattern = f"(?s){LINE_START_PATTERN}{message_pattern}"

    def extract_group(group: int) -> Column:
        return regexp_extract("line", pattern, group)

    return when(
        col("line").rlike(pattern),
        struct(
            lit(outcome).alias("outcome"),
            extract_group(term).alias("term"),
            extract_group(place).alias("place"),
            (extract_group(saved) if saved else lit(0)).cast("long").alias("postings"),
        ),
    )


def search_outcomes(lines: DataFrame) -> DataFrame:
    """Count successful, empty and failed searches, and the postings saved, per search term and place."""
    parsed = coalesce(
        _parse_outcome("saved", _SAVED_PATTERN, term=3, place=2, saved=1),
        _parse_outcome("empty", _NO_RESULTS_PATTERN, term=1, place=2),
        _parse_outcome("failed", _FAILED_PATTERN, term=1, place=2),
    )
    searches = lines.select(inline(array_compact(array(parsed))))
    place = when(col("place") == "", REMOTE_LOCATION).otherwise(col("place"))
    return searches.groupBy("term", place.alias("place")).agg(
        *(
            count_if(col("outcome") == name).alias(f"{name}_searches")
            for name in ("saved", "empty", "failed")
        ),
        F.sum("postings").alias("postings_saved"),
    )
