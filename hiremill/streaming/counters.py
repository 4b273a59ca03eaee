"""Streaming aggregations: technology demand, rolling weekly counts per province and windowed error counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, to_date, when, window
from pyspark.sql.streaming import StreamingQuery

from hiremill.functions.places import has_province, province
from hiremill.functions.values import is_junior
from hiremill.operators.dictionary import TechDictionary
from hiremill.operators.log_files import parse_record_starts
from hiremill.schema import AD_KEY, SCRAPE_ORDER
from hiremill.sources.lake import Lake
from hiremill.streaming.journal import StreamingAggregation
from hiremill.streaming.stateful import (
    RANK_PER_BATCH_CONF,
    deduplicate_stream,
    join_static_table,
)


@dataclass(frozen=True)
class StreamingDemandCounts:
    """Running counts per technology, deduplicated so that an ad scraped repeatedly counts once."""

    lake: Lake

    @property
    def _totals(self) -> StreamingAggregation:
        value_schema = (
            "postings bigint, junior_postings bigint, first_seen timestamp_ntz"
        )
        return StreamingAggregation(
            self.lake,
            "technology_totals",
            "term string",
            value_schema,
            settings=RANK_PER_BATCH_CONF,
        )

    def start(
        self,
        scraped_df: DataFrame,
        dictionary: TechDictionary,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Terms are extracted before deduplication to avoid shuffling descriptions."""
        postings_df = scraped_df.select(
            *AD_KEY, *SCRAPE_ORDER, is_junior().alias("is_junior"), "description"
        )
        deduplicated_df = deduplicate_stream(
            dictionary.extract(postings_df), AD_KEY, ["row_id"]
        )
        by_term = deduplicated_df.withColumn("term", explode("technologies")).groupBy(
            "term"
        )
        return self._totals.start(
            by_term.agg(count("*"), count_if("is_junior"), F.min("scraped_at")),
            interval,
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self._totals.read()


@dataclass(frozen=True)
class RollingProvinceCounts:
    """Counts of scraped rows per province over sliding windows of `days` days, one starting every midnight."""

    lake: Lake
    days: int = 7

    @property
    def _totals(self) -> StreamingAggregation:
        key_schema = "window_start date, province string"
        value_schema = "sightings bigint, remote_sightings bigint"
        return StreamingAggregation(
            self.lake, f"province_totals_{self.days}d", key_schema, value_schema
        )

    def start(
        self, scraped_df: DataFrame, cache_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, counting each incoming row whose location maps to a province in `cache_df`."""
        provinces_df = cache_df.filter(has_province()).select(
            "location", province().alias("province")
        )
        joined_df = join_static_table(
            scraped_df.select(*SCRAPE_ORDER, "location", "is_remote"),
            provinces_df,
            "location",
        )
        windowed_df = joined_df.withColumn(
            "window", window("scraped_at", f"{self.days} days", "1 day")
        )
        counts_df = windowed_df.groupBy(to_date("window.start"), "province").agg(
            count("*"), count_if("is_remote")
        )
        return self._totals.start(counts_df, interval)

    def read(self) -> DataFrame:
        """Return all non-empty windows, including those still open, as of the last committed batch."""
        return self._totals.read()


@dataclass(frozen=True)
class ErrorWindows:
    """Counts of logged errors per script over tumbling windows of `minutes` minutes."""

    lake: Lake
    minutes: int = 5

    @property
    def _totals(self) -> StreamingAggregation:
        key_schema = "script string, window_start timestamp_ntz"
        value_schema = "errors bigint, records bigint, last_error_at timestamp_ntz"
        return StreamingAggregation(
            self.lake, f"error_totals_{self.minutes}min", key_schema, value_schema
        )

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. Error-free windows are aggregated too, since a late error needs their record count."""
        records_df = parse_record_starts(lines_df).withColumn(
            "window", window("logged_at", f"{self.minutes} minutes")
        )
        error_at = when(col("level") == "ERROR", col("logged_at"))
        counts_df = records_df.groupBy("script", "window.start").agg(
            count(error_at), count("*"), F.max(error_at)
        )
        return self._totals.start(counts_df, interval)

    def read(self) -> DataFrame:
        """Return the windows with at least one error, as of the last committed batch."""
        return self._totals.read().filter(col("errors") > 0)
