"""Maintain the geocoding cache so that no location string is looked up twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hiremill.operators.geo import cache_misses, is_failed_entry, resolve_locations
from hiremill.plans.reporting import publish_report
from hiremill.sources.geo_files import load_cache
from hiremill.sources.lake import Lake


def refresh(
    lake: Lake,
    postings: DataFrame,
    answers: DataFrame,
    cache_path: str | None = None,
    retry_errors: bool = False,
    **metadata,
) -> DataFrame:
    """Resolve the uncached locations in `postings` and write the merged cache to the lake.

    The lake's cache takes precedence. `cache_path` points to an additional cache (a table or JSON file) whose
    entries are imported if the lake lacks them. Returns the updated cache; existing entries have status 'cached'.
    """
    cache = load_merged_cache(lake, cache_path)
    pending_locations = cache_misses(postings, cache).select("location")
    if retry_errors:
        pending_locations = pending_locations.union(
            cache.filter(is_failed_entry()).select("location")
        )
        cache = cache.filter(~is_failed_entry())
    return _store_cache(
        lake, cache, resolve_locations(pending_locations, answers), metadata
    )


def retry_failed_lookups(
    lake: Lake, answers: DataFrame, cache_path: str | None = None
) -> DataFrame:
    """Retry only the locations cached as errors and return their new entries."""
    cache = load_merged_cache(lake, cache_path)
    stored_df = _store_cache(
        lake,
        cache.filter(~is_failed_entry()),
        resolve_locations(cache.filter(is_failed_entry()), answers),
        {},
    )
    return stored_df.filter(col("status") != "cached")


def load_merged_cache(lake: Lake, cache_path: str | None = None) -> DataFrame:
    """Load the lake's cache plus any additional entries at `cache_path`. A missing or corrupt cache loads as empty."""
    if cache_path is None:
        return load_cache(lake.spark, lake.geo_cache.path)
    imported_cache = load_cache(lake.spark, cache_path)
    if lake.geo_cache.latest() is None:
        return imported_cache
    lake_cache = load_merged_cache(lake)
    return lake_cache.unionByName(
        imported_cache.join(lake_cache, "location", "left_anti")
    )


def _store_cache(
    lake: Lake, cached_df: DataFrame, lookups_df: DataFrame, metadata: dict
) -> DataFrame:
    lake.geo_cache.replace(
        cached_df.withColumn("status", lit("cached")).unionByName(lookups_df),
        **metadata,
    )
    stored_df = lake.geo_cache.read()
    failed_df = stored_df.filter(col("status") == "error").select("location")
    publish_report(
        failed_df, lake.report("failed_lookups"), "The lookup of {location!r} failed"
    )
    return stored_df
