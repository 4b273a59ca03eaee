"""Resolve location strings to places using a geocoding cache. Locations are matched exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, struct

from hiremill.functions.places import LOOKUP_FAILED, resolve_place
from hiremill.functions.values import is_finite, has_valid_values
from hiremill.operators.dedupe import dedupe_by_key
from hiremill.operators.joins import lookup_join
from hiremill.schema import get_lineage_columns


def enrich_with_location(
    postings: DataFrame,
    cache: DataFrame,
    place_cols: Sequence[str] = ("country", "city"),
) -> DataFrame:
    """Add `place_cols` from the cache to each posting. They are null on a cache miss."""
    salt_cols = get_lineage_columns(postings) or postings.columns
    return lookup_join(
        postings.drop(*place_cols),
        cache.select("location", *place_cols),
        ["location"],
        salt_cols,
    )


def cache_misses(
    postings: DataFrame, cache: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return the valid locations missing from the cache, with their `postings` count and any extra `agg_exprs`."""
    locations = (
        postings.filter(has_valid_values("location"))
        .groupBy("location")
        .agg(count("*").alias("postings"), *agg_exprs)
    )
    return filter_uncached(locations, cache)


def filter_uncached(locations: DataFrame, cache: DataFrame) -> DataFrame:
    """Keep the locations that are not in the cache. Expects one row per location."""
    # An anti join would be pushed below the upstream aggregation, where a hot location still has one row per posting.
    joined = locations.join(
        cache.select("location", lit(True).alias("_cached")), "location", "left"
    )
    return joined.filter(col("_cached").isNull()).drop("_cached")


def is_failed_entry() -> Column:
    """Return a predicate that matches cache entries recording a failed lookup."""
    return (col("country") == LOOKUP_FAILED) & (col("city") == LOOKUP_FAILED)


def _latest_responses(responses: DataFrame) -> DataFrame:
    return dedupe_by_key(responses, ["location"], [desc("answer_id")])


def resolve_locations(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Build cache entries (location, country, city, status) for distinct locations from their latest responses."""
    latest = _latest_responses(responses).select(
        "location", struct("failed", "address", "attributes").alias("reply")
    )
    joined = locations.select("location").join(latest, "location", "left")
    return joined.select("location", *resolve_place(col("reply")))


def latest_coordinates(responses: DataFrame) -> DataFrame:
    """Return each location's longitude and latitude from its latest successful response with finite coordinates."""
    valid_responses = responses.filter(
        ~col("failed") & is_finite("longitude") & is_finite("latitude")
    )
    return _latest_responses(valid_responses).select(
        "location", "longitude", "latitude"
    )
