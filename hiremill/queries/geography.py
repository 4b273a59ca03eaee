"""Queries for the geocoding cache and posting counts by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.analytics import geography
from hiremill.operators import geo
from hiremill.plans import geo_cache
from hiremill.queries.sql_parts import PLACEHOLDERS_SQL, PROVINCES_SQL, RESOLVED_SQL
from hiremill.sources.geo_files import load_cache, write_cache_json
from hiremill.sources.lake import Lake
from hiremill.sources.tables import load, table_path
from hiremill.sources.workspace import new_checkpoint_path

_IS_MISS_SQL = f"location NOT IN {PLACEHOLDERS_SQL} AND location NOT IN (SELECT location FROM geo_cache)"


def _load_master_and_cache(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "master_postings"), load(spark, data_dir, "geo_cache")


def geo_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped locations missing from the geo cache, with the posting count for each."""
    scraped_df = load(spark, data_dir, "scraped_postings")
    cache_df = load(spark, data_dir, "geo_cache")
    return geo.cache_misses(
        scraped_df, cache_df, F.min("scraped_at").alias("first_seen")
    )


GEO_CACHE_MISSES_SQL = f"""
SELECT location, count(*) AS postings, min(scraped_at) AS first_seen
FROM scraped_postings WHERE {_IS_MISS_SQL}
GROUP BY location
"""


def refresh_geo_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the master table's uncached locations and write the merged cache."""
    master_df = load(spark, data_dir, "master_postings")
    responses_df = load(spark, data_dir, "geocoder_answers")
    return geo_cache.refresh(
        Lake.scratch(spark), master_df, responses_df, table_path(data_dir, "geo_cache")
    )


_MASTER_MISSES_SQL = (
    f"(SELECT DISTINCT location FROM master_postings WHERE {_IS_MISS_SQL})"
)

REFRESH_GEO_CACHE_SQL = f"""
SELECT location, country, city, 'cached' AS status FROM geo_cache
UNION ALL {RESOLVED_SQL.format(rows=_MASTER_MISSES_SQL)}
"""


def retry_failed_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry geocoding for locations cached as errors, write the cache, and count the affected postings."""
    responses_df = load(spark, data_dir, "geocoder_answers")
    retried_df = geo_cache.retry_failed_lookups(
        Lake.scratch(spark), responses_df, table_path(data_dir, "geo_cache")
    )
    return geography.with_posting_counts(
        retried_df, load(spark, data_dir, "master_postings")
    )


_FAILED_ENTRIES_SQL = (
    "(SELECT location FROM geo_cache WHERE country = 'Error' AND city = 'Error')"
)

RETRY_FAILED_GEOCODES_SQL = f"""
SELECT location, country, city, status, count(row_id) AS postings
FROM {RESOLVED_SQL.format(rows=_FAILED_ENTRIES_SQL)} LEFT JOIN master_postings USING (location)
GROUP BY ALL
"""


def geo_cache_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geo cache to JSON, read it back and use it to enrich the master postings with country and city."""
    master_df, cache_df = _load_master_and_cache(spark, data_dir)
    path = f"{new_checkpoint_path(spark, 'cache')}/geo_cache.json"
    write_cache_json(cache_df, path)
    return geo.enrich_with_location(
        master_df.select("row_id", "location"), load_cache(spark, path)
    )


GEO_CACHE_JSON_ROUND_TRIP_SQL = """
SELECT row_id, location, country, city FROM master_postings LEFT JOIN geo_cache USING (location)
"""


def postings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per country, including unmatched postings to show geo cache coverage."""
    return geography.country_counts(*_load_master_and_cache(spark, data_dir))


POSTINGS_BY_COUNTRY_SQL = """
SELECT coalesce(country, '(unplaced)') AS country, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT location) AS locations
FROM master_postings LEFT JOIN geo_cache USING (location)
GROUP BY 1
"""


def remote_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by remote posting count."""
    return geography.ranked_remote_places(*_load_master_and_cache(spark, data_dir))


REMOTE_BY_LOCATION_SQL = """
SELECT country, city, count(*) AS postings, (row_number() OVER (ORDER BY count(*) DESC, country, city))::INT AS ranking
FROM master_postings JOIN geo_cache USING (location) WHERE is_remote
GROUP BY country, city
"""


def postings_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per Spanish province, with no minimum threshold."""
    return geography.province_counts(*_load_master_and_cache(spark, data_dir))


POSTINGS_BY_PROVINCE_SQL = f"""
WITH {PROVINCES_SQL}
SELECT province, count(*) AS postings FROM master_postings JOIN provinces USING (location) GROUP BY province
"""


def major_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provinces with at least 0.5% of the postings geocoded to Spain."""
    return geography.filter_major_provinces(postings_by_province(spark, data_dir))


MAJOR_PROVINCES_SQL = f"""
SELECT *, postings / sum(postings) OVER () AS share FROM ({POSTINGS_BY_PROVINCE_SQL})
QUALIFY 200 * postings >= sum(postings) OVER ()
"""


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up province counts to autonomous regions."""
    return geography.region_totals(postings_by_province(spark, data_dir))


REGION_ROLLUP_SQL = f"""
SELECT
    CASE WHEN province IN ('Madrid', 'Getafe', 'Centro') THEN 'Comunidad de Madrid'
         WHEN province IN ('Barcelona', 'Girona', 'Sant Esteve Sesrovires') THEN 'Cataluña'
         WHEN province IN ('Málaga', 'Granada') THEN 'Andalucía'
         WHEN province IN ('Cabanillas del Campo', 'Aguaderico') THEN 'Castilla-La Mancha'
         ELSE '(unmapped)' END AS region_name,
    sum(p.postings)::BIGINT AS postings, count(*) AS provinces, sum(p.postings) / sum(sum(p.postings)) OVER () AS share
FROM ({POSTINGS_BY_PROVINCE_SQL}) p
GROUP BY 1
"""


def province_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join province counts to map shapes by name, flagging unmatched rows on either side."""
    return geography.join_map_features(
        postings_by_province(spark, data_dir), load(spark, data_dir, "province_shapes")
    )


PROVINCE_MAP_TABLE_SQL = f"""
WITH named AS (
    SELECT feature ->> '$.properties.name' AS province, count(*) AS features
    FROM (SELECT CASE WHEN json_valid(feature) THEN feature END AS feature FROM province_shapes)
    WHERE json_type(feature, '$.properties.name') = 'VARCHAR'
    GROUP BY 1)
SELECT province, coalesce(p.postings, 0) AS postings, coalesce(features, 0) AS shapes,
    p.postings IS NOT NULL AND features IS NOT NULL AS matched
FROM ({POSTINGS_BY_PROVINCE_SQL}) p FULL JOIN named USING (province)
"""


def provinces_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per province using coordinates, so towns whose names match no shape are still mapped."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("master_postings", "geocoder_answers", "province_shapes")
    )
    return geography.province_counts_by_coordinates(*input_dfs)
