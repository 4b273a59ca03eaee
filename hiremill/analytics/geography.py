"""Geographic distribution of postings.

Postings are pre-aggregated by location string before joining the geocoding cache, so the join has one row per
key and popular locations cause no skew. Without a `cache`, the postings must already have `country` and `city`.
The optional `weight` argument names a column holding the number of postings that each row represents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from hiremill.functions.places import has_province, province
from hiremill.operators.geo import latest_coordinates
from hiremill.operators.ranking import with_global_row_number, posting_count, with_share
from hiremill.operators.shapes import find_containing_shapes, parse_named_shapes
from hiremill.sources.workspace import materialise

MAJOR_PROVINCE_MIN_SHARE = 0.005

# Provinces and towns by autonomous region. The mapping is not exhaustive.
REGIONS = {
    "Comunidad de Madrid": ("Madrid", "Getafe", "Centro"),
    "Cataluña": ("Barcelona", "Girona", "Sant Esteve Sesrovires"),
    "Andalucía": ("Málaga", "Granada"),
    "Castilla-La Mancha": ("Cabanillas del Campo", "Aguaderico"),
}


def _location_counts(postings: DataFrame, weight: str | None = None) -> DataFrame:
    return postings.groupBy("location").agg(posting_count(weight).alias("postings"))


def _geocoded_location_counts(
    postings: DataFrame, cache: DataFrame | None, weight: str | None
) -> DataFrame:
    if cache is None:
        row_weight = lit(1) if weight is None else col(weight)
        return postings.dropna(subset=["country"]).select(
            "country", "city", row_weight.alias("postings")
        )
    return _location_counts(postings, weight).join(cache, "location")


def country_counts(postings: DataFrame, cache: DataFrame) -> DataFrame:
    """Count postings and distinct location strings per country, grouping cache misses under '(unplaced)'."""
    geocoded = _location_counts(postings).join(cache, "location", "left")
    counts = geocoded.groupBy(
        coalesce("country", lit("(unplaced)")).alias("country")
    ).agg(F.sum("postings").alias("postings"), count("location").alias("locations"))
    total = postings.agg(count("*")).scalar()
    return counts.select(
        "country", "postings", (col("postings") / total).alias("share"), "locations"
    )


def remote_counts_by_place(
    postings: DataFrame, cache: DataFrame | None = None, weight: str | None = None
) -> DataFrame:
    """Count remote postings per country and city, using the cached names as is."""
    geocoded = _geocoded_location_counts(postings.filter("is_remote"), cache, weight)
    return geocoded.groupBy("country", "city").agg(F.sum("postings").alias("postings"))


def ranked_remote_places(
    postings: DataFrame, cache: DataFrame | None = None
) -> DataFrame:
    """Return `remote_counts_by_place` with a 1-based `ranking`, breaking ties by country and city."""
    counts = materialise(remote_counts_by_place(postings, cache))
    ranked = with_global_row_number(
        counts, [-col("postings"), "country", "city"], "ranking"
    )
    return ranked.withColumn("ranking", col("ranking").cast("int"))


def province_counts(
    postings: DataFrame, cache: DataFrame | None = None, weight: str | None = None
) -> DataFrame:
    """Count postings per Spanish province. Names are normalised before grouping, so each province appears once."""
    geocoded = _geocoded_location_counts(postings, cache, weight).filter(has_province())
    return geocoded.groupBy(province()).agg(F.sum("postings").alias("postings"))


def filter_major_provinces(
    provinces: DataFrame, min_share: float = MAJOR_PROVINCE_MIN_SHARE
) -> DataFrame:
    """Filter `province_counts` output to provinces with at least `min_share` of the total."""
    return with_share(provinces).filter(col("share") >= min_share)


def region_totals(provinces: DataFrame) -> DataFrame:
    """Roll up `province_counts` output by autonomous region, grouping unlisted provinces under '(unmapped)'."""
    region_cases = [
        when(col("province").isin(*members), region)
        for region, members in REGIONS.items()
    ]
    by_region = provinces.groupBy(
        coalesce(*region_cases, lit("(unmapped)")).alias("region_name")
    )
    return with_share(
        by_region.agg(
            F.sum("postings").alias("postings"), count("*").alias("provinces")
        )
    )


def join_map_features(provinces: DataFrame, features: DataFrame) -> DataFrame:
    """Full outer join `province_counts` output to the map's shape counts by name, flagging which rows matched."""
    shape_counts = (
        parse_named_shapes(features)
        .groupBy(col("name").alias("province"))
        .agg(count("*").alias("shapes"))
    )
    joined = provinces.join(shape_counts, "province", "full").fillna(
        0, ["postings", "shapes"]
    )
    return joined.withColumn("matched", (col("postings") > 0) & (col("shapes") > 0))


def province_counts_by_coordinates(
    postings: DataFrame, responses: DataFrame, features: DataFrame
) -> DataFrame:
    """Count postings per province by point-in-polygon lookup, which also covers towns listed without a province."""
    location_counts = materialise(
        _location_counts(postings).join(
            latest_coordinates(responses), "location", "left"
        )
    )
    has_point = col("longitude").isNotNull()
    containing_shapes = find_containing_shapes(
        location_counts.filter(has_point), parse_named_shapes(features)
    )
    province_name = coalesce(
        "name", when(has_point, "(outside)").otherwise("(no point)")
    )
    return (
        location_counts.join(containing_shapes, "location", "left")
        .groupBy(province_name.alias("province"))
        .agg(F.sum("postings").alias("postings"), count("location").alias("locations"))
    )


def with_posting_counts(cache_entries: DataFrame, postings: DataFrame) -> DataFrame:
    """Add a `postings` column with the number of postings at each cache entry's location."""
    return cache_entries.join(_location_counts(postings), "location", "left").fillna(
        0, ["postings"]
    )
