"""Read and write the location cache, and read the province map, in their storage and exchange formats."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    max_by,
    posexplode,
    substr,
    to_json,
    when,
)

from hiremill.sources import filesystem
from hiremill.sources.tables import SCHEMAS, find_dataset, create_literal_table
from hiremill.sources.workspace import materialise, new_checkpoint_path

log = logging.getLogger(__name__)

CACHE_COLUMNS = ("location", "country", "city")

# Substrings of the errors that Spark, Parquet and Hadoop raise for corrupt files. Other failures, such as an
# outage, must not be treated as an empty cache.
_CORRUPTION_MARKERS = (
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "not a Parquet file",
    "ParquetDecodingException",
    "ChecksumException",
)


def write_cache_json(cache: DataFrame, path: str) -> None:
    """Write the cache to a new file as one UTF-8 JSON object, `{location: [country, city]}`.

    Entries are serialised in parallel, then the part files are concatenated because the format needs a single file.
    """
    spark = cache.sparkSession
    entry = to_json(create_map("location", array("country", "city")))
    is_first = col("location") == cache.agg(F.min("location")).scalar()
    json_member = concat(
        when(is_first, "  ").otherwise(", "), substr(entry, lit(2), length(entry) - 2)
    )
    parts_dir = new_checkpoint_path(spark, "cache-json")
    cache.orderBy("location").select(json_member).write.text(
        parts_dir, compression="none"
    )
    part_files = filesystem.glob(spark, f"{filesystem.escape_glob(parts_dir)}/part-*")
    filesystem.create_from_parts(spark, path, part_files, head="{\n", tail="}\n")


def read_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries of a JSON cache file. A missing or corrupt file yields an empty DataFrame."""
    if not filesystem.exists(spark, path):
        return empty_cache(spark)
    text_df = spark.read.text(filesystem.escape_glob(path), wholetext=True)
    valid_json = when(json_object_keys("value").isNotNull(), col("value"))
    members_df = text_df.select(
        posexplode(from_json(valid_json, "map<string, array<string>>")).alias(
            "member_no", "location", "place"
        )
    )
    # JSON allows duplicate keys; keep the last occurrence, as most parsers do.
    entries_df = members_df.groupBy("location").agg(
        max_by("place", "member_no").alias("place")
    )
    return entries_df.select(
        "location", get("place", 0).alias("country"), get("place", 1).alias("city")
    ).dropna()


def empty_cache(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the cache schema."""
    return create_literal_table(spark, [], SCHEMAS["geo_cache"])


def load_cache(spark: SparkSession, path: str) -> DataFrame:
    """Load the cache from a `.json` file or a table. A missing or corrupt cache is treated as empty.

    The entries are materialised eagerly so that corruption is detected here rather than partway through a job.
    """
    try:
        cache = (
            read_cache_json(spark, path)
            if path.endswith(".json")
            else find_dataset(spark, path)
        )
        entries_df = (
            empty_cache(spark)
            if cache is None
            else materialise(cache.select(*CACHE_COLUMNS))
        )
    except (PySparkException, Py4JJavaError) as error:
        if not any(marker in str(error) for marker in _CORRUPTION_MARKERS):
            raise
        entries_df = empty_cache(spark)
    if entries_df.isEmpty():
        log.warning(
            "The location cache at %s is missing, corrupt or empty; no location counts as cached",
            path,
        )
    return entries_df


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into one (feature_no, feature) row per feature."""
    text_df = spark.read.text(filesystem.escape_glob(path), wholetext=True)
    features = from_json("value", "features array<string>")["features"]
    indexed_df = text_df.select(posexplode(features).alias("index", "feature"))
    return indexed_df.select(
        (col("index") + 1).cast("long").alias("feature_no"), "feature"
    )
