"""Skew-resistant streaming deduplication and joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    left,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from hiremill.operators.dedupe import dedupe_by_key
from hiremill.operators.joins import fits_broadcast

# Spark rejects ranking on streams because ranks reset in every micro-batch. `deduplicate_stream` relies
# on exactly that behavior, so queries that use it must start with this check disabled.
RANK_PER_BATCH_CONF = {"spark.sql.streaming.unsupportedOperationCheck": "false"}

_NUM_SALT_BUCKETS = 16


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Emit one row per key across all batches: the first by `order_by` in the earliest batch containing the key.

    `dropDuplicates` alone would shuffle every row of a key and keep whichever arrived first. Ranking reduces this
    to one row per key per task and shares a single shuffle with the stateful operator, which stores 16 bytes per key.
    """
    key_hash = unhex(left(sha2(to_json(struct(*key_cols)), 256), lit(32)))
    return (
        dedupe_by_key(df.withColumn("_key", key_hash), ["_key"], order_by)
        .dropDuplicates(["_key"])
        .drop("_key")
    )


def join_static_table(
    stream_df: DataFrame, static_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join to a static table. If it is too large to broadcast, salt all keys, as hot keys aren't known upfront."""
    if fits_broadcast(static_df):
        return stream_df.join(broadcast(static_df), join_key)
    salted_df = stream_df.withColumn(
        "_slice", pmod(xxhash64(*stream_df.columns), lit(_NUM_SALT_BUCKETS))
    )
    replicated_df = static_df.withColumn(
        "_slice", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "_slice"]).drop("_slice")
