"""Exact quantiles for groups whose distinct values may not fit in a single task's memory."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    log1p,
    signum,
    when,
)

from hiremill.operators.joins import null_safe_join
from hiremill.sources.workspace import materialise

# Log-scale histogram resolution: each bucket spans about 0.1% of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value` per group, with one column per key of `quantiles`.

    `value` must be finite or null. The result also has each group's `row_count` and non-null `value_count`.

    Spark's `percentile` merges all of a group's distinct values in the memory of one task. This function
    first counts values in narrow buckets, then sorts only the buckets that contain a target rank.
    """
    histogram = materialise(
        df.groupBy(*by, value.alias("value")).agg(count("*").alias("size"))
    )
    histogram = histogram.withColumn(
        "slice", floor(signum("value") * log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    )
    positions = {
        name: (col("value_count") - 1) * quantile
        for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("below") <= rank) & (rank < col("below") + col("size"))

    group_window = Window.partitionBy(*by)
    buckets = histogram.groupBy(*by, "slice").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumns(
        {
            "below": F.sum("size").over(group_window.orderBy(asc_nulls_last("slice")))
            - col("size"),
            "row_count": F.sum("size").over(group_window),
            "value_count": F.sum(
                when(col("slice").isNull(), 0).otherwise(col("size"))
            ).over(group_window),
        }
    )
    is_target = reduce(
        or_,
        (
            contains_rank(floor(pos)) | contains_rank(ceil(pos))
            for pos in positions.values()
        ),
    )
    target_buckets = buckets.filter(is_target | (col("value_count") == 0)).drop("size")

    cumulative_count = F.sum("size").over(
        Window.partitionBy(*by, "slice").orderBy("value")
    )
    ranked = null_safe_join(
        histogram, target_buckets, [*by, "slice"], "inner"
    ).withColumn("below", col("below") + cumulative_count - col("size"))

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(rank), col("value")))
            for rank in (floor(pos), ceil(pos))
        )
        return lower + (upper - lower) * (pos - floor(pos))

    return ranked.groupBy(*by, "row_count", "value_count").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )
