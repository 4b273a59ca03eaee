"""Counting, ranking and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    get,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from hiremill.session import task_count

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def posting_count(weight: str | None = None, where: Column | None = None) -> Column:
    """Return an aggregate expression that counts postings, optionally filtered by `where`.

    Each row counts as one posting unless a `weight` column is given.
    """
    if weight is None:
        return count("*") if where is None else count_if(where)
    return F.sum(weight if where is None else when(where, col(weight)).otherwise(0))


def value_counts(df: DataFrame, col_name: str, weight: str | None = None) -> DataFrame:
    """Count `postings` for each non-null value of a column, optionally weighted by the `weight` column."""
    return (
        df.filter(col(col_name).isNotNull())
        .groupBy(col_name)
        .agg(posting_count(weight).alias("postings"))
    )


def with_share(counts: DataFrame, count_col: str = "postings") -> DataFrame:
    """Add each row's `share` of the `count_col` total."""
    return counts.withColumn(
        "share", col(count_col) / counts.agg(F.sum(count_col)).scalar()
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "ranking",
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    Spark applies the group limit within each task before the shuffle, so skewed groups are not a bottleneck.
    """
    return df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(col(rank) <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in ascending `order_by` order, without using a single-partition window.

    A first pass splits the sort keys into balanced ranges, one per shuffle partition. Each range is then
    numbered independently and offset by the row count of the preceding ranges. The boundaries are literals,
    so task retries produce the same numbers. `df` is scanned more than once and should be materialised.
    """
    sort_key = struct(
        *(
            (col(expr) if isinstance(expr, str) else expr).alias(f"by{n}")
            for n, expr in enumerate(order_by)
        )
    )
    keys = df.select(sort_key.alias("key"))
    ranges = sorted(
        keys.repartitionByRange(task_count(df.sparkSession), "key")
        .groupBy(spark_partition_id().alias("range_no"))
        .agg(
            to_json(F.min("key"), _FULL_PRECISION_OPTIONS).alias("lowest"),
            count("*").alias("size"),
        )
        .collect()
    )
    boundaries_json = lit("[" + ",".join(row.lowest for row in ranges) + "]")
    boundaries = from_json(
        boundaries_json, ArrayType(keys.schema["key"].dataType), _FULL_PRECISION_OPTIONS
    )
    offsets = from_json(
        lit(str([0, *accumulate(row.size for row in ranges)])), "array<bigint>"
    )

    # Binary search for the last boundary at or below the row's sort key, one bit per step.
    with_range = df.withColumn("_range", lit(0))
    for bit in reversed(range(len(ranges).bit_length())):
        probe = col("_range") + (1 << bit)
        with_range = with_range.withColumn(
            "_range",
            when(get(boundaries, probe) <= sort_key, probe).otherwise(col("_range")),
        )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    repartitioned = with_range.repartitionById(max(len(ranges), 1), "_range")
    return repartitioned.withColumn(
        output_col, get(offsets, "_range") + local_row_number
    ).drop("_range")
