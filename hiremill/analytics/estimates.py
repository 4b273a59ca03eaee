"""Single-pass approximate aggregations over raw rows. Mergeable sketches are shuffled instead of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    trunc,
    when,
    xxhash64,
)

from hiremill.functions.dates import format_month
from hiremill.functions.places import has_province, province
from hiremill.functions.values import valid_pay
from hiremill.operators.joins import lookup_join, union_by_name
from hiremill.schema import get_lineage_columns

ALL = "(all)"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Gives a rank error of 0.1%.
_PERCENTILE_ACCURACY = 1000
# Keeps the count error below 0.03% of the number of values in a column.
_MAX_TRACKED_VALUES = 10_000
# Top-k sketches are large, so per-partition sketches are merged in groups first rather than all in one task.
_MERGE_GROUPS = 512


def approx_distinct_ads_and_companies(scraped: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ads and companies per month and role, with subtotals and a grand total."""
    distinct_cols = {"ads": "job_url", "companies": "company"}
    # HLL sketches ignore empty strings, so hash the values first.
    sketches = scraped.groupBy(
        trunc(to_date("scraped_at"), "month").alias("month"), "search_query"
    ).agg(
        count("*").alias("sightings"),
        *(
            hll_sketch_agg(
                when(col(source).isNotNull(), xxhash64(source)), _DISTINCT_PRECISION
            ).alias(name)
            for name, source in distinct_cols.items()
        ),
    )
    merge_aggs = [
        coalesce(F.sum("sightings"), lit(0)).alias("sightings"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    ]
    scope = get(lit(["month_query", "month", "query"]), grouping_id().cast("int"))
    grouped = sketches.groupingSets(
        [["month", "search_query"], ["month"], ["search_query"]],
        "month",
        "search_query",
    )
    # Compute the grand total separately, because grouping sets return no rows for empty input.
    totals = union_by_name(
        [
            grouped.agg(scope.alias("scope"), *merge_aggs),
            sketches.agg(lit("total").alias("scope"), *merge_aggs),
        ]
    )
    formatted = totals.select(
        "scope",
        format_month("month").alias("month"),
        "search_query",
        "sightings",
        *distinct_cols,
    )
    return formatted.fillna(ALL, ["month", "search_query"])


def pay_by_province(scraped: DataFrame, cache: DataFrame) -> DataFrame:
    """Count rows with valid pay per province and estimate the 10th, 50th and 90th pay percentiles."""
    provinces = cache.filter(has_province()).select("location", province())
    with_pay = lookup_join(
        scraped.filter(valid_pay().isNotNull()),
        provinces,
        ["location"],
        get_lineage_columns(scraped),
        "inner",
    )
    quantiles = {"pay_p10": 0.1, "pay_median": 0.5, "pay_p90": 0.9}
    estimates = percentile_approx(
        "min_amount", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return with_pay.groupBy("province").agg(
        count("*").alias("with_pay"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def dominant_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least `min_share` of a string column's non-null values, with estimated counts.

    The threshold is set 10% below `min_share`. That margin far exceeds the sketch error, so no such value is missed.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    max_tracked = max(_MAX_TRACKED_VALUES, 40 * top_k)
    unpivoted = df.unpivot([], list(columns), "column_name", "value").dropna()
    partial_sketches = (
        unpivoted.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
        F.sum("total").alias("total"),
    )
    candidates = merged.select(
        "column_name", inline("top").alias("value", "estimate"), "total"
    )
    return candidates.filter(col("estimate") >= threshold * col("total"))
