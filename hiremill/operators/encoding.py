"""Integer encoding of site and company names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile,
    percentile_approx,
    stack,
    struct,
    when,
)

from hiremill.functions.values import has_valid_values, null_if_placeholder
from hiremill.operators.joins import lookup_join, measured
from hiremill.operators.ranking import with_global_row_number
from hiremill.schema import get_lineage_columns
from hiremill.sources.workspace import materialise

MISSING_SITE_CODE = -1

TAIL_BAND, MIDDLE_BAND, TOP_BAND = 0, 1, 2
TOP_QUANTILE = 0.975

# Gives a relative rank error of 1 in 10,000 companies.
_SKETCH_ACCURACY = 10_000


def count_column_values(
    postings: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Count the values of several string columns in one pass, treating placeholders as null.

    Returns a DataFrame per column with the `postings` count and `first_row` of each value, including null.
    """
    stacked = stack(
        lit(len(columns)),
        *(expr for name in columns for expr in (lit(name), null_if_placeholder(name))),
    )
    unpivoted = postings.select(
        stacked.alias("name", "value"),
        struct(*get_lineage_columns(postings)).alias("row"),
    )
    agg_exprs = count("*").alias("postings"), F.min("row").alias("first_row")
    counts = materialise(unpivoted.groupBy("name", "value").agg(*agg_exprs))
    return {
        name: counts.filter(col("name") == name)
        .drop("name")
        .withColumnRenamed("value", name)
        for name in columns
    }


def build_site_codes(postings: DataFrame) -> DataFrame:
    """Assign each site a zero-based code in order of first appearance. A missing site gets -1."""
    return site_codes_from_counts(count_column_values(postings, ["site"])["site"])


def site_codes_from_counts(site_counts: DataFrame) -> DataFrame:
    """Like `build_site_codes`, but start from the site counts returned by `count_column_values`."""
    is_missing = col("site").isNull()
    return with_global_row_number(
        site_counts, [is_missing, "first_row"], "place"
    ).select(
        when(is_missing, MISSING_SITE_CODE)
        .otherwise(col("place") - 1)
        .cast("int")
        .alias("site_code"),
        "site",
        col("first_row.row_id").alias("first_row_id"),
        "postings",
    )


def encode_sites(postings: DataFrame, site_codes: DataFrame) -> DataFrame:
    """Replace the cleaned `site` column with its `site_code`."""
    return lookup_join(
        postings,
        site_codes.select("site", "site_code"),
        ["site"],
        get_lineage_columns(postings),
    ).drop("site")


def count_by_company(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count postings per company within each `by` group, excluding missing company names."""
    return (
        postings.filter(has_valid_values("company"))
        .groupBy(*by, "company")
        .agg(count("*").alias("postings"))
    )


def _threshold(quantile: float, approximate: bool) -> Column:
    if approximate:
        return percentile_approx("postings", quantile, _SKETCH_ACCURACY)
    # The aggregation buffer holds one entry per distinct count, which is fewer than sqrt(2n) for n postings.
    # Round before flooring so that floating-point error cannot turn a threshold of exactly 8 into 7.
    return floor(F.round(percentile("postings", quantile), 6))


def band_companies(
    postings: DataFrame,
    by: Sequence[str] = (),
    top_quantile: float = TOP_QUANTILE,
    approximate: bool = False,
) -> DataFrame:
    """Assign each company to the top (2), middle (1) or tail (0) band by posting count, within each `by` group.

    The `high` and `low` thresholds are the `top_quantile` and `1 - top_quantile` quantiles of the counts.
    A company that meets both thresholds is assigned to the top band.
    """
    return band_companies_from_counts(
        materialise(count_by_company(postings, by)), by, top_quantile, approximate
    )


def band_companies_from_counts(
    counts: DataFrame,
    by: Sequence[str] = (),
    top_quantile: float = TOP_QUANTILE,
    approximate: bool = False,
) -> DataFrame:
    """Like `band_companies`, but start from materialised `postings` counts per non-missing company."""
    thresholds = struct(
        _threshold(top_quantile, approximate).alias("high"),
        _threshold(round(1 - top_quantile, 12), approximate).alias("low"),
    ).alias("thresholds")
    if by:
        with_thresholds = lookup_join(
            counts, counts.groupBy(*by).agg(thresholds), by, ["company"], "inner"
        )
    else:
        with_thresholds = counts.withColumn(
            "thresholds", counts.agg(thresholds).scalar()
        )
    band = (
        when(col("postings") >= col("thresholds.high"), TOP_BAND)
        .when(col("postings") <= col("thresholds.low"), TAIL_BAND)
        .otherwise(MIDDLE_BAND)
    )
    return with_thresholds.select(
        *by, "company", "postings", "thresholds.*", band.alias("band")
    )


def encode_companies(postings: DataFrame, bands: DataFrame) -> DataFrame:
    """Replace the cleaned `company` column with its `company_band`. Missing companies get the middle band."""
    outer_bands = bands.filter(col("band") != MIDDLE_BAND).select(
        "company", col("band").alias("company_band")
    )
    banded = measured(outer_bands).look_up(
        postings, ["company"], get_lineage_columns(postings)
    )
    return banded.withColumn(
        "company_band", coalesce("company_band", lit(MIDDLE_BAND))
    ).drop("company")
