"""Null normalisation, type casting, and column profiling to detect empty or sparse columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    nanvl,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructField,
)

from hiremill.functions.dates import iso_date
from hiremill.functions.values import (
    column,
    has_valid_values,
    null_if_undisclosed,
    null_if_placeholder,
)
from hiremill.schema import LINEAGE_COLUMNS, require_columns

# Columns that identify an ad or its employer but are irrelevant to demand analysis.
IDENTIFYING_COLUMNS = (
    "id",
    "job_url",
    "job_url_direct",
    "title",
    "emails",
    "company_url",
    "company_logo",
    "company_url_direct",
    "company_description",
    "search_location",
)
TEXT_COLUMNS = (
    "company",
    "location",
    "job_type",
    "job_level",
    "job_function",
    "company_industry",
)
AMOUNT_COLUMNS = ("min_amount", "max_amount")

MIN_FILLED_PERCENT = 20


def select_analysis_columns(postings: DataFrame) -> DataFrame:
    """Drop the identifying columns, where present, and cast the categorical columns to string."""
    require_columns(
        postings, *TEXT_COLUMNS, "date_posted", *AMOUNT_COLUMNS, purpose="Cleaning"
    )
    return postings.drop(*IDENTIFYING_COLUMNS).withColumns(
        {name: col(name).cast("string") for name in TEXT_COLUMNS}
    )


def _data_fields(postings: DataFrame) -> list[StructField]:
    return [field for field in postings.schema if field.name not in LINEAGE_COLUMNS]


def _nan_to_null(field: StructField) -> Column:
    value = column(field.name)
    if field.name == "date_posted":
        return iso_date(value) if field.dataType == StringType() else value.cast("date")
    if field.dataType == StringType():
        return null_if_placeholder(field.name)
    if field.name in AMOUNT_COLUMNS:
        return null_if_undisclosed(field.name)
    if isinstance(field.dataType, (ArrayType, MapType)):
        return when(size(value) > 0, value)
    return nanvl(value, lit(None)) if field.dataType == DoubleType() else value


def normalise(postings: DataFrame) -> DataFrame:
    """Replace placeholders, zero amounts and unparseable dates with null, and convert `date_posted` to a date."""
    return postings.withColumns(
        {field.name: _nan_to_null(field) for field in _data_fields(postings)}
    )


def flag_bad_dates(postings: DataFrame) -> DataFrame:
    """Add `bad_date` to raw rows, true where `date_posted` is present but cannot be parsed."""
    is_unparseable = (
        has_valid_values("date_posted") & iso_date(col("date_posted")).isNull()
    )
    return postings.withColumn("bad_date", coalesce(is_unparseable, lit(False)))


def profile_columns(
    postings: DataFrame, min_filled_percent: float = MIN_FILLED_PERCENT
) -> DataFrame:
    """Compute each column's type, non-null and usable counts, and whether cleaning keeps it, in one pass."""
    total = count("*")
    column_stats = [
        struct(
            lit(f.name),
            lit(f.dataType.simpleString()),
            total,
            count(column(f.name)),
            count(_nan_to_null(f)),
        )
        for f in _data_fields(postings)
    ]
    profile = postings.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
    status = (
        when(col("usable") == 0, "empty")
        .when(col("usable") * 100 < col("total_rows") * min_filled_percent, "sparse")
        .otherwise("kept")
    )
    return profile.toDF(
        "column_name", "data_type", "total_rows", "non_null", "usable"
    ).withColumn("verdict", status)


def profile_values(postings: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count the postings per raw value of the given columns in one pass, excluding nulls and NaN."""

    def to_value_struct(name: str) -> Column:
        value, null = column(name), lit(None)
        is_numeric = isinstance(postings.schema[name].dataType, NumericType)
        return struct(
            lit(name).alias("column_name"),
            (null if is_numeric else value).cast("string").alias("text_value"),
            (nanvl(value, null) if is_numeric else null)
            .cast("double")
            .alias("number_value"),
        )

    unpivoted_df = postings.select(inline(array(*map(to_value_struct, column_names))))
    non_null_df = unpivoted_df.dropna(how="all", subset=["text_value", "number_value"])
    return non_null_df.groupBy("column_name", "text_value", "number_value").agg(
        count("*").alias("postings")
    )
