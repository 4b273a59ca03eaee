"""Pay, remote work and hiring metrics. Pay amounts are used as is unless annualised by `with_yearly_pay`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    stack,
    try_divide,
    when,
)

from hiremill.analytics.demand import group_total, explode_terms_with_total
from hiremill.functions.dates import month_index, posted_month
from hiremill.functions.values import is_junior, null_if_placeholder, valid_pay
from hiremill.operators.encoding import band_companies
from hiremill.operators.quantiles import exact_quantiles

NOT_HIRING = -1

# Pay period -> (minimum amount to infer that period, periods per year), in ascending order.
PAY_PERIODS = {"hourly": (0, 1750), "monthly": (200, 12), "yearly": (8000, 1)}


def with_yearly_pay(postings: DataFrame) -> DataFrame:
    """Annualise pay, adding `pay_period`, `swapped`, `yearly_min` and `yearly_max`.

    Job boards don't report the pay period, so it is inferred for both bounds from the smaller stated amount.
    Reversed bounds are swapped, a missing bound stays null, and outliers are left as is.
    """
    low = valid_pay("min_amount")
    high = valid_pay("max_amount")
    swapped = coalesce(low > high, lit(False))
    period, per_year = lit(None), lit(None)
    for name, (threshold, multiplier) in PAY_PERIODS.items():
        meets_threshold = least(low, high) >= threshold
        period = when(meets_threshold, name).otherwise(period)
        per_year = when(meets_threshold, multiplier).otherwise(per_year)
    return postings.withColumns(
        {
            "pay_period": period,
            "swapped": swapped,
            "yearly_min": when(swapped, high).otherwise(low) * per_year,
            "yearly_max": when(swapped, low).otherwise(high) * per_year,
        }
    )


def pay_by_role_and_level(postings: DataFrame) -> DataFrame:
    """Return pay disclosure counts and exact pay quartiles per searched role and job level."""
    group_cols = ["search_query", "job_level"]
    filled = postings.withColumns(
        {
            name: coalesce(null_if_placeholder(name), lit("(none)"))
            for name in group_cols
        }
    )
    quartiles = exact_quantiles(
        filled,
        group_cols,
        valid_pay(),
        {"pay_p25": 0.25, "pay_median": 0.5, "pay_p75": 0.75},
    )
    return quartiles.withColumnsRenamed(
        {"row_count": "postings", "value_count": "with_pay"}
    )


def pay_by_term(postings: DataFrame) -> DataFrame:
    """Return the exact median pay per term and its ratio to the overall median as `premium`."""
    mentions = explode_terms_with_total(postings.filter(valid_pay().isNotNull()))
    medians = exact_quantiles(mentions, ["term"], valid_pay(), {"pay_median": 0.5})
    premiums = medians.withColumn(
        "premium", col("pay_median") / group_total("pay_median")
    ).dropna(subset=["term"])
    return premiums.select(
        "term", col("row_count").alias("postings"), "pay_median", "premium"
    )


def remote_trend(postings: DataFrame) -> DataFrame:
    """Return monthly and rolling three-month remote shares for junior and other postings, ignoring null `is_remote`."""
    segment = when(is_junior(), "junior").otherwise("other")
    monthly_counts = (
        postings.groupBy(posted_month().alias("month_start"), segment.alias("segment"))
        .agg(
            count("*").alias("postings"),
            count("is_remote").alias("known"),
            count_if("is_remote").alias("remote"),
        )
        .dropna(subset=["month_start"])
    )
    rolling_window = (
        Window.partitionBy("segment")
        .orderBy(month_index("month_start"))
        .rangeBetween(-2, 0)
    )
    return monthly_counts.withColumns(
        {
            "remote_share": try_divide("remote", "known"),
            "remote_share_3m": try_divide(
                F.sum("remote").over(rolling_window),
                F.sum("known").over(rolling_window),
            ),
        }
    )


def hiring_band_transitions(postings: DataFrame) -> DataFrame:
    """Count companies per month for each transition between hiring bands. Band -1 means no postings that month."""
    dated = postings.withColumn("month_start", posted_month()).dropna(
        subset=["month_start"]
    )
    bands = band_companies(dated, by=["month_start"])
    # Emit each band twice: as this month's `to_band` and as next month's `from_band`.
    not_hiring = lit(NOT_HIRING)
    stacked = stack(
        lit(2),
        "month_start",
        not_hiring,
        "band",
        add_months("month_start", 1),
        "band",
        not_hiring,
    )
    transitions = (
        bands.select("company", stacked.alias("month_start", "from_band", "to_band"))
        .groupBy("company", "month_start")
        .agg(F.max("from_band").alias("from_band"), F.max("to_band").alias("to_band"))
        .groupBy("month_start", "from_band", "to_band")
        .agg(count("*").alias("companies"))
    )
    # Drop the boundary months, because hiring activity outside the observed date range is unknown.
    month = col("month_start")
    global_window = Window.partitionBy()
    is_inner = (month > F.min(month).over(global_window)) & (
        month < F.max(month).over(global_window)
    )
    return (
        transitions.withColumn("is_inner", is_inner).filter("is_inner").drop("is_inner")
    )
