"""Technology demand metrics. Input postings need the `technologies` column added by the text stage.

Each query scans the postings once and immediately aggregates them to counts per term. The dictionary bounds
the number of terms, so windows and collected lists stay small regardless of the number of postings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    regr_slope,
    row_number,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from hiremill.functions.dates import month_index, posted_month
from hiremill.functions.places import has_province, province
from hiremill.functions.values import is_junior, has_valid_values
from hiremill.operators.dedupe import dedupe_by_key
from hiremill.operators.joins import union_by_name
from hiremill.operators.ranking import posting_count, top_n_per_group, value_counts
from hiremill.schema import AD_KEY, get_lineage_columns
from hiremill.sources.workspace import materialise


def explode_terms_with_total(postings: DataFrame) -> DataFrame:
    """Explode each posting into one row per mentioned `term`, plus one row with a null `term` for totals.

    Grouping by term then yields both the per-term counts and the overall total in a single pass.
    """
    terms = array_append(coalesce("technologies", array()), lit(None).cast("string"))
    return postings.withColumn("term", explode(terms)).drop("technologies")


def group_total(column: str, by: Sequence[str] = ()) -> Column:
    """Return the value of `column` from the group's total row, which has a null `term`."""
    return F.max(when(col("term").isNull(), col(column))).over(Window.partitionBy(*by))


def _drop_total_rows(counts: DataFrame) -> DataFrame:
    return counts.filter(col("term").isNotNull())


def _count_mentions(postings: DataFrame, *by: str) -> DataFrame:
    return (
        explode_terms_with_total(postings)
        .groupBy(*by, "term")
        .agg(count("*").alias("postings"))
    )


def term_counts(postings: DataFrame) -> DataFrame:
    """Return each term's posting count, junior posting count and share of all postings."""
    counts = (
        explode_terms_with_total(postings)
        .groupBy("term")
        .agg(
            count("*").alias("postings"), count_if(is_junior()).alias("junior_postings")
        )
    )
    return _drop_total_rows(
        counts.withColumn("share", col("postings") / group_total("postings"))
    )


def top_terms(postings: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most mentioned terms, ranked from 1 with ties broken by term."""
    order = [desc("postings"), "term"]
    counts = value_counts(
        postings.select(explode("technologies").alias("term")), "term"
    )
    return (
        counts.orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias("ranking"), "*")
    )


def top_terms_by_segment(
    postings: DataFrame, limit: int, weight: str | None = None
) -> DataFrame:
    """Compute `top_terms` for the 'all' and 'junior' segments in one pass, optionally weighting rows by `weight`."""
    mentions = postings.withColumn("term", explode("technologies"))
    total_count = posting_count(weight)
    junior_count = posting_count(weight, is_junior())
    counts = mentions.groupBy("term").agg(
        total_count.alias("all"), junior_count.alias("junior")
    )
    segments = counts.unpivot("term", ["all", "junior"], "segment", "postings").filter(
        col("postings") > 0
    )
    top = top_n_per_group(segments, ["segment"], [desc("postings"), "term"], limit)
    return top.select("segment", "ranking", "term", "postings")


def top_terms_by_role(scraped: DataFrame, limit: int) -> DataFrame:
    """Return the most mentioned terms per searched role, counting distinct job URLs."""
    mentions = explode_terms_with_total(scraped.filter(col("job_url").isNotNull()))
    counts = mentions.groupBy("search_query", "term").agg(
        count_distinct("job_url").alias("ads")
    )
    shares = _drop_total_rows(
        counts.withColumn("share", col("ads") / group_total("ads", ["search_query"]))
    )
    top = top_n_per_group(shares, ["search_query"], [desc("ads"), "term"], limit)
    return top.select("search_query", "ranking", "term", "ads", "share")


def _compare_term_shares(
    postings: DataFrame,
    condition: Column,
    true_col: str,
    false_col: str,
    ratio_col: str,
) -> DataFrame:
    """Split postings by `condition` and return each term's count in both groups and its true-to-false share ratio."""
    counts = (
        explode_terms_with_total(postings)
        .groupBy("term")
        .agg(count_if(condition).alias(true_col), count_if(~condition).alias(false_col))
    )
    shares = [
        try_divide(col(name), group_total(name)) for name in (true_col, false_col)
    ]
    return _drop_total_rows(counts.withColumn(ratio_col, try_divide(*shares)))


def junior_lift(postings: DataFrame) -> DataFrame:
    """Return the ratio of each term's share of junior postings to its share of postings at other known levels."""
    return _compare_term_shares(
        postings.filter(has_valid_values("job_level")),
        is_junior(),
        "junior_postings",
        "other_postings",
        "lift",
    )


def term_growth(master: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return the ratio of each term's share of new ads to its share of ads already in the master."""
    combined = union_by_name(
        [
            df.select(
                *AD_KEY,
                *get_lineage_columns(df),
                "technologies",
                lit(is_new).alias("is_new")
            )
            for df, is_new in ((master, False), (scraped, True))
        ]
    )
    ads = dedupe_by_key(combined, AD_KEY, ["is_new", *get_lineage_columns(combined)])
    growth = _compare_term_shares(
        ads, col("is_new"), "new_postings", "old_postings", "growth"
    )
    return growth.select("term", "old_postings", "new_postings", "growth")


def _monthly_shares(postings: DataFrame) -> DataFrame:
    """Return each term's share for every month that has postings, zero-filling months without mentions."""
    dated = postings.withColumn("month_start", posted_month()).filter(
        col("month_start").isNotNull()
    )
    entry = when(col("term").isNotNull(), struct("term", "postings"))
    monthly_counts = (
        _count_mentions(dated, "month_start")
        .groupBy("month_start")
        .agg(
            F.max("postings").alias("month_postings"),
            map_from_entries(collect_list(entry)).alias("counts"),
        )
    )
    all_terms = array_distinct(
        flatten(collect_set(map_keys("counts")).over(Window.partitionBy()))
    )
    month_term_grid = monthly_counts.withColumn("terms", all_terms).withColumn(
        "term", explode("terms")
    )
    mention_count = coalesce(try_element_at("counts", "term"), lit(0))
    counts = month_term_grid.select(
        "month_start", "term", mention_count.alias("postings"), "month_postings"
    )
    return counts.withColumn("share", col("postings") / col("month_postings"))


def monthly_trend(postings: DataFrame) -> DataFrame:
    """Return each term's monthly share of postings along with its share in the previous calendar month."""
    prev_month_window = (
        Window.partitionBy("term")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    return _monthly_shares(postings).withColumn(
        "previous_share", F.max("share").over(prev_month_window)
    )


def forecast_term_shares(postings: DataFrame) -> DataFrame:
    """Forecast each term's share one month past the latest, using linear regression on its monthly shares."""
    month = month_index("month_start")
    share = col("share")
    prediction = avg(share) + regr_slope(share, month) * (F.max(month) + 1 - avg(month))
    return (
        _monthly_shares(postings)
        .groupBy("term")
        .agg(
            count("*").cast("int").alias("months"),
            add_months(F.max("month_start"), 1).alias("forecast_month"),
            when(prediction < 0, 0.0)
            .when(prediction > 1, 1.0)
            .otherwise(prediction)
            .alias("forecast_share"),
        )
    )


def province_location_quotients(postings: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each term's share within a province divided by its share across all provinces."""
    geocoded = _count_mentions(postings, "location").join(
        cache.filter(has_province()), "location"
    )
    counts = geocoded.groupBy(province(), "term").agg(
        F.sum("postings").alias("postings")
    )
    counts = materialise(
        counts.withColumn("province_postings", group_total("postings", ["province"]))
    )
    national = counts.groupBy("term").agg(F.sum("postings").alias("postings"))
    national = national.select(
        "term", (col("postings") / group_total("postings")).alias("national_share")
    )
    quotient = col("postings") / col("province_postings") / col("national_share")
    return counts.join(national, "term").select(
        "province", "term", "postings", "province_postings", quotient.alias("quotient")
    )


def company_stacks(postings: DataFrame, limit: int = 5) -> DataFrame:
    """Return each company's posting count, distinct term count and `limit` most frequent terms."""
    entry = when(
        col("term").isNotNull(), struct((-col("postings")).alias("most_first"), "term")
    )
    most_frequent = array_join(
        F.slice(sort_array(collect_list(entry)), 1, limit)["term"], ","
    )
    return (
        _count_mentions(postings.filter(has_valid_values("company")), "company")
        .groupBy("company")
        .agg(
            F.max("postings").alias("postings"),
            count("term").alias("term_count"),
            when(count("term") > 0, most_frequent).alias("top_terms"),
        )
    )
