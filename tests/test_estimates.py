"""Tests that sketch-based approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

from pyspark.sql.functions import col, when

from hiremill.analytics.estimates import (
    approx_distinct_ads_and_companies,
    dominant_values,
)
from hiremill.queries import estimates
from tests.brute_force import PLACEHOLDERS
from tests.support import records


def is_near_quantile(
    value, sorted_values: list, quantile: float, relative_error: float
) -> bool:
    rank_tolerance = relative_error * len(sorted_values) + 1
    return any(
        abs(rank - quantile * len(sorted_values)) <= rank_tolerance
        for rank, x in enumerate(sorted_values, 1)
        if x == value
    )


def test_approx_company_bands_use_thresholds_within_error_bounds(spark, data_dir):
    counts = Counter(
        r["company"]
        for r in records(data_dir, "scraped_postings")
        if r["company"] not in PLACEHOLDERS
    )
    result = estimates.approx_company_bands(spark, data_dir).collect()

    assert {row.company: row.postings for row in result} == counts
    ((high, low),) = {(row.high, row.low) for row in result}
    assert is_near_quantile(high, sorted(counts.values()), 0.975, 0.001)
    assert is_near_quantile(low, sorted(counts.values()), 0.025, 0.001)
    assert all(
        row.band == (2 if row.postings >= high else 0 if row.postings <= low else 1)
        for row in result
    )


def test_approx_distinct_counts_for_every_grouping_set(spark, data_dir):
    groups = defaultdict(list)
    for row in records(data_dir, "scraped_postings"):
        month = row["scraped_at"].strftime("%m-%Y")
        role = row["search_query"]
        for key in (
            ("month_query", month, role),
            ("month", month, "(all)"),
            ("query", "(all)", role),
        ):
            groups[key].append(row)
        groups["total", "(all)", "(all)"].append(row)
    result = {
        row[:3]: row
        for row in estimates.approx_distinct_postings(spark, data_dir).collect()
    }

    assert result.keys() == groups.keys()
    for key, rows in groups.items():
        assert result[key].sightings == len(rows)
        for estimate, column in (
            (result[key].ads, "job_url"),
            (result[key].companies, "company"),
        ):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_distinct_counts_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "timestamp_ntz'2026-02-01 05:00:00' AS scraped_at",
        "'role' AS search_query",
        "string(id % 300000) AS job_url",
        "string(NULL) AS company",
    )
    total = approx_distinct_ads_and_companies(df).filter("scope = 'total'").first()
    assert abs(total.ads - 300_000) <= 15_000
    assert total.companies == 0


def test_approx_salary_quantiles_per_province(spark, data_dir):
    cache_entries = [
        entry
        for entry in records(data_dir, "geo_cache")
        if entry["country"] == "España" != entry["city"]
    ]
    province_by_location = {
        entry["location"]: entry["city"].split(",")[0].strip(" ")
        for entry in cache_entries
    }
    pay_by_province = defaultdict(list)
    for row in records(data_dir, "scraped_postings"):
        if row["location"] in province_by_location and 0 < (
            row["min_amount"] or 0
        ) < float("inf"):
            pay_by_province[province_by_location[row["location"]]].append(
                row["min_amount"]
            )
    result = estimates.approx_salary_quantiles(spark, data_dir).collect()

    assert {row.province: row.with_pay for row in result} == {
        province: len(pay) for province, pay in pay_by_province.items()
    }
    for row in result:
        assert row.pay_p10 <= row.pay_median <= row.pay_p90
        for value, quantile in (
            (row.pay_p10, 0.1),
            (row.pay_median, 0.5),
            (row.pay_p90, 0.9),
        ):
            assert is_near_quantile(
                value, sorted(pay_by_province[row.province]), quantile, 0.01
            )


def test_approx_frequent_values(spark, data_dir):
    result = estimates.approx_frequent_values(spark, data_dir).collect()
    for column in ("company", "title", "location"):
        counts = Counter(
            row[column]
            for row in records(data_dir, "scraped_postings")
            if row[column] is not None
        )
        reported = {row.value: row for row in result if row.column_name == column}
        total = counts.total()
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.total == total
            assert counts[value] >= 0.004 * total
            assert abs(row.estimate - counts[value]) <= 0.001 * total


def test_approx_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 333, "hot")
        .when(bucket < 338, "just in")
        .when(bucket < 341, "too rare")
    )
    df = spark.range(500_000).select(
        value.otherwise(col("id").cast("string")).alias("company")
    )

    estimated_counts = {
        row.value: row.estimate for row in dominant_values(df, ["company"]).collect()
    }

    assert estimated_counts.keys() == {"hot", "just in"}
    assert abs(estimated_counts["hot"] - 166_500) <= 500
    assert abs(estimated_counts["just in"] - 2_500) <= 500
