"""Sketch-based approximate aggregations over the raw scraped postings."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.analytics import estimates
from hiremill.operators.encoding import band_companies
from hiremill.sources.tables import load


def approx_company_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign companies to bands using approximate quantiles of their exact posting counts as thresholds."""
    return band_companies(load(spark, data_dir, "scraped_postings"), approximate=True)


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ad and company counts per month and searched role, with totals."""
    return estimates.approx_distinct_ads_and_companies(
        load(spark, data_dir, "scraped_postings")
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per province."""
    return estimates.pay_by_province(
        load(spark, data_dir, "scraped_postings"), load(spark, data_dir, "geo_cache")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent companies, titles and locations without counting every distinct value."""
    return estimates.dominant_values(
        load(spark, data_dir, "scraped_postings"), ["company", "title", "location"]
    )
