"""Salary, remote work and hiring activity queries over the master table."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.analytics import market
from hiremill.functions.values import valid_pay
from hiremill.queries.inputs import load_dictionary
from hiremill.queries.sql_parts import (
    HAS_PAY_SQL,
    MASTER_MENTIONS_SQL,
    PLACEHOLDERS_SQL,
    POSTED_MONTH_SQL,
)
from hiremill.sources.tables import load


def salary_by_level_and_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay disclosure counts and pay quartiles per search query and job level."""
    return market.pay_by_role_and_level(load(spark, data_dir, "master_postings"))


SALARY_BY_LEVEL_AND_ROLE_SQL = f"""
SELECT if(search_query NOT IN {PLACEHOLDERS_SQL}, search_query, '(none)') AS search_query,
    if(job_level NOT IN {PLACEHOLDERS_SQL}, job_level, '(none)') AS job_level,
    count(*) AS postings, count(pay) AS with_pay,
    quantile_cont(pay, 0.25) AS pay_p25, quantile_cont(pay, 0.5) AS pay_median, quantile_cont(pay, 0.75) AS pay_p75
FROM (SELECT *, CASE WHEN {HAS_PAY_SQL} THEN min_amount END AS pay FROM master_postings)
GROUP BY 1, 2
"""


def technology_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median offered pay per technology and its ratio to the overall median."""
    with_pay_df = load(spark, data_dir, "master_postings").filter(
        valid_pay().isNotNull()
    )
    return market.pay_by_term(load_dictionary(spark, data_dir).extract(with_pay_df))


TECHNOLOGY_SALARIES_SQL = f"""
WITH {MASTER_MENTIONS_SQL},
paid AS (SELECT row_id, min_amount FROM master_postings WHERE {HAS_PAY_SQL})
SELECT term, count(*) AS postings, median(min_amount) AS pay_median,
    median(min_amount) / (SELECT median(min_amount) FROM paid) AS premium
FROM paid JOIN mentions USING (row_id)
GROUP BY term
"""


def remote_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of remote postings for junior and non-junior roles."""
    return market.remote_trend(load(spark, data_dir, "master_postings"))


REMOTE_SHARE_TREND_SQL = f"""
SELECT *, remote / nullif(known, 0) AS remote_share,
    sum(remote) OVER three_months / nullif(sum(known) OVER three_months, 0) AS remote_share_3m
FROM (
    SELECT {POSTED_MONTH_SQL} AS month_start, if(job_level = 'entry level', 'junior', 'other') AS segment,
        count(*) AS postings, count(is_remote) AS known, count(*) FILTER (is_remote) AS remote
    FROM master_postings WHERE month_start IS NOT NULL GROUP BY ALL)
WINDOW three_months AS (PARTITION BY segment ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
"""


def company_band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month company transitions between hiring volume bands."""
    return market.hiring_band_transitions(load(spark, data_dir, "master_postings"))


COMPANY_BAND_MOVES_SQL = f"""
WITH counts AS (
    SELECT {POSTED_MONTH_SQL} AS month_start, company, count(*) AS postings
    FROM master_postings WHERE month_start IS NOT NULL AND company NOT IN {PLACEHOLDERS_SQL} GROUP BY ALL),
bands AS (
    SELECT month_start, company,
        CASE WHEN postings >= floor(quantile_cont(postings, 0.975) OVER (PARTITION BY month_start) + 1e-7) THEN 2
             WHEN postings <= floor(quantile_cont(postings, 0.025) OVER (PARTITION BY month_start) + 1e-7) THEN 0
             ELSE 1 END AS band
    FROM counts)
SELECT month_start, coalesce(earlier_band, -1) AS from_band, coalesce(band, -1) AS to_band, count(*) AS companies
FROM bands
FULL JOIN (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, company, band AS earlier_band FROM bands)
    USING (month_start, company)
WHERE month_start > (SELECT min(month_start) FROM bands) AND month_start <= (SELECT max(month_start) FROM bands)
GROUP BY ALL
"""


def yearly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualise each posting's pay, inferring the pay period and correcting swapped min/max bounds."""
    annualised_df = market.with_yearly_pay(load(spark, data_dir, "master_postings"))
    return annualised_df.select(
        "row_id", "pay_period", "swapped", "yearly_min", "yearly_max"
    )


YEARLY_PAY_SQL = f"""
SELECT row_id, pay_period, swapped, if(swapped, high, low) * factor AS yearly_min,
    if(swapped, low, high) * factor AS yearly_max
FROM (
    SELECT row_id, if({HAS_PAY_SQL}, min_amount, NULL) AS low,
        if(isfinite(max_amount) AND max_amount > 0, max_amount, NULL) AS high, coalesce(low > high, false) AS swapped,
        CASE WHEN least(low, high) < 200 THEN 'hourly' WHEN least(low, high) < 8000 THEN 'monthly'
             WHEN least(low, high) >= 8000 THEN 'yearly' END AS pay_period,
        CASE pay_period WHEN 'hourly' THEN 1750 WHEN 'monthly' THEN 12 ELSE 1 END AS factor
    FROM master_postings)
"""


def technology_yearly_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median annualised pay per technology and its ratio to the overall median."""
    annualised_df = market.with_yearly_pay(load(spark, data_dir, "master_postings"))
    with_pay_df = (
        annualised_df.dropna(subset=["yearly_min"])
        .drop("min_amount")
        .withColumnRenamed("yearly_min", "min_amount")
    )
    return market.pay_by_term(load_dictionary(spark, data_dir).extract(with_pay_df))


TECHNOLOGY_YEARLY_SALARIES_SQL = f"""
WITH {MASTER_MENTIONS_SQL}, paid AS (SELECT * FROM ({YEARLY_PAY_SQL}) WHERE isfinite(yearly_min))
SELECT term, count(*) AS postings, median(yearly_min) AS pay_median,
    pay_median / (SELECT median(yearly_min) FROM paid) AS premium
FROM mentions JOIN paid USING (row_id)
GROUP BY term
"""
