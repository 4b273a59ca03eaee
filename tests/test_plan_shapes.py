"""Tests for the physical plan properties that keep jobs fast at scale: scan pruning, single passes and skew handling."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hiremill.functions.dates import in_month_range
from hiremill.operators import geo, search
from hiremill.operators.dedupe import dedupe_cascade, dedupe_wide_table
from hiremill.operators.joins import salted_join
from hiremill.operators.ranking import with_global_row_number
from hiremill.queries import collection, csv_files, demand, geography, sightings
from hiremill.queries.inputs import load_master_with_terms
from hiremill.session import ROWS_PER_TASK
from hiremill.sources.csv_records import read_records
from hiremill.sources.tables import load
from tests.support import settings, write_files

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
UNTRUNCATED_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "10000",
    "spark.sql.debug.maxToStringFields": "999",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, UNTRUNCATED_PLAN_CONF):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_largest_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "query",
    [
        collection.run_dedupe_stats,
        collection.search_result_counts,
        sightings.repost_episodes,
        geography.major_provinces,
    ],
)
def test_unused_description_column_is_pruned(spark, sample_dir, plan_of, query):
    assert "description" not in plan_of(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        demand.technology_counts,
        demand.technology_monthly_trend,
        demand.junior_technology_lift,
        demand.company_stacks,
    ],
)
def test_counts_and_totals_share_one_scan_and_udf_evaluation(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1


def test_term_extraction_and_small_lookup_join_do_not_shuffle(
    spark, sample_dir, plan_of
):
    enriched_df = geo.enrich_with_location(
        load_master_with_terms(spark, sample_dir), load(spark, sample_dir, "geo_cache")
    )
    assert not re.search(r"\bExchange", plan_of(enriched_df))


def test_geo_cache_above_broadcast_threshold_uses_sort_merge_join(
    spark, sample_dir, plan_of, tiny_limits
):
    enriched_df = geo.enrich_with_location(
        load(spark, sample_dir, "master_postings"), load(spark, sample_dir, "geo_cache")
    )
    assert "SortMergeJoin" in plan_of(enriched_df)


def test_csv_text_is_split_into_records_once(spark, sample_dir, plan_of):
    assert (
        plan_of(csv_files.csv_file_audit(spark, sample_dir)).count(
            "regexp_extract_all(content"
        )
        == 1
    )


def test_csv_dataset_is_scanned_once(spark, tmp_path, plan_of):
    (path,) = write_files(tmp_path, {"stage.csv": 'id,title\n\n1,"two\nlines"\n'})
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert plan_of(read_records(spark, path)).count("FileScan") == 1


def test_both_dedupe_passes_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(dedupe_cascade(load(spark, sample_dir, "scraped_postings")))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"WindowGroupLimit.*Partial", plan))
        == 2
    )


def test_append_dedupe_does_not_shuffle_descriptions(spark, sample_dir, plan_of):
    scraped_df, master_df = (
        load(spark, sample_dir, name)
        for name in ("scraped_postings", "master_postings")
    )
    assert not re.search(
        r"\bExchange",
        plan_of(
            dedupe_wide_table(
                scraped_df, ["id", "job_url"], ["row_id"], known=master_df
            )
        ),
    )


def test_time_range_filters_are_pushed_down_to_parquet_scan(spark, sample_dir, plan_of):
    february = date(2026, 2, 1)
    run_timestamp = datetime(2026, 3, 25, 5)
    month_df = load(spark, sample_dir, "scraped_postings").filter(
        in_month_range(col("scraped_at"), february, february)
    )
    assert (
        "GreaterThanOrEqual(scraped_at,2026-02-01T00:00), LessThan(scraped_at,2026-03-01T00:00)"
        in plan_of(month_df)
    )
    day_df = search.assign_listings_to_runs(
        load(spark, sample_dir, "board_listings"), run_timestamp, run_timestamp
    )
    assert (
        "GreaterThanOrEqual(posted_at,2026-03-24T05:00), LessThan(posted_at,2026-03-25T05:00)"
        in plan_of(day_df)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumn(
        "key", when(col("id") % 2 == 1, col("id")).otherwise(0)
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF | {ROWS_PER_TASK: "200"}):
        joined_df = salted_join(
            skewed_df,
            skewed_df.groupBy("key").agg(F.min("id").alias("first")),
            ["key"],
            ["id"],
            "inner",
        )
        assert get_largest_partition_fraction(joined_df) < 0.25


def test_global_row_number_avoids_skew_with_constant_leading_sort_column(spark):
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = with_global_row_number(
            spark.range(40_000).withColumn("run", lit(1)), ["run", "id"], "no"
        )
        assert get_largest_partition_fraction(numbered_df.filter("no = id + 1")) < 0.25
