"""Tests for the text, geocoding cache, cleaning and report stages, individually and end to end."""

from datetime import date

import pytest

from hiremill.analytics.market import with_yearly_pay
from hiremill.analytics.stacks import stack_coverage
from hiremill.operators.cleaning import normalise, profile_columns
from hiremill.operators.dictionary import TechDictionary, default_skip_words
from hiremill.operators.encoding import band_companies, build_site_codes
from hiremill.plans import cleaning, demand_report, flows, geo_cache, master, text
from hiremill.sources.tables import create_literal_table
from tests.support import (
    assert_same_rows,
    create_input_df,
    scraped,
    stopped_before_commit,
    collect_sorted_values,
)

MADRID = ("Madrid, ES", "España", "Madrid")


@pytest.fixture
def words(spark):
    tags_df = create_input_df(
        spark,
        "tech_tags",
        ("python", 9),
        ("sql", 8),
        ("api", 7),
        ("para", 6),
        ("c#", 5),
        ("next", 4),
    )
    return tags_df, default_skip_words(spark)


@pytest.fixture
def answers(spark):
    return create_input_df(
        spark,
        "geocoder_answers",
        (1, "Madrid, ES", True, None, None, None, None),
        (2, "Madrid, ES", False, "Madrid , 28001, España", None, None, None),
        (3, "Atlantis", False, None, None, None, None),
    )


def append_to_master(lake, *rows: dict) -> None:
    master.append(lake.spark, [scraped(lake.spark, *rows)], lake.master.path)


def test_dictionary_drops_noise_and_stop_words_after_size_limit(words):
    assert TechDictionary.build(*words) == TechDictionary(
        {"python", "sql", "c#", "go", "r"}, {"c#", "go", "r"}
    )
    assert TechDictionary.build(
        *words, size=4, exact_short_terms=False
    ) == TechDictionary({"python", "sql", "go", "r"})


def test_text_stage_requires_master_with_description_column(spark, lake, words):
    with pytest.raises(FileNotFoundError, match="master"):
        text.extract(lake, *words)
    master.append(spark, [scraped(spark, {}).drop("description")], lake.master.path)
    with pytest.raises(ValueError, match="description"):
        text.extract(lake, *words)


def test_text_stage_is_incremental_until_dictionary_changes(lake, words):
    append_to_master(lake, {"description": "SQL y Python"}, {"description": "nada"})
    assert text.extract(lake, *words) == text.TextReport(
        active_terms=5, rows_processed=2
    )
    assert lake.text.read().columns == [
        "technologies" if name == "description" else name
        for name in lake.master.read().columns
    ]

    append_to_master(lake, {"row_id": 3, "description": "sql"})
    assert text.extract(lake, *words).rows_processed == 1
    assert text.extract(lake, *words).rows_processed == 0
    assert collect_sorted_values(lake.text.read(), "row_id", "technologies") == [
        (1, ["python", "sql"]),
        (2, None),
        (3, ["sql"]),
    ]

    assert text.extract(lake, *words, dictionary_size=1).rows_processed == 3
    assert collect_sorted_values(lake.text.read(), "row_id", "technologies") == [
        (1, ["python"]),
        (2, None),
        (3, None),
    ]


def test_text_stage_reuses_unchanged_rows_when_master_is_rewritten(
    spark, lake, words, tmp_path
):
    posting = {"id": "1", "job_url": "a"}
    for name, description in (("first", "Python"), ("edited", "SQL")):
        df = scraped(
            spark,
            {**posting, "description": "sql"},
            posting,
            {"description": description},
        ).drop("scraped_at")
        df.write.parquet(f"{tmp_path}/{name}")
        report = text.extract(lake, *words, f"{tmp_path}/{name}")
    assert report == text.TextReport(5, rows_processed=1, rows_reused=2, rows_removed=1)

    incoming_df = scraped(
        spark, {**posting, "description": "Python"}, {"row_id": 9, "description": "go"}
    )
    master.append(spark, [incoming_df], f"{tmp_path}/edited", lake.master.path)
    with stopped_before_commit(lake.text):
        text.extract(lake, *words)
    assert lake.text.read().count() == 3
    assert text.extract(lake, *words) == text.TextReport(
        5, rows_processed=1, rows_reused=2, rows_removed=1
    )
    incremental_df = lake.text.read()
    assert text.extract(lake, *words, rebuild=True).rows_processed == 3
    assert incremental_df.dtypes == lake.text.read().dtypes
    assert_same_rows(incremental_df, lake.text.read().collect())


def test_demand_counts_include_phrases(lake, words):
    append_to_master(
        lake,
        {"description": "CI/CD y SQL", "job_level": "entry level"},
        {"description": "Power BI, ci-cd"},
    )
    text.extract(lake, *words)
    counts_df = text.extract_phrases(
        lake, TechDictionary.build(*words), extra_terms=["CI/CD", "Power BI"]
    )
    assert_same_rows(
        counts_df.drop("share"), [("ci/cd", 2, 1), ("power bi", 1, 0), ("sql", 1, 1)]
    )


def test_yearly_pay_matches_expected_values(spark):
    amounts = [
        (3000.0, 2500.0),
        (199.0, 9000.0),
        (-0.0, 8000.0),
        (200.0, float("inf")),
        (float("nan"), None),
    ]
    yearly_pay_df = with_yearly_pay(
        scraped(
            spark, *({"min_amount": low, "max_amount": high} for low, high in amounts)
        )
    )
    assert collect_sorted_values(
        yearly_pay_df, "row_id", "pay_period", "swapped", "yearly_min", "yearly_max"
    ) == [
        (1, "monthly", True, 30_000, 36_000),
        (2, "hourly", False, 348_250, 15_750_000),
        (3, "yearly", False, None, 8000),
        (4, "monthly", False, 2400, None),
        (5, None, False, None, None),
    ]


def test_stack_coverage_matches_expected_values(spark):
    stacks = [["sql"], ["python", "sql"], ["python", "sql"], ["go"], None]
    coverage_df = stack_coverage(
        create_literal_table(
            spark, [(stack,) for stack in stacks], "technologies array<string>"
        )
    )
    assert_same_rows(
        coverage_df,
        [
            ("sql", 1, 3, 2, 1, 0.25),
            ("python", 2, 2, 0, 3, 0.75),
            ("go", 3, 1, 0, 4, 1.0),
        ],
    )


def test_geo_cache_keeps_entries_and_retries_errors_only_on_request(
    spark, lake, answers, caplog
):
    postings_df = scraped(
        spark, {"location": "Madrid, ES"}, {"location": "Atlantis"}, {"location": "N/A"}
    )
    geo_cache.refresh(lake, postings_df.limit(1), answers.filter("answer_id = 1"))
    assert "The lookup of 'Madrid, ES' failed" in caplog.text

    assert collect_sorted_values(
        geo_cache.refresh(lake, postings_df, answers), "location", "city", "status"
    ) == [
        ("Atlantis", "Desconocido", "not_found"),
        ("Madrid, ES", "Error", "cached"),
    ]
    with stopped_before_commit(lake.geo_cache):
        geo_cache.retry_failed_lookups(lake, answers)
    assert collect_sorted_values(lake.geo_cache.read(), "city") == [
        "Desconocido",
        "Error",
    ]

    retried_df = geo_cache.refresh(lake, postings_df, answers, retry_errors=True)
    assert collect_sorted_values(retried_df, "city", "status") == [
        ("Desconocido", "cached"),
        ("Madrid", "resolved"),
    ]


def test_column_is_sparse_below_twenty_percent_fill_rate(spark):
    five_row_df = create_literal_table(
        spark,
        [("x", "Unknown", 0.0)] + [(None, "", -0.0)] * 4,
        "a string, b string, min_amount double",
    )
    assert collect_sorted_values(
        profile_columns(five_row_df), "column_name", "verdict"
    ) == [
        ("a", "kept"),
        ("b", "empty"),
        ("min_amount", "empty"),
    ]
    six_row_df = five_row_df.union(five_row_df.filter("a IS NULL").limit(1))
    assert collect_sorted_values(
        profile_columns(six_row_df.select("a")), "verdict"
    ) == ["sparse"]


def test_normalise_is_idempotent(spark):
    normalised_df = normalise(
        scraped(
            spark, {"date_posted": "2026-02-01", "company": " Unknown", "site": "<NA>"}
        )
    )
    assert collect_sorted_values(
        normalise(normalised_df), "date_posted", "company", "site"
    ) == [(date(2026, 2, 1), " Unknown", None)]


@pytest.mark.parametrize(
    ("counts", "high", "bands"),
    [
        ([9, 4, 2, 1, 1], 8, [2, 1, 1, 0, 0]),
        ([3, 3], 3, [2, 2]),
        ([41, 40, 1], 40, [2, 2, 0]),
        ([21, 1, 1], 20, [2, 0, 0]),
    ],
)
def test_company_bands(spark, counts, high, bands):
    df = create_literal_table(
        spark,
        [(f"c{i}",) for i, count in enumerate(counts) for _ in range(count)],
        "company string",
    )
    assert collect_sorted_values(band_companies(df), "company", "high", "band") == [
        (f"c{i}", high, band) for i, band in enumerate(bands)
    ]


def test_site_codes_follow_master_row_order_across_appends(lake):
    append_to_master(lake, {"row_id": 7, "site": "x"}, {"row_id": 8, "site": None})
    append_to_master(lake, {"site": "y"}, {"site": "x"})
    assert collect_sorted_values(
        build_site_codes(lake.master.read()), "site_code", "site"
    ) == [(-1, None), (0, "x"), (1, "y")]


def test_cleaning_drops_empty_and_sparse_columns(spark, lake):
    rows = [{"company": "A", "location": "Madrid, ES"}] * 5 + [
        {"site": "x", "location": "Lugo"}
    ]
    report = cleaning.clean(
        lake,
        scraped(spark, *rows),
        create_input_df(spark, "geo_cache", MADRID),
        country_only=True,
    )

    assert lake.analysis.read().columns == [
        "row_id",
        "scraped_at",
        "company_band",
        "country",
    ]
    assert (
        collect_sorted_values(lake.analysis.read(), "company_band", "country")
        == [(1, None)] + [(2, "España")] * 5
    )
    assert report.sparse_columns == ("site",)
    assert "min_amount" in report.empty_columns
    assert collect_sorted_values(report.uncached_locations, "location") == ["Lugo"]


def test_cleaning_raises_on_missing_column(spark, lake):
    with pytest.raises(ValueError, match="job_level"):
        cleaning.clean(
            lake,
            scraped(spark, {}).drop("job_level"),
            create_input_df(spark, "geo_cache"),
        )


def test_analysis_flow_resumes_after_failure_and_feeds_report(lake, words, answers):
    junior_posting = {
        "job_level": "entry level",
        "location": "Madrid, ES",
        "description": "SQL",
    }
    append_to_master(
        lake,
        junior_posting,
        {"job_level": "director", "description": "Python, SQL"},
        junior_posting,
    )

    def run_flow(run_id: str = "monday", **options) -> list[str]:
        return flows.run_analysis_flow(lake, run_id, *words, answers, **options)

    with stopped_before_commit(lake.geo_cache):
        run_flow()
    assert run_flow() == ["cache", "clean"]
    assert run_flow() == []
    with stopped_before_commit(lake.analysis):
        run_flow(redo="cache")
    assert run_flow() == ["clean"]

    sections = demand_report.report(lake, lake.analysis.read())
    assert {
        name: [tuple(row) for row in df.collect()] for name, df in sections.items()
    } == {
        "level": [("entry level", 2), ("director", 1)],
        "technology": [("sql", 3), ("python", 1)],
        "junior_technology": [("sql", 2)],
        "remote": [],
        "province": [("Madrid", 2)],
    }


def test_demand_flow_resumes_after_failure_with_same_result(spark, lake, words):
    posting = {"job_url": "a", "description": "SQL"}
    df = scraped(spark, posting, posting, {"description": "Python o SQL"})
    with stopped_before_commit(lake.master):
        flows.run_demand_flow(lake, "monday", df, *words)

    report = flows.run_demand_flow(lake, "monday", df, *words)

    assert report.stages_run == ["master", "text"]
    assert report.rows == {
        "daily": (3, 2),
        "months": (2, 2),
        "master": (2, 2),
        "text": (2, 2),
    }
    assert collect_sorted_values(
        report.top_technologies, "ranking", "term", "postings"
    ) == [(1, "sql", 2), (2, "python", 1)]
