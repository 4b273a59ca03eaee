"""Tests for model quality on held-out postings and for model behavior with minimal training data."""

import statistics
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, regexp_replace, when

from hiremill.models.hidden_terms import find_missed_technologies
from hiremill.models.job_level import LevelModel, predict_levels
from hiremill.models.pay import estimate_pay
from hiremill.models.profiles import cluster_postings
from hiremill.operators.dictionary import TechDictionary
from hiremill.queries import models
from hiremill.queries.demand import TECHNOLOGY_COUNTS_SQL
from hiremill.queries.inputs import load_dictionary
from hiremill.sources.tables import load, create_literal_table
from tests.support import (
    create_input_df,
    records,
    run_sql,
    scraped,
    collect_sorted_values,
)


def load_repartitioned_inputs(spark, data_dir):
    return [
        load(spark, data_dir, name).repartition(5)
        for name in ("master_postings", "scraped_postings")
    ]


def test_level_model_beats_majority_baseline_and_is_deterministic(spark, sample_dir):
    rows = sorted(models.predict_job_level(spark, sample_dir).collect())
    training_urls = {
        row["job_url"] for row in records(sample_dir, "master_postings")
    } - {None}
    unseen_by_row_id = {
        row["row_id"]: row["job_url"] not in training_urls
        for row in records(sample_dir, "scraped_postings")
    }
    assert [(row.row_id, row.unseen) for row in rows] == sorted(
        unseen_by_row_id.items()
    )

    holdout_rows = [row for row in rows if row.unseen and row.actual_level]
    accuracy = statistics.mean(
        row.predicted_level == row.actual_level for row in holdout_rows
    )
    assert (
        accuracy
        >= max(Counter(row.actual_level for row in holdout_rows).values())
        / len(holdout_rows)
        + 0.15
    )
    assert (
        sorted(predict_levels(*load_repartitioned_inputs(spark, sample_dir)).collect())
        == rows
    )


def test_level_model_handles_one_or_no_valid_labels(spark):
    scoring_df = scraped(spark, {"title": None, "job_url": None})
    for level, expected_level in (("director", "director"), ("Director", None)):
        predictions_df = predict_levels(
            scraped(spark, {"job_level": level, "job_url": None}), scoring_df
        )
        assert collect_sorted_values(predictions_df, "predicted_level", "unseen") == [
            (expected_level, True)
        ]


def test_imputes_only_missing_levels(spark):
    training_rows = [
        {"job_level": "entry level", "title": "Trainee"},
        {"job_level": "director", "title": "Head"},
    ] * 30
    scoring_df = scraped(
        spark,
        {"title": "Trainee"},
        {"title": "Head", "job_level": "N/A"},
        {**training_rows[1], "title": "Trainee"},
    )
    imputed_df = LevelModel.fit(scraped(spark, *training_rows)).complete(scoring_df)
    assert collect_sorted_values(imputed_df, "row_id", "job_level") == [
        (1, "entry level"),
        (2, "director"),
        (3, "director"),
    ]


def test_imputed_levels_increase_junior_demand_without_exceeding_total(
    spark, sample_dir
):
    imputed_counts = dict(
        collect_sorted_values(
            models.junior_demand_with_predicted_levels(spark, sample_dir),
            "term",
            "postings",
        )
    )
    _, counts = run_sql(sample_dir, TECHNOLOGY_COUNTS_SQL)
    assert all(
        junior_count <= imputed_counts.get(term, 0) <= total_count
        for term, total_count, junior_count, _ in counts
    )
    assert sum(imputed_counts.values()) > sum(
        junior_count for _, _, junior_count, _ in counts
    )


def test_pay_model_beats_median_baseline_and_is_deterministic(spark, sample_dir):
    rows = sorted(models.estimate_salary(spark, sample_dir).collect())
    amounts = [row["min_amount"] or 0 for row in records(sample_dir, "master_postings")]
    median = statistics.median(
        amount for amount in amounts if 0 < amount < float("inf")
    )
    holdout_rows = [row for row in rows if row.unseen and row.actual_pay]

    assert len(rows) == len(records(sample_dir, "scraped_postings"))
    assert all(0 < row.estimated_pay < float("inf") for row in rows)
    total_abs_error = sum(
        abs(row.actual_pay - row.estimated_pay) for row in holdout_rows
    )
    assert total_abs_error <= 0.85 * sum(
        abs(row.actual_pay - median) for row in holdout_rows
    )
    assert (
        sorted(estimate_pay(*load_repartitioned_inputs(spark, sample_dir)).collect())
        == rows
    )


def test_pay_model_handles_one_or_no_valid_amounts(spark):
    scoring_df = scraped(spark, {"title": None, "min_amount": float("nan")})
    for amount, expected_pay in ((30_000.0, 30_000.0), (0.0, None)):
        estimates_df = estimate_pay(scraped(spark, {"min_amount": amount}), scoring_df)
        assert collect_sorted_values(estimates_df, "actual_pay", "estimated_pay") == [
            (None, expected_pay)
        ]


def test_clustering_beats_single_cluster_baseline_and_is_deterministic(
    spark, sample_dir
):
    rows = sorted(models.cluster_stacks(spark, sample_dir).collect())
    stacks = [set(row.technologies.split(",")) for row in rows]
    terms = sorted(set().union(*stacks))
    vectors = np.array(
        [[term in stack for term in terms] for stack in stacks], dtype=float
    )
    clusters = np.array([row.cluster_no for row in rows])

    def compute_inertia(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters) <= set(range(10))
    assert sum(
        compute_inertia(vectors[clusters == cluster_no]) for cluster_no in set(clusters)
    ) <= 0.88 * compute_inertia(vectors)
    assert len({row[1:] for row in rows}) == len({row.technologies for row in rows})
    assert sorted(models.cluster_stacks(spark, sample_dir).collect()) == rows


def test_clustering_handles_fewer_stacks_than_clusters(spark):
    dictionary = TechDictionary(frozenset("ab"))
    stacks = [(1, ["a"]), (2, ["a"]), (3, ["b"]), (4, None)]
    postings_df = create_literal_table(
        spark, stacks, "row_id int, technologies array<string>"
    )
    clusters = dict(
        collect_sorted_values(
            cluster_postings(postings_df, dictionary), "row_id", "cluster_no"
        )
    )
    assert clusters.keys() == {1, 2, 3}
    assert clusters[1] == clusters[2] != clusters[3]
    assert cluster_postings(postings_df.filter("row_id = 4"), dictionary).count() == 0


def test_finds_missed_technologies_for_each_evidence_type(spark):
    tag_names = ["python", "django", "node.js", "c#", ".net", "c", "api"]
    tags_df = create_input_df(
        spark, "tech_tags", *((name, 9) for name in tag_names), ("elixir", 1)
    )
    skip_words_df = create_input_df(spark, "skip_words", ("api", "noise"))
    descriptions = [
        "NodeJS, C# y Elixir",
        "Python-based API",
        "python3.12",
        "Solo Django",
        "Salario net, inglés C1",
        None,
    ]
    descriptions += ["Python3 y Python"] + ["Django con Python"] * 12 + ["node.js"] * 20
    postings_df = scraped(spark, *({"description": text} for text in descriptions))

    missed_df = find_missed_technologies(
        postings_df,
        tags_df,
        skip_words_df,
        TechDictionary.build(tags_df, skip_words_df, size=7),
    )

    assert collect_sorted_values(
        missed_df, "row_id", "term", "evidence", "cue", "confidence"
    ) == [
        (1, "c#", "variant", "c#", None),
        (1, "elixir", "unlisted_tag", "elixir", None),
        (1, "node.js", "variant", "nodejs", None),
        (2, "python", "variant", "python-based", None),
        (3, "python", "variant", "python3.12", None),
        (4, "python", "implied", "django", 12 / 13),
        (7, "django", "implied", "python", 12 / 13),
    ]


def test_short_terms_match_only_near_another_technology(spark):
    tags_df = create_input_df(spark, "tech_tags", ("kubernetes", 9), ("c", 8))
    skip_words_df = create_input_df(spark, "skip_words")
    descriptions = [
        "Report to C-level. Support the go-live. Go ahead and apply.",
        "Go and Kubernetes",
        "Go ahead",
    ]
    descriptions.append("Learn Kubernetes. Go on, C-level Kubernetes")
    postings_df = scraped(spark, *({"description": text} for text in descriptions))
    missed_df = find_missed_technologies(
        postings_df.repartition(1),
        tags_df,
        skip_words_df,
        TechDictionary.build(tags_df, skip_words_df),
    )
    assert collect_sorted_values(missed_df, "row_id", "term") == [(2, "go")]


def test_masked_term_is_inferred_with_precision_above_base_rate(spark, sample_dir):
    master_df = load(spark, sample_dir, "master_postings")
    dictionary = load_dictionary(spark, sample_dir)
    is_holdout = col("row_id") % 10 == 0
    stacks = dict(
        collect_sorted_values(
            dictionary.extract(master_df.filter(is_holdout)), "row_id", "technologies"
        )
    )
    actual_ids = {row_id for row_id, stack in stacks.items() if "sql" in (stack or [])}
    masked_description = when(
        is_holdout, regexp_replace("description", r"(?i)\bsql\b", "")
    ).otherwise(col("description"))
    vocabulary_dfs = (
        load(spark, sample_dir, name) for name in ("tech_tags", "skip_words")
    )

    missed_df = find_missed_technologies(
        master_df.withColumn("description", masked_description),
        *vocabulary_dfs,
        dictionary,
    )

    predicted_ids = set(
        collect_sorted_values(
            missed_df.filter(is_holdout & (col("term") == "sql")), "row_id"
        )
    )
    assert len(predicted_ids) >= 10
    assert len(predicted_ids & actual_ids) / len(predicted_ids) >= 1.25 * len(
        actual_ids
    ) / len(stacks)
