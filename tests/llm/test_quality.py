import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hiremill.llm import queries
from hiremill.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from hiremill.llm.text_statistics import STATISTIC_NAMES, text_statistics
from hiremill.sources.tables import create_literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_values


def generate_low_quality_text(rng: random.Random) -> str:
    """Prose that is deliberately corrupted for the test."""
    words = generate_prose(rng, rng.randint(30, 200)).split()
    return rng.choice(
        ["### ".join(words), " ".join(words[:3] * 40), "!! ".join(words).upper()]
    )


def create_labels_df(spark, rows):
    return create_literal_table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (
            i,
            (
                generate_prose(rng, rng.randint(30, 200))
                if i % 3
                else generate_low_quality_text(rng)
            ),
            int(i % 3 > 0),
        )
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels_df = create_labels_df(
        spark, [(doc_id, label) for doc_id, _, label in examples[:300]]
    )
    return fit_quality_model(
        create_documents_df(spark, [row[:2] for row in examples]), labels_df
    )


def test_classifies_unseen_texts_without_shuffle(spark, examples, model):
    filtered_df = drop_low_quality(
        create_documents_df(spark, [row[:2] for row in examples[300:]]), model
    )
    assert collect_sorted_values(filtered_df, "doc_id") == [
        doc_id for doc_id, _, label in examples[300:] if label
    ]
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_detects_low_quality_text_after_clean_prefix(spark, model):
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark,
        [
            (
                1,
                generate_prose(rng, 20)
                + " "
                + "### ".join(generate_prose(rng, 200).split()),
            )
        ],
    )
    assert collect_sorted_values(score_quality(docs_df, model), "predicted") == [0]


def test_aggregated_normal_equations_yield_ridge_solution(examples, model):
    features = model.features(
        text_statistics(pa.array([text for _, text, _ in examples[:300]]))
    )
    gradient = features.T @ (
        np.array([label for *_, label in examples[:300]]) - features @ model.weights
    )
    penalties = gradient[:-1] / model.weights[:-1]
    assert penalties == pytest.approx(
        np.full(len(penalties), np.median(penalties)), rel=1e-3
    )


def test_model_is_unchanged_with_non_broadcast_join_and_edge_case_labels(
    spark, examples, model, tiny_limits
):
    labels = [(doc_id, label) for doc_id, _, label in examples[:300]]
    labels += [*labels[:5], (None, 1), (350, None), (777, 1), (9000, 1), (9001, 0)]
    docs_df = create_documents_df(
        spark, [row[:2] for row in examples] + make_edge_case_rows()
    ).repartition(3)
    assert fit_quality_model(
        docs_df, create_labels_df(spark, labels)
    ).weights == pytest.approx(model.weights, abs=1e-6)


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        model,
    )
    scores = collect_sorted_values(scored_df, "doc_id", "score")
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (9000, 9001, 9002)] == [0, 0, 0]
    assert_conflicting_columns_preserved(scored_df)
    assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(
    spark, examples, labels, score
):
    docs_df = create_documents_df(spark, [row[:2] for row in examples[:6]])
    assert set(
        collect_sorted_values(
            score_quality(
                docs_df, fit_quality_model(docs_df, create_labels_df(spark, labels))
            ),
            "score",
        )
    ) == {score}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 20_000, seed=0)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).mean(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_pools_adjacent_violators_by_weight():
    scores, labels = fit_isotonic_curve(
        np.arange(4.0), np.array([0.1, 0.8, 0.4, 0.9]), np.array([5, 1, 3, 2])
    )
    assert scores == pytest.approx([0, 1.75, 3]) and labels == pytest.approx(
        [0.1, 0.5, 0.9]
    )


def test_text_statistics_match_known_values():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            text_statistics(pa.array(["go", "Go go go go\n#1 ready", None]))[1],
            strict=True,
        )
    )
    assert np.expm1(stats["words"]) == pytest.approx(6)
    expected_ratios = {
        "upper_case": 1 / 20,
        "symbols": 1 / 20,
        "stuttered_words": 3 / 6,
        "commonest_word": 4 / 6,
    }
    expected_ratios |= {
        "repeated_words": 3 / 6,
        "repeated_trigrams": 1 / 4,
        "words_starting_without_letter": 1 / 6,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored_rows = queries.document_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    labels = {row["doc_id"]: row["quality"] for row in records(sample_dir, "labels")}
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
