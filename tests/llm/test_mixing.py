import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hiremill.llm import mixing, queries
from hiremill.llm.pfair import PfairScheduler, Timetable
from hiremill.session import SHUFFLE_PARTITIONS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, collect_sorted_values


def create_corpus_df(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return create_documents_df(
        spark, [(i, f"text {i}", source) for i, source in enumerate(sources)]
    )


def assert_proportional_mix(sources, weights):
    counts = Counter()
    total_weight = sum(weights.values())
    for prefix_length, source in enumerate(sources, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - Fraction(prefix_length * weight, total_weight)) < 1
            for name, weight in weights.items()
        )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=7))
def test_schedules_blocks_between_release_and_deadline_with_lag_below_one(quotas):
    schedule = list(PfairScheduler(quotas).fill(0, sum(quotas)))
    block_counts = Counter()
    for slot, source in enumerate(schedule):
        stride = Fraction(sum(quotas), quotas[source])
        assert (
            math.floor(block_counts[source] * stride)
            <= slot
            < math.ceil((block_counts[source] + 1) * stride)
        )
        block_counts[source] += 1
    assert_proportional_mix(schedule, dict(enumerate(quotas)))


@given(
    st.lists(st.integers(1, 3) | st.integers(1, 90), min_size=1, max_size=12), st.data()
)
def test_independently_scheduled_segments_match_single_pass(quotas, data):
    scheduler = PfairScheduler(quotas)
    bounds = sorted(
        data.draw(st.sets(st.integers(0, scheduler.period))) | {0, scheduler.period}
    )
    timetable = Timetable.chain(
        scheduler, bounds, [scheduler.outline(*segment) for segment in pairwise(bounds)]
    )
    schedule = list(scheduler.fill(0, 3 * scheduler.period))
    assert [
        source for i in range(len(bounds) - 1) for source in timetable.sources_in(i)
    ] * 3 == schedule
    slot = data.draw(st.integers(0, len(schedule)))
    block_counts = [schedule[:slot].count(source) for source in range(len(quotas))]
    assert timetable.blocks_before(slot) == block_counts
    assert timetable.first_gap(block_counts) == slot


def test_reduces_weights_to_smallest_integers_within_max_sum():
    assert mixing.to_integer_weights({"b": 0.3, None: 0.2, "a": 0.5, "c": 0}) == {
        "a": 5,
        "b": 3,
        None: 2,
    }
    assert (
        sum(mixing.to_integer_weights({"a": 2**0.5, "b": 1, "c": 1e-8}).values())
        <= mixing.MAX_WEIGHT_SUM
    )
    with pytest.raises(ValueError, match="negative"):
        mixing.to_integer_weights({"a": -1})


def test_mix_follows_weights_until_a_source_is_exhausted(spark, tiny_limits):
    weights = {"hot": 5, "books": 3, None: 2}
    docs_df = create_corpus_df(
        spark, {"hot": 900, "books": 121, None: 200, "unlisted": 5}
    )
    rows = mixing.schedule_sources(docs_df, weights, block_rows=4).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1226))
    assert {
        (row.weight, row.slot, row.in_mix) for row in rows if row.source == "unlisted"
    } == {(0, None, False)}
    assert all(row.release <= row.slot < row.deadline for row in rows if row.weight)
    block_sizes = Counter((row.slot, row.source) for row in rows if row.in_mix)
    assert [slot for slot, _ in sorted(block_sizes)] == list(range(len(block_sizes)))
    assert Counter(block_sizes.values()) == {4: len(block_sizes) - 1, 1: 1}
    assert all(row.in_mix for row in rows if row.source == "books")
    assert_proportional_mix([source for _, source in sorted(block_sizes)], weights)


def test_fixed_length_mix_oversamples_small_sources_in_slot_order(spark):
    docs_df = create_corpus_df(spark, {"large": 300, "small": 7})
    weights = {"large": 3, "small": 1}
    rows = mixing.mix_sources(docs_df, weights, slots=100).collect()
    assert len(rows) == 100
    assert_proportional_mix([row.source for row in rows], weights)
    assert set(
        Counter(row.doc_id for row in rows if row.source == "small").values()
    ) == {3, 4}
    with settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert (
            mixing.mix_sources(docs_df.repartition(5), weights, slots=100).collect()
            == rows
        )


def test_temperature_weights_downsample_only_large_sources(spark):
    docs_df = create_corpus_df(
        spark, {"hot": 400, "a": 50, "b": 30, None: 19, "tiny": 1}
    )
    weights = mixing.temperature_weights(docs_df)
    assert weights == {"hot": 200, "a": 50, "b": 30, None: 19, "tiny": 1}
    # The next period starts with two slots for the large source, then stops because the other sources are exhausted.
    assert Counter(
        collect_sorted_values(mixing.mix_sources(docs_df, weights), "source")
    ) == weights | {"hot": 202}


def test_large_mix_includes_single_row_source(spark):
    source_expr = "CASE WHEN id = 0 THEN 'lone' WHEN id < 38 THEN 'rare' WHEN id % 3 = 0 THEN 'books' ELSE 'hot' END"
    docs_df = spark.range(300_001).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )
    weights = mixing.temperature_weights(docs_df, temperature=1)
    assert (weights["lone"], weights["rare"]) == (1, 37)
    mixed_df = mixing.mix_sources(docs_df, weights)
    source_names = sorted(weights)
    assert get_executed_plan(mixed_df).count("- Exchange") == 2
    expected_schedule = PfairScheduler([weights[name] for name in source_names]).fill(
        0, 300_001
    )
    assert mixed_df.toArrow()["source"].to_pylist() == [
        source_names[i] for i in expected_schedule
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    mixed_df = mixing.mix_sources(
        docs_df, mixing.temperature_weights(docs_df, temperature=1)
    )
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), make_edge_case_rows())
    assert_conflicting_columns_preserved(mixed_df)
    empty_df = create_documents_df(spark, [])
    assert (
        mixing.mix_sources(empty_df, mixing.temperature_weights(empty_df)).collect()
        == []
    )
    assert mixing.mix_sources(empty_df, {"web": 1}, slots=5).collect() == []
    assert_same_rows(
        mixing.schedule_sources(docs_df, {}).select("slot", "in_mix"),
        [(None, False)] * len(make_edge_case_rows()),
    )
    with pytest.raises(ValueError, match="misspelt"):
        mixing.mix_sources(docs_df, {"web": 1, "misspelt": 1})


def test_sample_corpus_is_scheduled_proportionally(spark, sample_dir):
    rows = sorted(
        queries.source_mix(spark, sample_dir).collect(), key=lambda row: row.slot
    )
    assert [row.slot for row in rows if row.in_mix] == list(range(1000))
    assert_proportional_mix(
        [row.source for row in rows], Counter(row.source for row in rows)
    )
