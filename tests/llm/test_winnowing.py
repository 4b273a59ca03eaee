import random

import pytest
from pyspark.sql.functions import col

from hiremill.llm import winnowing
from hiremill.sources.tables import create_literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
    words,
)


def rotate_left(value: int, bits: int) -> int:
    value %= 2**64
    return (value << bits | value >> (64 - bits)) % 2**64


def create_arrays_df(spark, arrays):
    return create_literal_table(
        spark, [(values,) for values in arrays], "values array<long>"
    )


@pytest.mark.parametrize("gram", [1, 2, 5, 7])
def test_rolling_hashes_match_incremental_computation(spark, gram):
    rng = random.Random(gram)
    tokens = [rng.randrange(-(2**63), 2**63) for _ in range(30)]
    rolling_hash, expected = 0, []
    for i, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token % 2**64
            ^ (rotate_left(tokens[i - gram], gram) if i >= gram else 0)
        )
        expected.append(rolling_hash)
    actual = (
        create_arrays_df(spark, [tokens])
        .select(winnowing.rolling_hashes(col("values"), gram))
        .first()[0]
    )
    assert [value % 2**64 for value in actual] == expected[gram - 1 :]


@pytest.mark.parametrize("window", [1, 3, 8])
def test_each_window_selects_its_rightmost_minimum(spark, window):
    rng = random.Random(window)
    arrays = [
        [rng.randrange(-2, 2) << 40 for _ in range(size)]
        for size in (0, 1, 2, 7, 8, 9, 60)
    ]
    for values, actual in (
        create_arrays_df(spark, arrays)
        .select("*", winnowing.window_minima(col("values"), window))
        .collect()
    ):
        starts = range(max(len(values) - window + 1, bool(values)))
        windows = (range(start, min(start + window, len(values))) for start in starts)
        assert actual == [
            min(reversed(indices), key=values.__getitem__) for indices in windows
        ]


def test_locates_passages_at_guarantee_threshold_and_ignores_short_ones(spark):
    rng, rows = random.Random(1), []
    for length in [12, 4] * 100:
        passage, offsets = words(rng, length), (rng.randrange(30), rng.randrange(30))
        left, right = (
            [f"{side}{i}" for i in range(count)]
            for side, count in zip("lr", offsets, strict=True)
        )
        rows.append(
            (
                length,
                *offsets,
                " ".join(left + passage + left),
                "\n".join(right + passage + right).upper(),
            )
        )
    pairs_df = create_literal_table(
        spark,
        rows,
        "length int, left_start int, right_start int, left string, right string",
    )
    fingerprints_df = pairs_df.withColumns(
        {side: winnowing.fingerprint(col(side)) for side in ("left", "right")}
    )
    for row in fingerprints_df.withColumn(
        "found", winnowing.matching_positions(col("left"), col("right"))
    ).collect():
        assert bool(row.found) == (row.length == 12)
        assert all(
            0 <= left - row.left_start == right - row.right_start <= 7
            for left, right in row.found
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    tokens = words(rng, 800)
    other_tokens = words(rng, 800)
    variants = [tokens, tokens[:600] + other_tokens[:200], other_tokens, []]
    rows = [(" ".join(tokens), " ".join(variant)) for variant in variants] + [
        (None, " ")
    ]
    pairs_df = create_literal_table(spark, rows, "left string, right string")
    similarity = winnowing.jaccard_similarity(
        *(winnowing.fingerprint(col(side)) for side in pairs_df.columns)
    )
    assert [row[0] for row in pairs_df.select(similarity).collect()] == [
        1,
        pytest.approx(0.6, abs=0.06),
        0,
        0,
        1,
    ]


def test_fingerprints_full_text_of_edge_case_rows_without_python_udf_or_shuffle(spark):
    result = winnowing.with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)
    rows = result.select(
        "doc_id",
        "fingerprint.position",
        winnowing.format_fingerprint(col("fingerprint")),
    ).collect()
    positions_by_doc = {doc_id: positions for doc_id, positions, _ in rows}
    assert [positions_by_doc[doc_id] for doc_id in (9000, 9001, 9002, 9003)] == [
        [],
        [],
        [],
        [0],
    ]
    assert positions_by_doc[9004][-1] >= 90_000 - 12
    assert len({fingerprint for doc_id, _, fingerprint in rows if doc_id == 9005}) == 1
    assert_conflicting_columns_preserved(result)
    assert winnowing.with_fingerprints(create_documents_df(spark, [])).collect() == []
