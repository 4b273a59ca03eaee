import random
import re
from unittest import mock

import numpy as np
import pytest

from hiremill.llm import queries
from hiremill.llm.decontamination import (
    WindowIndex,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from hiremill.llm.words import TokenizedTexts
from hiremill.sources.tables import create_literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_values


def create_benchmark_df(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_overlap(text, items):
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    ngram_index: dict[tuple, set] = {}
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        for start in range(max(len(item_tokens) - 9, bool(item_tokens))):
            ngram_index.setdefault(tuple(item_tokens[start : start + 10]), set()).add(
                item_id
            )
    for ngram_size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(tokens) - ngram_size + 1):
            if item_ids := ngram_index.get(tuple(tokens[start : start + ngram_size])):
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.update(item_ids - {None})
    return len(tokens), len(matched_positions), sorted(map(str, matched_ids))


@pytest.mark.parametrize("index_text_bytes", [500, 1_000_000])
def test_contamination_matches_brute_force_in_single_and_multiple_passes(
    spark, index_text_bytes
):
    rng = random.Random(1)
    long_text, other_text, null_id_text = (generate_prose(rng, 30) for _ in range(3))
    items = [
        (2, long_text),
        (2, long_text),
        (10, f"{long_text} {other_text}"),
        (None, null_id_text),
    ]
    items += [(4, "Ñu-2 ok"), (5, "solo"), (6, None), (7, "?!")]
    short_fragments = " ".join(long_text.split()[:5]), " ".join(long_text.split()[5:14])
    reformatted_text = long_text.replace(" ", " -- ").replace("b", "B")
    texts = [
        f"{generate_prose(rng, 9)} {reformatted_text} end",
        *short_fragments,
        other_text,
        null_id_text + " solo " * 3,
    ]
    rows = [
        *enumerate([*texts, "Ñu 2, OK; ñu 2 ok", "solo", "solo", "solos"]),
        *make_edge_case_rows(),
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        index_text_bytes=index_text_bytes,
    )
    expected = [(row[0], *compute_expected_overlap(row[1], items)) for row in rows]
    assert [hits for _, _, hits, _ in expected[:9]] == [30, 0, 0, 30, 33, 3, 1, 1, 0]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_hash_collisions_do_not_cause_false_matches():
    with mock.patch.object(
        TokenizedTexts, "hashes", lambda self: np.zeros(self.bounds[-1], np.uint64)
    ):
        index = WindowIndex(["1", "2"], [b"a b c", b"x y"], window=2)
        [(start_positions, _, _)] = index.occurrences(TokenizedTexts([b"b a x y b c"]))
    assert start_positions.tolist() == [2, 4]


def test_removes_contaminated_spans_or_documents_and_preserves_clean_ones(spark):
    rows = [
        (1, "Día uno: RED fox, más; red  fox"),
        (2, "red hen"),
        (3, None),
        (4, "red fox"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = create_benchmark_df(spark, [(1, "red fox")])
    redacted_df = cut_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_values(redacted_df, "doc_id", "text") == [
        (1, "Día uno: , más; "),
        (2, "red hen"),
        (3, None),
        (4, ""),
    ]
    assert collect_sorted_values(filtered_df, "doc_id") == [2, 3]
    assert redacted_df.columns == filtered_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(filtered_df)
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_empty_tables(spark):
    assert collect_sorted_values(
        find_contamination(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [0]
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_sample_corpus_matches_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, queries.BENCHMARK_OVERLAP_SQL)
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert result_df.columns == columns and any(row[-1] for row in expected)
    assert_same_rows(result_df, expected)
