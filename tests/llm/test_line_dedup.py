import random

import pytest

from hiremill.llm import queries
from hiremill.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_values


def remove_repeats_brute_force(rows, min_lines=3, min_words=50):
    """Remove previously seen spans of up to `2 * min_lines` non-blank lines that reach `min_lines` or `min_words`."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + 2 * min_lines, len(nonblank_indices)) + 1
            ):
                span = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                if (
                    len(span) >= min_lines
                    or sum(len(line.split()) for line in span) >= min_words
                ):
                    removed.update(nonblank_indices[start:end] if span in seen else ())
                    seen.add(span)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def test_deduplicates_long_spans_and_keeps_short_repeats(spark):
    passage = generate_prose(random.Random(1), 50)
    texts = [
        f"a\nb\nc\nd\n{passage}\nz",
        "x\n b\r\n\nc\nd\ny",
        "a\nb\nq",
        f"own\n{passage}\nz\nend",
    ]
    texts.append("k\nl\nm\nk\nl\nm")
    result = drop_repeated_lines(
        create_documents_df(spark, [*enumerate(texts), (5, texts[0])])
    )
    expected = [texts[0], "x\n\ny", texts[2], "own\nend", "k\nl\nm", ""]
    assert collect_sorted_values(result, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 7), (5, 12)])
def test_frequently_repeated_lines_match_brute_force(
    spark, request, min_lines, min_words
):
    if min_lines == 3:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(min_lines)
    lines = ["", "hot", "hot", "hot", "two words", "one two three four five", *"abcdef"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in range(150)]
    result = drop_repeated_lines(create_documents_df(spark, rows), min_lines, min_words)
    assert_same_rows(
        result.drop("source"), remove_repeats_brute_force(rows, min_lines, min_words)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "p\nq\nr", None),
        (1, "p\nq\nr\ns", "web"),
        (1, "p\nq\nr\ns", "web"),
    ]
    rows.append((2, "same\n" * 20_000, "web"))
    result = drop_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [*rows[:-3], (1, "s", "web"), (1, "s", "web"), (2, "same\n", "web")]
    assert_same_rows(result.select("doc_id", "text", "source"), expected)
    assert_conflicting_columns_preserved(result)
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = remove_repeats_brute_force(
        (row["doc_id"], row["text"]) for row in records(sample_dir, "documents")
    )
    expected_with_counts = [
        (doc_id, text, len(removed)) for doc_id, text, removed in expected
    ]
    assert_same_rows(
        queries.deduplicated_lines(spark, sample_dir), expected_with_counts
    )
