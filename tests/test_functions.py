"""Edge-case tests for column expressions. All malformed text here is synthetic test data."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, element_at, sort_array, transform, when

from hiremill.functions import csv_text, dates, paths
from hiremill.functions.list_text import from_list_text, to_list_text
from hiremill.functions.tokens import distinct_words, mentioned_terms
from hiremill.operators.dictionary import TechDictionary
from hiremill.sources.tables import create_literal_table
from tests import brute_force
from tests.support import settings


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, data_type="string"):
        df = create_literal_table(
            spark, list(enumerate(inputs)), f"no int, value {data_type}"
        )
        return [
            result
            for _, result in sorted(df.select("no", column_fn(col("value"))).collect())
        ]

    return evaluate


def test_iso_date_parses_only_valid_iso_dates(apply):
    invalid_dates = [
        "2026-02-30",
        "2026-2-1",
        "2026-02-01 10:00",
        "2026-02-01\n",
        "01/02/2026",
        "0000-01-01",
        "",
        None,
    ]
    assert apply(dates.iso_date, ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29),
        *[None] * len(invalid_dates),
    ]


def test_month_arithmetic_across_year_boundary():
    assert dates.previous_month(date(2026, 1, 31)) == date(2025, 12, 1)
    assert dates.next_month(date(2025, 12, 31)) == date(2026, 1, 1)
    assert dates.format_month_str(date(2026, 3, 9)) == "03-2026"


def test_phrases_match_on_token_boundaries(apply):
    extra_terms = ["CI/CD", "Power BI", "a.b, c", "-x-", "no end."]
    dictionary = TechDictionary(
        frozenset({"sql", "sql-server", "go"}), frozenset({"go"})
    ).with_phrases(extra_terms)
    expected = {
        "Git/CI/CD.": ["ci/cd"],
        "ci-cd y power/BI!?": ["ci/cd", "power bi"],
        "CI, CD; CI / CD; CI/CD-based; my-ci/cd; ci\ncd; ci. cd; Go": None,
        "(SQL Server)": ["sql", "sql-server"],
        "A.B, C": ["a.b, c"],
        "/x/ no end.": None,
        " -X- ": ["-x-"],
        None: None,
    }
    assert apply(dictionary.mentions, list(expected)) == list(expected.values())


def test_folders_above_returns_ancestor_directories(apply):
    actual = apply(paths.folders_above, ["a/logs/x.log", "/a//x.log", "x.log"])
    assert actual == [["a", "a/logs"], ["/a", "/a/"], []]


def test_run_time_requires_valid_date_and_time(apply):
    file_paths = [
        "29-03-2026/ofertas_it_02-30.csv",
        "31-04-2026/ofertas_it_05-00.csv",
        "01-04-2026/ofertas_it_05-60.csv",
    ]
    assert apply(paths.run_time, [f"n/scraps/{path}" for path in file_paths]) == [
        datetime(2026, 3, 29, 2, 30),
        None,
        None,
    ]


def test_terms_match_whole_tokens(apply):
    cases = {
        "Python and PYTHON, SQL": ["python", "sql"],
        "Go developer": None,
        "we go fast": ["go"],
        "C# / Node.js": ["node.js"],
        "**Python**?!": ["python"],
        "pythonic Python-based": None,
        "": None,
        None: None,
    }
    terms, short_terms = {"python", "sql", "go", "c#", "node.js"}, {"go", "c#"}
    assert apply(lambda text: mentioned_terms(text, terms, short_terms), cases) == list(
        cases.values()
    )


def test_matches_term_at_end_of_large_text(apply):
    assert apply(
        lambda text: mentioned_terms(text, {"sql"}), ["palabra. " * 500_000 + "SQL"]
    ) == [["sql"]]


def test_term_matching_agrees_with_python_reference_across_arrow_batches(spark, apply):
    rng = random.Random(3)
    fragments = [
        *'aAñÑ.!? ,;:/()*"\t\n\v\f\r\x1c\u00a0\u2003-',
        "go",
        "Go",
        "aña",
        "AÑA",
        "a.a",
        "🚀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) or None
        for _ in range(3000)
    ]
    terms = {"a", "go", "aña", "a.a", ".a"}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = apply(
            lambda text: mentioned_terms(text, terms, {"a", "go", ".a"}), texts
        )
    assert actual == [brute_force.mentions(text, terms) or None for text in texts]


def test_term_matching_handles_empty_vocabulary_and_invalid_utf8(apply):
    assert apply(lambda text: mentioned_terms(text, set()), ["SQL"]) == [None]
    assert apply(
        lambda raw: mentioned_terms(raw.cast("string"), {"sql"}),
        [b"\xff\xfe SQL"],
        "binary",
    ) == [["sql"]]


def test_distinct_words(apply):
    actual = apply(
        lambda text: sort_array(distinct_words(text)), ["B, b. Ñu/a ...", " ", None]
    )
    assert actual == [["a", "b", "ñu"], None, None]


def test_to_list_text_matches_legacy_export_format(apply):
    lists = [["aws", "sql"], ["España", "L'Horta"], [], None]
    assert apply(to_list_text, lists, "array<string>") == [
        "['aws', 'sql']",
        """['España', "L'Horta"]""",
        "[]",
        None,
    ]


def test_list_text_round_trip(apply):
    lists = [
        [
            "a', 'b",
            'say "hi"',
            "both ' and \"",
            "back\\slash\\",
            "two\r\nlines\x07",
            "",
            " 🚀 ",
        ]
    ]
    assert (
        apply(lambda items: from_list_text(to_list_text(items)), lists, "array<string>")
        == lists
    )


def test_from_list_text_returns_null_for_invalid_input(apply):
    texts = ["Remote", "['open", "{'a': 1}", "['a'] and more", "[a, b]", "", None]
    assert apply(from_list_text, texts) == [None] * len(texts)


def test_csv_splitting_agrees_with_standard_parser(apply):
    rng = random.Random(4)
    fragments = ['"', '"', ",", ",", "\n", "\r\n", "a", "ñ ", "\\"]
    texts = [
        "x," * 15 + "x\n" + "".join(rng.choices(fragments, k=rng.randrange(14)))
        for _ in range(3000)
    ]

    def parse_csv(text):
        records = csv_text.split_records(text)
        all_quotes_closed = ~csv_text.has_unclosed_quote(element_at(records, -1))
        return when(all_quotes_closed, transform(records, csv_text.split_cells))

    assert apply(parse_csv, texts) == [brute_force.split_csv(text) for text in texts]


def test_cell_with_many_escaped_quotes_does_not_overflow_stack(apply):
    assert apply(csv_text.split_cells, ['"' + 'a""' * 200_000 + '",b']) == [
        ['a"' * 200_000, "b"]
    ]
