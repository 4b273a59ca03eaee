"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from hiremill.sources.tables import create_literal_table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo ña ür".split()
_COMMON_WORDS = "the of and to a in".split()

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "hash",
    "text_hash",
    "bucket",
    "size",
    "node",
    "place",
    "group",
    "_slice",
    "a.b",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_words: int) -> str:
    tokens = [
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else word
        for word in words(rng, num_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return create_literal_table(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate row and an ID with two texts."""
    rng = random.Random(0)
    duplicate_row = (9005, generate_prose(rng, 30), "web")
    return [
        (9000, None, "web"),
        (9001, "", None),
        (9002, " \t\r\n\v\f ", "web"),
        (9003, "ÉA\x00b 😀 漢字", "web"),
        (9004, generate_prose(rng, 90_000), "books"),
        duplicate_row,
        duplicate_row,
        (9006, generate_prose(rng, 30), "web"),
        (9006, generate_prose(rng, 30), "web"),
        (None, generate_prose(rng, 30), "web"),
        (-(2**63), "x" * 70_000, "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        extra_columns | {"tags": create_map(lit("kind"), lit("unsortable"))}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    actual = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES), "tags.kind")
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (*(f"own {name}" for name in CONFLICTING_COLUMN_NAMES), "unsortable")
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
