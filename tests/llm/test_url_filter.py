import random

import pytest
from pyspark.sql.functions import array, col, lit

from hiremill.llm import queries
from hiremill.llm.bloom_cascade import BloomCascade
from hiremill.llm.url_filter import drop_blocked_urls, apply_url_rules
from hiremill.sources.tables import create_literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_values


def create_pages_df(spark, urls):
    return create_literal_table(
        spark, list(enumerate(urls)), "page_id long, url string"
    )


def create_rules_df(spark, rules):
    return create_literal_table(
        spark, rules, "verdict string, host string, path string"
    )


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(200_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(universe_df.filter("id % 50 = 0"), universe_df)
    assert len(cascade.levels) > 3 and cascade.size < 4000 * 3
    matched_df = universe_df.filter(cascade.contains(spark, array("key"))[0])
    assert collect_sorted_values(matched_df, "id") == list(range(0, 200_000, 50))


def test_applies_longest_matching_rule_without_join(spark):
    expected = {
        "https://WWW.Example.com/en/a?b/c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/#x": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://x.net/es/": (
            "example.com",
            "",
            None,
            "unlisted",
        ),
        "ftp://É.NET/es/\nx": ("É.net", "/es/\nx", "net/es/", "block"),
        "://net/es": ("net", "/es", None, "unlisted"),
        "example.com/en/": ("", "", None, "unlisted"),
        None: ("", "", None, "unlisted"),
    }
    verdicts_df = apply_url_rules(
        create_pages_df(spark, expected),
        create_rules_df(spark, queries.URL_RULES),
        default="unlisted",
    )
    assert_same_rows(
        verdicts_df.drop("page_id"), [(url, *rest) for url, rest in expected.items()]
    )
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


@pytest.mark.parametrize("rules_per_pass", [40, 1000])
def test_many_rules_match_brute_force_in_one_or_two_passes(spark, rules_per_pass):
    rng = random.Random(1)

    def generate_host_and_path():
        path = "/" + "".join(rng.choices("xy/", k=3))
        return (
            ".".join(rng.choices("abc", k=rng.randint(1, 4))),
            path[: rng.randrange(5)],
        )

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(70)
    }
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    pages_df = create_pages_df(
        spark, [f"http://{host}{path}" for host, path in url_parts]
    )
    rules_df = create_rules_df(
        spark, [(verdict, *rule) for rule, verdict in rules.items()]
    )
    verdicts_df = apply_url_rules(pages_df, rules_df, rules_per_pass=rules_per_pass)
    assert_same_rows(verdicts_df.select("page_id", "rule", "verdict"), expected)


def test_handles_edge_case_rules_and_rows(spark):
    rules = [
        ("block", "A.org", None),
        ("allow", "b.org", "/"),
        ("block", "b.org", "/"),
        ("block", None, "/"),
    ]
    rules += [(None, "c.org", "/"), ("block", "c.or", "g/"), ("block", "", "")]
    urls = [
        "http://a.org",
        "http://b.org/",
        *["http://c.org/"] * 2,
        "http://c.org/" + "x/" * 50_000,
        None,
        "",
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, urls)).withColumn(
        "verdict", lit("own")
    )
    allowed_df = drop_blocked_urls(pages_df, create_rules_df(spark, rules))
    assert allowed_df.columns == pages_df.columns
    assert collect_sorted_values(allowed_df, "page_id", "verdict") == [
        (page_id, "own") for page_id in range(2, 7)
    ]
    assert_conflicting_columns_preserved(allowed_df)


def test_empty_tables(spark):
    assert collect_sorted_values(
        apply_url_rules(
            create_pages_df(spark, ["http://a.org/"]), create_rules_df(spark, [])
        ),
        "verdict",
    ) == ["allow"]
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rules_df(spark, [("allow", "org", "/")])
        ).collect()
        == []
    )


def test_sample_pages_match_sql(spark, sample_dir):
    columns, expected = run_sql(sample_dir, queries.URL_VERDICTS_SQL)
    result = queries.url_verdicts(spark, sample_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
