"""Allow or block pages by host and path without joining them to the rules.

Each URL expands to a few lookup keys: every domain suffix combined with every path prefix. The rules are stored
in a Bloom filter cascade built over all keys in the corpus, so lookups of those keys have no false positives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    from_json,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hiremill.llm.bloom_cascade import BloomCascade
from hiremill.llm.columns import pack_rows, unpack_rows
from hiremill.operators.joins import SizedTable, measured
from hiremill.sources.workspace import materialise

# Bounds the broadcast size: the cascades use under 12 bytes per rule, regardless of the corpus.
MAX_RULES_PER_PASS = 4_000_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = MAX_RULES_PER_PASS,
) -> DataFrame:
    """Add each URL's `host` and `path`, the best-matching `rule`, and the resulting `verdict`.

    `rules` has columns verdict (allow or block), host and path. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest match wins, with ties going to the longer host.
    If no rule matches, as with a null or malformed URL, `rule` is null and the verdict is `default`.

    A null rule path is treated as empty, and a rule listed with both verdicts blocks. Rules with no host or
    an unknown verdict are ignored. Each additional `rules_per_pass` rules require another pass over the pages.

    Long URLs and duplicate rows are handled like any others, and empty input returns an empty DataFrame. The four
    output columns overwrite existing columns of the same name; all others are preserved, including nulls.
    """
    spark = pages.sparkSession
    valid_rules = _prepare_rules(rules)
    num_passes = max(1, math.ceil(valid_rules.count / rules_per_pass))
    no_match = lit(None).cast(
        "struct<length: int, host_length: int, rule: string, blocks: boolean>"
    )
    rows = pack_rows(
        pages, host=url_host(col("url")), path=url_path(col("url")), best=no_match
    )
    for pass_index in range(num_passes):
        pass_rules = valid_rules.rows.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        )
        rows = (materialise(rows) if pass_index else rows).withColumn(
            "keys", _rule_lookup_keys(pass_rules)
        )
        rule_cascade = BloomCascade.build(
            pass_rules, rows.select(explode("keys").alias("key"))
        )
        block_cascade = BloomCascade.build(pass_rules.filter("blocks"), pass_rules)
        rows = (
            rows.withColumn("listed", rule_cascade.contains(spark, col("keys")))
            .withColumn("keys", F.filter("keys", lambda _, index: col("listed")[index]))
            .withColumn("blocking", block_cascade.contains(spark, col("keys")))
            .withColumn(
                "best",
                greatest(
                    "best", array_max(zip_with("keys", "blocking", _rule_priority))
                ),
            )
            .drop("keys", "listed", "blocking")
        )
    verdict = (
        when(col("best.blocks"), "block")
        .when(col("best").isNotNull(), "allow")
        .otherwise(default)
    )
    return unpack_rows(
        rows, host=col("host"), path=col("path"), rule=col("best.rule"), verdict=verdict
    )


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows that `apply_url_rules` allows, unchanged."""
    return unpack_rows(
        apply_url_rules(pack_rows(pages, url=col("url")), rules, default).filter(
            "verdict = 'allow'"
        )
    )


def _prepare_rules(rules: DataFrame) -> SizedTable:
    """Drop rules that can never match and deduplicate the rest into (key, labels, path_length, blocks) rows."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        col("verdict").isin("allow", "block")
        & host.rlike("^[^/]+$")
        & path.rlike(r"^(/|\z)")
    )
    size_columns = (
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    by_key = valid_rules.groupBy(concat(host, path).alias("key"), *size_columns)
    return measured(by_key.agg(bool_or(col("verdict") == "block").alias("blocks")))


def _rule_lookup_keys(rules: DataFrame) -> Column:
    """Build a row's lookup keys, limited to the domain label counts and path lengths that occur in `rules`."""
    label_counts, path_lengths = rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    counts, lengths = (
        from_json(lit(str(sorted(values))), "array<int>")
        for values in (label_counts, path_lengths)
    )
    domains = transform(
        counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    prefix_lengths = F.filter(lengths, lambda length: length <= F.length("path"))

    def append_path_prefixes(domain: Column) -> Column:
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    return flatten(transform(array_distinct(domains), append_path_prefixes))


def _rule_priority(rule: Column, blocks: Column) -> Column:
    host_length = F.length(substring_index(rule, "/", 1)).alias("host_length")
    return struct(
        F.length(rule).alias("length"),
        host_length,
        rule.alias("rule"),
        blocks.alias("blocks"),
    )
