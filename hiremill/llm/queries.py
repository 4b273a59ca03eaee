"""Predefined queries that run the corpus operators on a directory of tables, with equivalent DuckDB SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from hiremill.llm.decontamination import find_contamination
from hiremill.llm.html_extraction import extract_main_text
from hiremill.llm.line_dedup import drop_repeated_lines
from hiremill.llm.mixing import schedule_sources, temperature_weights
from hiremill.llm.near_dedup import near_duplicate_groups
from hiremill.llm.quality import fit_quality_model, score_quality
from hiremill.llm.sharding import save_shards, shuffle_into_shards
from hiremill.llm.url_filter import apply_url_rules
from hiremill.sources.tables import load, create_literal_table
from hiremill.sources.workspace import new_checkpoint_path

# Default URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels. A deterministic 20% of the documents is held out for evaluation."""
    return load(spark, data_dir, "labels").filter(~_is_held_out())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction and whether its label was held out."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping word count and matched benchmark items."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id AS item_id, words, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item_id, width, unnest([array_to_string(words[i:i + width - 1], ' ')
                                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
), doc_windows AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM doc_windows JOIN item_windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without long runs of previously seen lines, and the number of lines removed."""
    deduplicated = drop_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts, and return a manifest of the written rows."""
    shards = save_shards(
        shuffle_into_shards(load(spark, data_dir, "documents")),
        new_checkpoint_path(spark, "shards"),
    )
    text = coalesce("text", lit(""))
    return shards.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's release, deadline and slot in a temperature-sampled mix that downweights large sources."""
    docs = load(spark, data_dir, "documents")
    scheduled = schedule_sources(docs, temperature_weights(docs))
    return scheduled.select(
        "doc_id", "source", "weight", "block", "release", "deadline", "slot", "in_mix"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the character counts removed as repeated or markup-flagged boilerplate."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "repeated_chars", "marked_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. URLs that match no rule are allowed."""
    rules = create_literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules (verdict, host, path)
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""
