"""Deduplicate runs of lines across a corpus, using only DataFrame operations.

Each document's line hashes are winnowed, so every qualifying run has a fingerprint at the same offset in
all of its copies. Duplicate fingerprints are expanded in both directions into candidate runs, and any run
that matches an earlier one is removed. Overlapping candidates combine to cover runs of any length.

Each candidate is compared only with its earliest occurrence, never pairwise, so a passage that appears in a
third of all documents costs no more than any other text of the same total size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hiremill.llm.columns import (
    DOCUMENT_KEY,
    pack_with_document_key,
    let,
    total,
    unpack_rows,
)
from hiremill.llm.winnowing import window_minima
from hiremill.operators.joins import measured, salted_join
from hiremill.sources.workspace import materialise

MIN_LINES = 3
MIN_WORDS = 50


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return all rows, with duplicate runs of lines removed from `text` and listed in `removed_lines`.

    A run qualifies if it has at least `min_lines` lines or `min_words` words. The first occurrence in the
    lowest doc_id is kept. Lines are numbered from 0 and compared by a 64-bit hash, ignoring leading and
    trailing whitespace. Blank lines are not counted, do not break a run and are never removed.

    Null text stays null, and a document that loses every line is kept with empty text. A null doc_id sorts
    first. Rows with the same doc_id and text are treated as one document and get the same result; different
    texts with the same doc_id are ordered by hash. Texts are never truncated, and empty input gives empty
    output. Other columns pass through unchanged, including nulls, but an existing `removed_lines` is replaced.
    """
    rows = pack_with_document_key(docs)
    winnowed = let(
        _non_blank_lines(col("row.text")),
        lambda lines: _fingerprints(lines, min_lines, min_words),
    )
    fingerprints = materialise(rows.select(*DOCUMENT_KEY, inline(winnowed)))
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    )
    matched = salted_join(
        fingerprints, duplicate_hashes, ["hash"], DOCUMENT_KEY, "left_semi"
    )
    runs = materialise(
        matched.select(*DOCUMENT_KEY, inline(_expand_fingerprint(min_lines, min_words)))
    )

    position = struct(*DOCUMENT_KEY, col("numbers")[0].alias("line"))
    run_stats = runs.groupBy("run").agg(
        F.min(position).alias("earliest"), count("*").alias("copies")
    )
    duplicate_runs = salted_join(
        runs, run_stats.filter("copies > 1"), ["run"], DOCUMENT_KEY, "inner"
    )
    duplicate_lines = duplicate_runs.filter(position > col("earliest")).select(
        *DOCUMENT_KEY, explode("numbers").alias("number")
    )
    removals = measured(
        duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set("number")).alias("removed")
        )
    )

    text = col("row.text")
    removed = col("removed")
    return unpack_rows(
        removals.look_up(rows, DOCUMENT_KEY, DOCUMENT_KEY),
        text=when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        removed_lines=coalesce(removed, array()),
    )


def _non_blank_lines(text: Column) -> Column:
    """Return a (number, hash, words) struct for each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(btrim(line, lit(" \t\v\f\r")))
        word_count = regexp_count(line, lit(r"\S+"))
        return struct(
            line_number.alias("number"),
            line_hash.alias("hash"),
            word_count.alias("words"),
        )

    lines = transform(split(coalesce(text, lit("")), "\n"), to_line_struct)
    return F.filter(lines, lambda line: line["words"] > 0)


def _fingerprints(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return the minimum-hash line of every minimal qualifying run.

    Each fingerprint holds the line's `hash`, its context lines in `around` and its `offset` within them.
    """

    def minima_with_enough_words(length: int) -> Column:
        minima = window_minima(lines["hash"], length)
        return F.filter(
            minima,
            lambda _, start: total(F.slice(lines, start + 1, length)["words"])
            >= min_words,
        )

    def to_fingerprint(position: Column) -> Column:
        offset = least(position, lit(min_lines - 1))
        context = F.slice(lines, position - offset + 1, offset + min_lines)
        return struct(
            lines[position]["hash"].alias("hash"),
            context.alias("around"),
            offset.alias("offset"),
        )

    positions = concat(
        window_minima(lines["hash"], min_lines),
        *map(minima_with_enough_words, range(1, min_lines))
    )
    return transform(array_distinct(positions), to_fingerprint)


def _expand_fingerprint(min_lines: int, min_words: int) -> Column:
    """Expand a fingerprint in both directions into qualifying runs, each with its hash and line `numbers`."""

    def slice_run(lines_before: int, length: int) -> Column:
        start = col("offset") - lines_before
        return when(
            (start >= 0) & (start + length <= size("around")),
            F.slice("around", start + 1, length),
        )

    candidates = array(
        *(
            slice_run(lines_before, length)
            for length in range(1, min_lines + 1)
            for lines_before in range(length)
        )
    )
    qualifying_runs = F.filter(
        candidates,
        lambda run: (array_size(run) == min_lines) | (total(run["words"]) >= min_words),
    )
    return transform(
        qualifying_runs,
        lambda run: struct(
            xxhash64(run["hash"], run["words"]).alias("run"),
            run["number"].alias("numbers"),
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return transform(remaining_indices, lambda index: lines[index])

    return array_join(let(split(text, "\n"), remaining_lines), "\n")
