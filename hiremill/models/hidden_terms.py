"""Detect technologies that a posting asks for but dictionary extraction misses."""

import re
from collections.abc import Iterator, Mapping
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    inline,
    lit,
    lower,
    stack,
    when,
)

from hiremill.analytics.stacks import term_cooccurrence
from hiremill.functions.tokens import (
    SENTENCE_MARKS,
    apply_text_kernel,
    collect_word_sets,
    split_texts,
)
from hiremill.operators.dedupe import dedupe_by_key
from hiremill.operators.dictionary import (
    ALWAYS_INCLUDED_TERMS,
    SHORT_TERM_LENGTH,
    TechDictionary,
)
from hiremill.operators.joins import lookup_join, union_by_name
from hiremill.sources.workspace import materialise

# Caps the size of the spelling map serialised with each task. Larger vocabularies take additional scans.
_SPELLINGS_PER_SCAN = 200_000

# Maximum token distance at which another technology disambiguates a short term, as in 'Go and Kubernetes'.
_NEIGHBOURHOOD = 2


def _normalize_spelling(word: str) -> str:
    """Strip separators so that 'node.js', 'node-js' and 'nodejs' compare equal.

    The first character is preserved to distinguish '.net' from 'net'.
    """
    return word[:1] + re.sub("[._-]", "", word[1:])


def _match_term(word: str, spelling_map: Mapping[str, str]) -> str | None:
    """The term that a word spells, perhaps before an ending ('python-based') or a version ('python3.12').

    A short term has to be the whole word: 'c-level' and 'go-live' name none.
    """
    for candidate in (word, word.rpartition("-")[0], word.rstrip("0123456789.")):
        term = spelling_map.get(_normalize_spelling(candidate))
        if term and (len(term) > SHORT_TERM_LENGTH or term == word):
            return term
    return None


def _iter_spelling_maps(
    tags: DataFrame, skip_words: DataFrame, dictionary: TechDictionary
) -> Iterator[dict[str, str]]:
    """Yield maps from normalised spelling to term, one per batch of tags.

    Every map includes the dictionary terms, which take precedence over less popular tags.
    """
    excluded_terms = skip_words.filter(
        ~col("word").isin(*ALWAYS_INCLUDED_TERMS)
    ).select(col("word").alias("term"))
    terms = tags.select(lower("name").alias("term"), "popularity").join(
        excluded_terms, "term", "left_anti"
    )
    term_iter = (
        row.term for row in terms.orderBy("popularity", desc("term")).toLocalIterator()
    )
    batches = iter(lambda: list(islice(term_iter, _SPELLINGS_PER_SCAN)), [])
    for batch in chain([next(batches, [])], batches):
        yield {
            _normalize_spelling(term): term
            for term in [*batch, *sorted(dictionary.terms)]
        }


def _match_spelling_variants(text: Column, spelling_map: Mapping[str, str]) -> Column:
    """Return the distinct (term, cue) matches in a text. Each distinct word is looked up once per batch."""

    def match_batch(texts: pa.Array) -> pa.Array:
        raw_tokens, text_ids = split_texts(texts)
        tokens = pc.ascii_rtrim(raw_tokens, SENTENCE_MARKS)
        words = pc.utf8_lower(tokens).dictionary_encode()
        word_ids = words.indices.to_numpy()
        terms = [
            _match_term(word, spelling_map) for word in words.dictionary.to_pylist()
        ]
        is_match = np.array([term is not None for term in terms], bool)[word_ids]
        is_ambiguous = np.array(
            [
                len(term or "") <= SHORT_TERM_LENGTH and (term or "").isalpha()
                for term in terms
            ],
            bool,
        )

        # The sentence count and the text id never decrease, so their sum identifies one sentence of one text.
        ends_sentence = (
            pc.binary_length(raw_tokens).to_numpy()
            > pc.binary_length(tokens).to_numpy()
        )
        sentence_ids = np.cumsum(ends_sentence) - ends_sentence + text_ids
        is_unambiguous_match = is_match & ~is_ambiguous[word_ids]
        has_context = is_unambiguous_match.copy()
        for distance in range(1, _NEIGHBOURHOOD + 1):
            same_sentence = sentence_ids[distance:] == sentence_ids[:-distance]
            has_context[distance:] |= same_sentence & is_unambiguous_match[:-distance]
            has_context[:-distance] |= same_sentence & is_unambiguous_match[distance:]

        matches = pa.StructArray.from_arrays(
            [pa.array(terms, texts.type), words.dictionary], ["term", "cue"]
        )
        return collect_word_sets(
            len(texts),
            text_ids[is_match & has_context],
            word_ids[is_match & has_context],
            matches,
        )

    return apply_text_kernel(
        match_batch, text, "array<struct<term: string, cue: string>>"
    )


def _infer_implied_terms(
    postings: DataFrame, min_confidence: float, min_lift: float, min_postings: int
) -> DataFrame:
    pairs = term_cooccurrence(postings).filter(
        (col("together") >= min_postings) & (col("lift") >= min_lift)
    )
    directed_pairs = stack(
        lit(2), "term_a", "term_b", "postings_a", "term_b", "term_a", "postings_b"
    )
    rules = pairs.select(
        directed_pairs.alias("cue", "term", "cue_postings"), "together"
    ).select("cue", "term", (col("together") / col("cue_postings")).alias("confidence"))
    cues = postings.select(
        "row_id", "technologies", explode("technologies").alias("cue")
    )
    confident_rules = materialise(rules.filter(col("confidence") >= min_confidence))
    return lookup_join(cues, confident_rules, ["cue"], ["row_id"], "inner").withColumn(
        "evidence", lit("implied")
    )


def find_missed_technologies(
    postings: DataFrame,
    tags: DataFrame,
    skip_words: DataFrame,
    dictionary: TechDictionary,
    min_confidence: float = 0.5,
    min_lift: float = 1.5,
    min_postings: int = 10,
) -> DataFrame:
    """Return one row (row_id, term, evidence, cue, confidence) per posting and technology that extraction misses.

    `evidence` describes how the `cue`, a word or term in the posting, indicates the technology:

    - 'variant': the cue is a spelling variant of a dictionary term, such as 'C#', 'NodeJS' or 'Python-based';
    - 'unlisted_tag': the cue is a tag too rare for the dictionary;
    - 'implied': an association rule applies; `confidence` is the share of postings with the cue that mention the term.

    'Go', 'R' and 'C' are ambiguous, so they match only near another technology in the same sentence.
    """

    def is_missed(term: Column) -> Column:
        return ~array_contains("technologies", term)

    description = col("description")
    extracted_df = postings.withColumn(
        "technologies", coalesce(dictionary.mentions(description), array())
    )
    scan_dfs = [
        materialise(
            extracted_df.withColumn(
                "clues", _match_spelling_variants(description, spelling_map)
            ).select(
                "row_id",
                "technologies",
                F.filter("clues", lambda match: is_missed(match["term"])).alias(
                    "clues"
                ),
            )
        )
        for spelling_map in _iter_spelling_maps(tags, skip_words, dictionary)
    ]
    evidence = when(col("term").isin(sorted(dictionary.terms)), "variant").otherwise(
        "unlisted_tag"
    )
    explicit_df = (
        union_by_name(scan_dfs)
        .select("row_id", inline("clues"))
        .withColumn("evidence", evidence)
    )
    implied_df = _infer_implied_terms(
        scan_dfs[0], min_confidence, min_lift, min_postings
    ).filter(is_missed(col("term")))
    candidates = union_by_name([explicit_df, implied_df]).select(
        "row_id", "term", "evidence", "cue", "confidence"
    )
    return dedupe_by_key(
        candidates, ["row_id", "term"], [desc_nulls_first("confidence"), "cue"]
    )
