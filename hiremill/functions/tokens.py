"""Tokenise job descriptions.

Text is split on ASCII whitespace and the separators below, and trailing sentence punctuation is stripped,
so `c#`, `node.js`, `.net` and `scikit-learn` remain single tokens while `CI/CD` is split.

This is the library's hottest code path. It runs as vectorised Arrow kernels, which is about six
times as fast as Spark's regex functions, and it never explodes tokens into Spark rows.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

SEPARATORS = ',;:/()*"'
SENTENCE_MARKS = ".!?"

_SEPARATORS_TO_SPACES = bytes.maketrans(SEPARATORS.encode(), b" " * len(SEPARATORS))
_DELIMITER_PATTERN = rf"[ \t\n\v\f\r{SEPARATORS}]"

# These characters are interchangeable within a phrase.
_PHRASE_SEPARATORS = " /-"


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a batch's tokens as a flat array, with trailing punctuation intact, and each token's row index."""
    validity, offsets, data = texts.buffers()
    # The separators are ASCII, so byte-level replacement cannot corrupt a multi-byte UTF-8 character.
    normalised_data = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    texts = pa.Array.from_buffers(
        texts.type,
        len(texts),
        [validity, offsets, normalised_data],
        offset=texts.offset,
    )
    token_lists = pc.ascii_split_whitespace(texts)
    return token_lists.flatten(), pc.list_parent_indices(token_lists).to_numpy()


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    raw_tokens, row_ids = split_texts(texts)
    return pc.ascii_rtrim(raw_tokens, SENTENCE_MARKS), row_ids


def collect_word_sets(
    row_count: int, row_ids: np.ndarray, word_ids: np.ndarray, vocabulary: pa.Array
) -> pa.Array:
    """Group (row, word) index pairs into a list of distinct words per row, or null for a row with none."""
    vocabulary_size = max(len(vocabulary), 1)
    pair_keys = np.sort(row_ids * vocabulary_size + word_ids)
    row_ids, word_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocabulary_size
    )
    offsets = np.searchsorted(row_ids, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, vocabulary.take(word_ids), mask=pa.array(np.diff(offsets) == 0)
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str = "array<string>",
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF in the scan stage."""
    # Mark the UDF nondeterministic, or Catalyst inlines it into downstream filters and evaluates every text twice.
    return arrow_udf(kernel, result_type).asNondeterministic()(make_valid_utf8(text))


def is_phrase(term: str) -> bool:
    """Check whether a term contains a delimiter or hyphen and can therefore span multiple tokens."""
    return re.search(f"{_DELIMITER_PATTERN}|-", term) is not None


def _phrase_pattern(phrase: str) -> str | None:
    """Build a regex matching the phrase on token boundaries in lower-case text, or None if it can never match."""
    # A leading or trailing phrase separator can only match a hyphen, since the others never occur in a token.
    first, last = (
        "-" if character in _PHRASE_SEPARATORS else character
        for character in (phrase[0], phrase[-1])
    )
    if re.search(_DELIMITER_PATTERN, first + last) or last in SENTENCE_MARKS:
        return None
    inner = "".join(
        (
            f"[{_PHRASE_SEPARATORS}]"
            if character in _PHRASE_SEPARATORS
            else re.escape(character)
        )
        for character in phrase[1:-1]
    )
    return rf"(?:\A|{_DELIMITER_PATTERN}){re.escape(first)}{inner}{re.escape(last)}[{SENTENCE_MARKS}]*(?:{_DELIMITER_PATTERN}|\z)"


def _find_phrase_matches(
    texts: pa.Array, words: pa.Array, row_ids: np.ndarray, phrases: Mapping[int, str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row ids, term ids) for each phrase's matches. Only texts containing its prefix token are searched."""
    prefixes = {
        term_id: re.split(f"{_DELIMITER_PATTERN}|-", phrase)[0].rstrip(SENTENCE_MARKS)
        for term_id, phrase in phrases.items()
    }
    distinct_prefixes = sorted(set(prefixes.values()))
    encoded_words = words.dictionary_encode()
    word_prefixes = pc.list_element(
        pc.split_pattern(encoded_words.dictionary, "-", max_splits=1), 0
    )
    prefix_ids = pc.index_in(
        pc.ascii_rtrim(word_prefixes, SENTENCE_MARKS),
        pa.array(distinct_prefixes, texts.type),
    )
    prefix_ids = prefix_ids.fill_null(-1).to_numpy()[encoded_words.indices.to_numpy()]
    prefix_ids, row_ids, lower_texts = (
        prefix_ids[prefix_ids >= 0],
        row_ids[prefix_ids >= 0],
        pc.utf8_lower(texts),
    )
    for term_id, phrase in phrases.items():
        if pattern := _phrase_pattern(phrase):
            candidates = np.unique(
                row_ids[prefix_ids == distinct_prefixes.index(prefixes[term_id])]
            )
            matched_rows = candidates[
                pc.match_substring_regex(
                    lower_texts.take(candidates), pattern
                ).to_numpy(False)
            ]
            yield matched_rows, np.full(len(matched_rows), term_id)


def mentioned_terms(
    text: Column,
    terms: Collection[str],
    exact_case: Collection[str] = (),
    phrases: Collection[str] = (),
) -> Column:
    """Return the lower-case `terms` found in `text` as whole tokens, in code point order; null if none match.

    Matching is case-insensitive except for terms in `exact_case`. Terms in `phrases` may also span
    multiple tokens, with a single space, slash or hyphen treated as interchangeable.
    """
    sorted_terms = sorted(terms)
    ignore_case = np.array(
        [term not in exact_case for term in sorted_terms], dtype=bool
    )
    phrases_by_id = {
        term_id: term for term_id, term in enumerate(sorted_terms) if term in phrases
    }

    def match_terms(texts: pa.Array) -> pa.Array:
        vocabulary = pa.array(sorted_terms, texts.type)
        tokens, row_ids = _tokenise(texts)
        words = pc.utf8_lower(tokens)
        vocabulary_indices = pc.index_in(words, vocabulary)
        match_positions = pc.indices_nonzero(vocabulary_indices.is_valid()).to_numpy()
        term_ids = vocabulary_indices.take(match_positions).to_numpy()
        same_case = pc.equal(
            tokens.take(match_positions), vocabulary.take(term_ids)
        ).to_numpy(zero_copy_only=False)
        is_match = ignore_case[term_ids] | same_case
        matches = [(row_ids[match_positions[is_match]], term_ids[is_match])]
        if phrases_by_id:
            matches += _find_phrase_matches(texts, words, row_ids, phrases_by_id)
        return collect_word_sets(len(texts), *np.hstack(matches), vocabulary)

    return apply_text_kernel(match_terms, text)


def distinct_words(text: Column) -> Column:
    """Return the distinct lower-cased tokens of `text` in no particular order; null if it has none."""

    def list_words(texts: pa.Array) -> pa.Array:
        tokens, row_ids = _tokenise(texts)
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        words = pc.utf8_lower(tokens.filter(non_empty)).dictionary_encode()
        return collect_word_sets(
            len(texts), row_ids[non_empty], words.indices.to_numpy(), words.dictionary
        )

    return apply_text_kernel(list_words, text)
