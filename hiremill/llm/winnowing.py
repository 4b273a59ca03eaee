"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as Spark expressions.

Every n-gram of `ngram_size` tokens is hashed, and the minimum of each sliding window of `window_size` hashes is
kept with its position. Two texts that share `ngram_size + window_size - 1` consecutive tokens are guaranteed to
share a fingerprint within that passage, and matches shorter than `ngram_size` tokens are never reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hiremill.llm.columns import let

TOKENS_PER_GRAM = 5
GRAMS_PER_WINDOW = 8

# Split on whitespace. Scripts written without spaces yield one token per ideograph or kana, or per 32 characters.
_TOKEN_PATTERN = r"[^\s\u2E80-\u9FFF]{1,32}|[\u2E80-\u9FFF]"

_POSITION_MASK = (1 << 31) - 1


def _zip_with_offset(left: Column, right: Column, offset: int, combine) -> Column:
    """Combine `left[i]` with `right[i + offset]`, or with null if that index is out of bounds."""
    return zip_with(left, F.slice(right, offset + 1, size(right)), combine)


def _drop_partial_windows(values: Column, width: int) -> Column:
    """Drop trailing values whose window of `width` extends past the end, always keeping the first value."""
    return let(
        values, lambda arr: F.slice(arr, 1, greatest(size(arr) - (width - 1), lit(1)))
    )


def rolling_hashes(token_hashes: Column, ngram_size: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of each n-gram. Fewer than `ngram_size` tokens form one n-gram.

    Extending a hash by n tokens rotates it by n bits. This lets all positions be updated together, doubling
    the n-gram length in each pass over the array.
    """

    def extend_hashes(
        prefixes: Column, prefix_length: int, suffixes: Column, bits: int
    ) -> Column:
        def rotate_xor(prefix: Column, suffix: Column) -> Column:
            rotated = shiftleft(prefix, bits).bitwiseOR(
                shiftrightunsigned(prefix, 64 - bits)
            )
            return rotated.bitwiseXOR(coalesce(suffix, lit(0)))

        return _zip_with_offset(prefixes, suffixes, prefix_length, rotate_xor)

    def hash_ngrams(tokens: Column, length: int) -> Column:
        if length == 1:
            return tokens
        if length % 2:
            return extend_hashes(hash_ngrams(tokens, length - 1), length - 1, tokens, 1)
        return let(
            hash_ngrams(tokens, length // 2),
            lambda half: extend_hashes(half, length // 2, half, length // 2),
        )

    return _drop_partial_windows(
        let(token_hashes, lambda tokens: hash_ngrams(tokens, ngram_size)), ngram_size
    )


def window_minima(hashes: Column, window_size: int) -> Column:
    """Return the 0-based position of the minimum hash in each sliding window, taking the rightmost on ties.

    Fewer than `window_size` hashes form one window. Hashes are compared by their upper 33 bits, because the
    lower 31 are overwritten with the inverted position so that a plain minimum also breaks ties.
    """

    def sliding_min(width: int) -> Column:
        if width == 1:
            return transform(
                hashes,
                lambda value, position: value.bitwiseOR(_POSITION_MASK) - position,
            )
        half_minima = sliding_min(width - width // 2)
        return let(
            half_minima,
            lambda arr: _zip_with_offset(
                arr, arr, width // 2, lambda a, b: least(a, b)
            ),
        )

    minima = _drop_partial_windows(sliding_min(window_size), window_size)
    return transform(
        minima, lambda key: bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
    )


def fingerprint(
    text: Column, ngram_size: int = TOKENS_PER_GRAM, window_size: int = GRAMS_PER_WINDOW
) -> Column:
    """Return a text's selected (hash, position) entries, ordered by position (a 0-based token index).

    The result is insensitive to case and to the type or amount of whitespace. Null or blank text has an empty
    fingerprint, and any other text has at least one entry.
    """
    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_TOKEN_PATTERN), 0)

    def winnow(ngram_hashes: Column) -> Column:
        positions = array_distinct(window_minima(ngram_hashes, window_size))
        return transform(
            positions,
            lambda pos: struct(ngram_hashes[pos].alias("hash"), pos.alias("position")),
        )

    return let(
        rolling_hashes(transform(tokens, lambda token: xxhash64(token)), ngram_size),
        winnow,
    )


def with_fingerprints(
    docs: DataFrame,
    ngram_size: int = TOKENS_PER_GRAM,
    window_size: int = GRAMS_PER_WINDOW,
) -> DataFrame:
    """Add the `fingerprint` of each row's text. Rows are processed independently, so there is no shuffle.

    Texts are never truncated, identical texts get identical fingerprints, and null text gets an empty one.
    An existing `fingerprint` column is overwritten; all others are preserved, including nulls. Empty input
    returns an empty DataFrame.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(col("text"), ngram_size, window_size)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size, union_size = (
        size(set_op(left["hash"], right["hash"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return a sorted array with one (left, right) pair of positions per hash shared by both fingerprints."""

    def tag_with_side(entries: Column, side: int) -> Column:
        return transform(
            entries,
            lambda entry: struct(
                entry["hash"], lit(side).alias("side"), entry["position"]
            ),
        )

    def match_adjacent(entry: Column, next_entry: Column) -> Column:
        pair = struct(
            entry["position"].alias("left"), next_entry["position"].alias("right")
        )
        return when(
            (entry["hash"] == next_entry["hash"])
            & (entry["side"] < next_entry["side"]),
            pair,
        )

    sorted_entries = sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1)))
    return sort_array(
        array_compact(
            let(
                sorted_entries,
                lambda arr: _zip_with_offset(arr, arr, 1, match_adjacent),
            )
        )
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` entries, with hashes in hexadecimal."""
    formatted = transform(
        entries, lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"]))
    )
    return array_join(formatted, " ")
