"""Find long substrings shared by multiple token streams using a suffix array."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative `tokens` by their first `depth` tokens, using prefix doubling.

    Returns the start positions in sorted order, with ties broken by position, and the corresponding ranks.
    Adjacent suffixes have the same rank if and only if their longest common prefix is at least `depth`.
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 2)
        keys[: max(len(keys) - step, 0)] += ranks[step:] + 1
        prefix_length += step
        order = keys.argsort(kind="stable" if prefix_length == depth else None)
        sorted_ranks = np.cumsum(np.diff(keys[order], prepend=-1) != 0) - 1
        if prefix_length == depth:
            return order, sorted_ranks
        ranks[order] = sorted_ranks


def max_shared_stream_counts(
    tokens: np.ndarray,
    stream_lengths: np.ndarray,
    min_tokens: int,
    count_overrides: np.ndarray | None = None,
) -> np.ndarray:
    """For each token, return the maximum number of streams sharing a covering substring of at least `min_tokens`.

    `tokens` holds the concatenated streams. A token not covered by any shared substring gets 1. A positive
    entry in `count_overrides` replaces the count for the substring starting at that position with a count
    precomputed over a larger set of streams.
    """
    ends = np.cumsum(stream_lengths)
    # Append a unique sentinel to each stream so that matches cannot cross stream boundaries.
    delimited = np.insert(
        tokens.astype(np.int64),
        ends,
        tokens.max(initial=0) + 1 + np.arange(len(stream_lengths)),
    )
    order, ranks = suffix_array(delimited, min_tokens)
    stream_ids = np.repeat(np.arange(len(stream_lengths)), stream_lengths + 1)[order]
    is_first_in_stream = (np.diff(ranks, prepend=-1) != 0) | (
        np.diff(stream_ids, prepend=-1) != 0
    )
    counts_by_start = np.empty(len(delimited), np.int64)
    counts_by_start[order] = np.bincount(ranks[is_first_in_stream])[ranks]
    if count_overrides is not None:
        count_overrides = np.insert(count_overrides, ends, 0)
        counts_by_start = np.where(
            count_overrides > 0, count_overrides, counts_by_start
        )
    max_counts = counts_by_start.copy()
    for offset in range(1, min_tokens):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return np.delete(max_counts, ends + np.arange(len(stream_lengths)))
