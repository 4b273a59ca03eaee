"""Count the pages that share a substring across a host, even when its pages are partitioned into several groups.

Each group of pages builds its own suffix array and emits the prefixes of its suffixes. The lists are merged
by hash range, and the totals for prefixes found in multiple groups are sent back to those groups. Each group
then has the counts that one host-wide suffix array would give. Groups exchange prefixes as 64-bit hashes.

To reduce the shuffle, groups first request the cells (hash buckets) of the prefixes whose totals they need.
Prefixes in cells that no group of the host requested are skipped. If the groups need many prefixes, every
cell is requested and all prefixes are merged.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, least, lit, sequence

from hiremill.llm.html_blocks import Block
from hiremill.llm.suffix_array import max_shared_stream_counts
from hiremill.llm.words import (
    sizes_to_offsets,
    concat_ranges,
    count_distinct_by_group,
    window_hashes,
)
from hiremill.session import task_count

REQUIRED_CELLS_SCHEMA = "host string, groups long, cell short"
PREFIX_LISTS_SCHEMA = (
    "host string, group long, range long, prefixes array<long>, pages array<long>"
)

_NUM_CELLS = 1 << 14

# Maximum number of groups that one row of a host's cells is exploded into.
_FAN_OUT = 1024


class HostTotals(NamedTuple):
    """A host's `distinct_pages` count, with sorted `prefixes` and the number of `pages` containing each."""

    distinct_pages: int
    prefixes: np.ndarray = np.empty(0, np.uint64)
    pages: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of(cls, distinct_pages: int, prefix_lists: pa.Table) -> "HostTotals":
        """Build the totals from one group's rows of the `merge_prefix_counts` output."""
        prefixes, pages = _flatten_prefix_lists(prefix_lists)
        order = prefixes.argsort()
        return cls(distinct_pages, prefixes[order], pages[order])


class PageTokenStreams:
    """The concatenated tag and word tokens of distinct pages."""

    def __init__(self, pages: Sequence[Sequence[Block]], min_tokens: int) -> None:
        fragments = [
            fragment
            for page in pages
            for block in page
            for fragment in (block.markup, block.text)
        ]
        tokens = pc.split_pattern(pa.array(fragments, pa.large_string()), " ")
        offsets = tokens.offsets.to_numpy()
        self.first_blocks = sizes_to_offsets([len(page) for page in pages])
        self._word_starts = offsets[1::2]
        self._word_ends = offsets[2::2]
        self._sizes = np.diff(offsets[2 * self.first_blocks])
        self._min_tokens = min_tokens
        self._tokens = tokens.flatten().dictionary_encode()

    def sharing(self, totals: HostTotals) -> np.ndarray:
        """For each token, return the highest host-wide page count of any covering substring of `min_tokens` or more."""
        host_counts = np.zeros(len(self._tokens), np.int64)
        if len(totals.prefixes):
            starts, prefixes, _ = self._prefixes()
            idx = np.minimum(
                np.searchsorted(totals.prefixes, prefixes), len(totals.prefixes) - 1
            )
            host_counts[starts] = np.where(
                totals.prefixes[idx] == prefixes, totals.pages[idx], 0
            )
        return max_shared_stream_counts(
            self._tokens.indices.to_numpy(), self._sizes, self._min_tokens, host_counts
        )

    def covered(self, token_mask: np.ndarray, min_fraction: float) -> list[bool]:
        """For each block, return whether at least `min_fraction` of its words are flagged in `token_mask`."""
        cumulative = sizes_to_offsets(token_mask)
        starts = self._word_starts
        ends = self._word_ends
        return (
            cumulative[ends] - cumulative[starts] >= min_fraction * (ends - starts)
        ).tolist()

    def holders(self, *page_masks: Sequence[bool]) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct prefixes and, for each mask, how many selected pages contain each prefix."""
        page_prefixes, _, bounds = count_distinct_by_group(*self._prefixes()[1:])
        prefixes, inverse = np.unique(page_prefixes, return_inverse=True)
        selected = (
            inverse[np.repeat(np.array(mask, bool), np.diff(bounds))]
            for mask in page_masks
        )
        return prefixes, *(
            np.bincount(indices, minlength=len(prefixes)) for indices in selected
        )

    def _prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start positions, prefix hashes and per-page offsets of suffixes with at least `min_tokens`."""
        vocabulary = self._tokens.dictionary.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(vocabulary, categorize=False)[
            self._tokens.indices.to_numpy()
        ]
        suffix_counts = np.maximum(self._sizes - self._min_tokens + 1, 0)
        starts = concat_ranges(sizes_to_offsets(self._sizes)[:-1], suffix_counts)
        return (
            starts,
            window_hashes(hashes, self._min_tokens)[starts],
            sizes_to_offsets(suffix_counts),
        )


def build_required_cells(host: str, num_groups: int, prefixes: np.ndarray) -> pa.Table:
    """Build the `REQUIRED_CELLS_SCHEMA` rows for a group that needs the totals of `prefixes`."""
    cells = np.unique(prefixes % _NUM_CELLS).astype(np.int16)
    hosts = pa.array([host] * len(cells), pa.string())
    return pa.table(
        {"host": hosts, "groups": np.full(len(cells), num_groups), "cell": cells}
    )


def required_cells_by_group(required_cells: DataFrame) -> DataFrame:
    """Return one row per host and group, with the union of the `cells` required by that host's groups."""
    by_host = required_cells.groupBy("host", "groups").agg(
        collect_set("cell").alias("cells")
    )
    exploded = by_host.withColumn(
        "first", explode(sequence(lit(0), col("groups") - 1, lit(_FAN_OUT)))
    )
    group = explode(
        sequence("first", least(col("first") + _FAN_OUT, "groups") - 1)
    ).alias("group")
    return exploded.repartition(
        task_count(required_cells.sparkSession), "host", "first"
    ).select("host", group, "cells")


def build_prefix_lists(
    host: str,
    group: int,
    num_groups: int,
    cells: np.ndarray,
    prefixes: np.ndarray,
    pages: np.ndarray,
) -> pa.Table:
    """Build `PREFIX_LISTS_SCHEMA` rows from a group's sorted prefixes in `cells`, split into `num_groups` ranges."""
    is_required = np.isin((prefixes % _NUM_CELLS).astype(np.int16), cells)
    prefixes = prefixes[is_required]
    pages = pages[is_required]
    return _to_prefix_lists(
        host,
        np.full(len(prefixes), group),
        (prefixes >> 32) * num_groups >> 32,
        prefixes,
        pages,
    )


def merge_prefix_counts(prefix_lists: DataFrame) -> DataFrame:
    """Sum the page counts in `PREFIX_LISTS_SCHEMA` rows, keeping only prefixes that occur in multiple groups.

    Each range has about as many prefixes as one group, and at most one entry per group for any given prefix.
    """

    def merge_range(table: pa.Table) -> pa.Table:
        prefixes, pages = _flatten_prefix_lists(table)
        groups = np.repeat(
            table["group"].to_numpy(),
            pc.list_value_length(table["prefixes"]).to_numpy(),
        )
        _, inverse, group_counts = np.unique(
            prefixes, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(group_counts[inverse] > 1)
        totals = np.bincount(inverse, pages).astype(np.int64)[inverse[shared]]
        ranges = np.full(len(shared), table["range"][0].as_py())
        return _to_prefix_lists(
            table["host"][0].as_py(), groups[shared], ranges, prefixes[shared], totals
        )

    return prefix_lists.groupBy("host", "range").applyInArrow(
        merge_range, PREFIX_LISTS_SCHEMA
    )


def _flatten_prefix_lists(prefix_lists: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    prefixes, pages = (
        prefix_lists[name].combine_chunks().flatten().to_numpy()
        for name in ("prefixes", "pages")
    )
    return prefixes.view(np.uint64), pages


def _to_prefix_lists(
    host: str,
    groups: np.ndarray,
    ranges: np.ndarray,
    prefixes: np.ndarray,
    pages: np.ndarray,
) -> pa.Table:
    """Build one row for each run of consecutive entries with the same group and range."""
    keys = np.array([groups, ranges], np.int64)
    starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    lists = (
        pa.ListArray.from_arrays(np.append(starts, len(pages)), arr)
        for arr in (prefixes.view(np.int64), pages)
    )
    hosts = pa.array([host] * len(starts), pa.string())
    return pa.table(
        [hosts, *keys[:, starts], *lists],
        names=["host", "group", "range", "prefixes", "pages"],
    )
