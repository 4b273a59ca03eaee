"""Shingle sets and banded MinHash signatures, using one-permutation hashing with optimal densification.

A single hash per shingle determines both its bin and its rank in that bin (Li, Owen and Zhang, 2012), so the
cost does not grow with the signature length. An empty bin copies the value of the first non-empty bin in its
own random probe sequence (Shrivastava, 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hiremill.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    iter_text_chunks,
    mix64,
    count_distinct_by_group,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. With the defaults, the false negative rate at similarity 0.75 is about 5 in a million.

    A text's shingle set holds the 64-bit hashes of its distinct shingles. Words are split on ASCII whitespace,
    and only A to Z are lowercased. A text shorter than one shingle yields a single shingle, and a null or
    blank text yields none.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_set(self, text: Column | str) -> Column:
        """Return the text's shingle set as an array of hashes."""

        @arrow_udf("array<long>")
        def shingle_set(texts: pa.Array) -> pa.Array:
            sets = (
                pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                for hashes, offsets in self._sets(texts)
            )
            return pa.concat_arrays(list(sets))

        return shingle_set(text)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's `size`, its 128-bit `digest` and its LSH `buckets`, one per band."""

        @arrow_udf("struct<size: long, digest: binary, buckets: array<long>>")
        def minhash_sketch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._sketches(hashes, offsets)
                    for hashes, offsets in self._sets(texts)
                ]
            )

        return minhash_sketch(text)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of bin minima per set, or zeros if it is empty. Each set's hashes must be sorted ascending."""
        num_bins = self.bands * self.band_rows
        sizes = np.diff(offsets)
        flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + (
            (hashes >> 32) * num_bins >> 32
        ).astype(np.int64)
        min_positions = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        minima = np.zeros(len(sizes) * num_bins, np.uint64)
        is_filled = np.zeros(len(sizes) * num_bins, bool)
        minima[flat_indices[min_positions]], is_filled[flat_indices[min_positions]] = (
            hashes[min_positions],
            True,
        )

        empty_indices = np.flatnonzero(~is_filled & np.repeat(sizes > 0, num_bins))
        bin_ids = empty_indices % num_bins
        probes = np.random.default_rng(self.seed).permuted(
            np.tile(np.arange(num_bins)[:, None], num_bins), axis=0
        )
        for probe in probes:
            if not len(empty_indices):
                break
            probed_indices = empty_indices - bin_ids + probe[bin_ids]
            minima[empty_indices] = minima[probed_indices]
            still_empty = ~is_filled[probed_indices]
            empty_indices = empty_indices[still_empty]
            bin_ids = bin_ids[still_empty]
        return minima.reshape(-1, num_bins)

    def _sets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_text_chunks(texts):
            words = TokenizedTexts(chunk)
            hashes, _, offsets = count_distinct_by_group(
                *words.shingle_hashes(
                    words.hashes() + np.uint64(self.seed), self.shingle_words
                )
            )
            yield hashes, offsets

    def _sketches(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        num_sets = len(offsets) - 1
        buckets = np.tile(
            np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64, num_sets
        )
        for minima in self.signatures(hashes, offsets).reshape(-1, self.band_rows).T:
            buckets = mix64(buckets + minima)
        digest_halves = [
            np.diff(np.append(np.uint64(0), np.cumsum(values))[offsets])
            for values in (hashes, mix64(hashes))
        ]
        digests = pa.array(
            [digest.tobytes() for digest in np.column_stack(digest_halves)], pa.binary()
        )
        buckets_by_set = pa.ListArray.from_arrays(
            np.arange(num_sets + 1) * self.bands, buckets.view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, buckets_by_set], ["size", "digest", "buckets"]
        )
