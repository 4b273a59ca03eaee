"""Bloom filter cascade for exact set membership over a known universe of keys (Larisch et al., 2017).

Level 0 contains the member keys. Level 1 contains the false positives of level 0 in the universe, level 2
the member keys that pass level 1, and so on until a level has no false positives. A key is a member if the
first level that rejects it is odd-numbered. The cascade takes a few bytes per member key, and grows only
logarithmically with the size of the universe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    bit_or,
    col,
    lit,
    transform,
    xxhash64,
)

from hiremill.llm.broadcasts import broadcast
from hiremill.llm.words import sizes_to_offsets, mix64
from hiremill.operators.joins import SizedTable, measured

# Each probe halves the false positive rate. Four probes per level keep the number of levels low.
_MIN_PROBES = 4


def _hash_key(key: Column) -> Column:
    """Hash a key to 128 bits. Keys with identical digests would be indistinguishable at every level."""
    return array(xxhash64(key), xxhash64(lit(1), key))


def _digests_to_numpy(digests: pa.Array) -> np.ndarray:
    return digests.flatten().to_numpy().view(np.uint64).reshape(-1, 2)


def _bit_positions(
    digests: np.ndarray, level: int, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 64-bit word index and bit mask for the given level and probe."""
    pos = mix64(
        mix64(digests[:, 0] + np.uint64(level << 32 | probe)) ^ digests[:, 1]
    ) % np.uint64(64 * num_words)
    return pos >> 6, np.uint64(1) << (pos & 63)


@dataclass(frozen=True)
class BloomFilter:
    level: int
    probes: int
    words: np.ndarray

    @classmethod
    def of(cls, keys: SizedTable, level: int, probes: int) -> "BloomFilter":
        """Build a filter on the executors, collecting only the merged bits to the driver."""
        words = np.zeros(math.ceil(keys.count * probes / math.log(2) / 64), np.uint64)
        num_words = len(words)

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(num_words, np.uint64)
            for batch in batches:
                for probe in range(probes):
                    np.bitwise_or.at(
                        bits,
                        *_bit_positions(
                            _digests_to_numpy(batch["digest"]), level, probe, num_words
                        )
                    )
            yield pa.record_batch(
                {"word": np.flatnonzero(bits), "bits": bits[bits != 0].view(np.int64)}
            )

        partial = keys.rows.select(_hash_key(col("key")).alias("digest")).mapInArrow(
            set_bits, "word long, bits long"
        )
        merged = partial.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
        return cls(level, probes, words)

    def passes(self, digests: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        indices = np.arange(len(digests))
        for probe in range(self.probes):
            word_idx, bit_mask = _bit_positions(
                digests[indices], self.level, probe, len(self.words)
            )
            indices = indices[self.words[word_idx] & bit_mask != 0]
        return indices


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade over the `key` column of `members` that is exact for every `key` in `universe`.

        The universe is scanned twice and never shuffled. Duplicate keys are allowed, and null is never a member.
        """
        spark = members.sparkSession
        included = measured(members.select("key").dropna().distinct())
        if not included.count:
            return cls(())
        # Size level 0 so that it yields no more false positives than it has members.
        num_keys = universe.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.of(
                included,
                0,
                max(_MIN_PROBES, math.ceil(math.log2(1 + num_keys / included.count))),
            )
        ]

        def apply_last_level(candidates: DataFrame) -> DataFrame:
            return candidates.filter(
                cls((levels[-1],)).contains(spark, array("key"))[0]
            )

        false_positives = measured(
            apply_last_level(universe.select("key")).distinct().subtract(included.rows)
        )
        while false_positives.count:
            levels.append(BloomFilter.of(false_positives, len(levels), _MIN_PROBES))
            included, false_positives = false_positives, measured(
                apply_last_level(included.rows)
            )
        return cls(tuple(levels))

    @property
    def size(self) -> int:
        """The number of bytes broadcast to each executor."""
        return sum(level.words.nbytes for level in self.levels)

    def contains(self, spark: SparkSession, keys: Column) -> Column:
        """Map an array of keys to an array of booleans indicating whether each key is a member."""
        broadcast_levels = broadcast(spark, self.levels)

        @arrow_udf("array<boolean>")
        def in_cascade(row_digests: pa.Array) -> pa.Array:
            digests = _digests_to_numpy(row_digests.flatten())
            is_member = np.zeros(len(digests), bool)
            indices = np.arange(len(digests))
            for level in broadcast_levels.value:
                indices = indices[level.passes(digests[indices])]
                is_member[indices] = ~is_member[indices]
            return pa.ListArray.from_arrays(
                sizes_to_offsets(row_digests.value_lengths().to_numpy()), is_member
            )

        return in_cascade(transform(keys, lambda key: _hash_key(key)))
