"""Shuffle a corpus of any size into equal-sized training shards with a two-pass external shuffle.

A seeded hash distributes the rows uniformly across buckets that fit in memory. Each bucket is then shuffled
with Fisher-Yates. Concatenating the buckets gives a uniform random permutation, which is split into shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from hiremill.llm.columns import pack_rows, tie_breaker, unpack_rows
from hiremill.llm.words import sizes_to_offsets
from hiremill.session import task_count
from hiremill.sources import filesystem
from hiremill.sources.workspace import PARQUET_OPTIONS

NUM_SHARDS = 16
MAX_BUCKET_BYTES = 32 * 1024 * 1024

# Bucket ids are the leading bits of the hash. This minimum gives small corpora enough buckets to use all tasks.
_MIN_BUCKET_BITS = 10

# Rows are counted by this many leading hash bits, which bounds the histogram collected to the driver.
_HISTOGRAM_BITS = 16


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


@dataclass(frozen=True)
class _Layout:
    """Range partitioning of buckets. Each task gets whole buckets, so it only needs its starting row offset."""

    bucket_bits: int
    range_bits: int
    rows_before_task: np.ndarray

    @classmethod
    def measure(cls, rows: DataFrame, num_tasks: int, bucket_bytes: int) -> "_Layout":
        bin_id = shiftrightunsigned("hash", 64 - _HISTOGRAM_BITS)
        row_bytes = coalesce(octet_length("row.text"), lit(0)) + 16 * len(
            rows.schema["row"].dataType
        )
        histogram = rows.groupBy(bin_id).agg(count("*"), F.sum(row_bytes)).toArrow()
        bin_ids, counts, bin_bytes = (column.to_numpy() for column in histogram.columns)
        bucket_bits = max(
            _MIN_BUCKET_BITS,
            math.ceil(math.log2(max(1, bin_bytes.sum() / bucket_bytes))),
        )
        range_bits = min(bucket_bits, _HISTOGRAM_BITS)
        rows_per_task = np.zeros(num_tasks, np.int64)
        np.add.at(
            rows_per_task,
            (bin_ids >> (_HISTOGRAM_BITS - range_bits)) * num_tasks >> range_bits,
            counts,
        )
        return cls(bucket_bits, range_bits, sizes_to_offsets(rows_per_task))


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = NUM_SHARDS,
    seed: int = 0,
    bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Shuffle all rows and add their `shard` and `slot` (position in the shard), both consecutive from 0.

    Shard sizes differ by at most one row. The order depends on the rows, the seed and the bucket size, but not
    on partitioning or task retries. Null ids and texts are shuffled like any other value. Rows with the same
    doc_id and text hash to the same bucket and get distinct slots. `docs` is scanned twice, first only to
    count rows, and must return the same rows both times.

    Texts are never truncated or split, and empty input returns an empty DataFrame. Existing `shard` and `slot`
    columns are overwritten; all others are preserved.
    """
    rows = pack_rows(docs, hash=xxhash64(lit(seed), "doc_id", "text"))
    num_tasks = task_count(docs.sparkSession)
    layout = _Layout.measure(rows, num_tasks, bucket_bytes)
    shard_starts = -(-np.arange(shards) * layout.rows_before_task[-1] // shards)

    def shuffle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_emitted = 0
        for bucket in _iter_buckets(batches, 4 * bucket_bytes):
            permutation = fisher_yates(
                len(bucket),
                np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()]),
            )
            positions = (
                layout.rows_before_task[bucket["task"][0].as_py()]
                + rows_emitted
                + np.arange(len(bucket))
            )
            shard_ids = np.searchsorted(shard_starts, positions, "right") - 1
            shuffled = {
                "row": bucket["row"].take(permutation),
                "shard": shard_ids.astype(np.int32),
            }
            yield from pa.table(
                shuffled | {"slot": positions - shard_starts[shard_ids]}
            ).to_batches()
            rows_emitted += len(bucket)

    task_id = shiftright(
        shiftrightunsigned("hash", 64 - layout.range_bits) * num_tasks,
        layout.range_bits,
    )
    partitioned = (
        rows.withColumns(
            {
                "task": task_id.cast("int"),
                "bucket": shiftrightunsigned("hash", 64 - layout.bucket_bits),
            }
        )
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("bucket", "hash", tie_breaker(rows))
    )
    schema = (
        StructType([rows.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    return unpack_rows(
        partitioned.mapInArrow(shuffle_buckets, schema),
        shard=col("shard"),
        slot=col("slot"),
    )


def save_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write the result of `shuffle_into_shards` to the new directory `path` and return the written rows.

    Each shard is a partition directory `shard=N`. Reading its files in filename order yields rows in slot order.
    """
    shuffled.sortWithinPartitions("shard", "slot").write.options(
        **PARQUET_OPTIONS
    ).partitionBy("shard").parquet(path)
    return shuffled.sparkSession.read.schema(shuffled.schema).parquet(
        filesystem.escape_glob(path)
    )


def _iter_buckets(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket into one table per bucket.

    A bucket that exceeds `max_bytes` is yielded in chunks. This only happens with heavily duplicated rows or
    very large extra columns.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(
            np.diff(batch["bucket"].to_numpy(), prepend=-1)
        ).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            chunk = batch.slice(start, end - start)
            if buffer and (
                buffer[0]["bucket"][0] != chunk["bucket"][0]
                or sum(part.nbytes for part in buffer) > max_bytes
            ):
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(chunk)
    if buffer:
        yield pa.Table.from_batches(buffer)
