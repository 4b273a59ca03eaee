"""Co-occurrence counts for items from a small vocabulary, such as technologies or job boards."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# A batch with more distinct items than this is split in half to keep its matrices small.
_MAX_ITEMS_PER_MATRIX = 512


def count_cooccurrences(df: DataFrame, items_col: str) -> DataFrame:
    """Count item pairs in arrays of distinct strings, returning (item_a, item_b, together) with item_a <= item_b.

    Where item_a equals item_b, `together` is that item's frequency.

    Pairs are never exploded per row. Each batch becomes a binary incidence matrix whose Gram matrix holds
    all its pair counts, so task output is bounded by the vocabulary size regardless of array length.
    """
    partial_counts = df.select(items_col).mapInArrow(
        _count_batches, "item_a string, item_b string, together long"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )


def with_item_counts(counts: DataFrame) -> DataFrame:
    """Return the pairs of distinct items in materialised `counts`, with item frequencies `count_a` and `count_b`."""
    item_counts = counts.filter(col("item_a") == col("item_b"))
    return (
        counts.filter(col("item_a") != col("item_b"))
        .join(item_counts.select("item_a", col("together").alias("count_a")), "item_a")
        .join(item_counts.select("item_b", col("together").alias("count_b")), "item_b")
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _count_sets(batch.column(0).drop_null())


def _count_sets(itemsets: pa.Array) -> Iterator[pa.RecordBatch]:
    flat_items = itemsets.flatten()
    items = flat_items.unique().sort()
    if len(items) > _MAX_ITEMS_PER_MATRIX and len(itemsets) > 1:
        yield from _count_sets(itemsets[: len(itemsets) // 2])
        yield from _count_sets(itemsets[len(itemsets) // 2 :])
        return
    incidence = np.zeros((len(itemsets), len(items)))
    incidence[
        pc.list_parent_indices(itemsets).to_numpy(),
        pc.index_in(flat_items, items).to_numpy(),
    ] = 1
    pair_counts = np.triu(incidence.T @ incidence).astype(np.int64)
    a, b = pair_counts.nonzero()
    yield pa.record_batch(
        {
            "item_a": items.take(a),
            "item_b": items.take(b),
            "together": pair_counts[a, b],
        }
    )
