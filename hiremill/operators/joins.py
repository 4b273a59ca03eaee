"""Union by name, and null-safe many-to-one joins that handle skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from hiremill.functions.values import column
from hiremill.session import broadcast_max_bytes, rows_per_task, task_count
from hiremill.sources.workspace import materialise

# Salt buckets are hash-partitioned, so tasks are balanced only if each bucket is a small part of a task's work.
_SALT_BUCKETS_PER_TASK = 16

# Per-row overhead in a broadcast hash table. It dominates the size of narrow rows.
_HASH_ENTRY_BYTES = 80


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Columns are ordered by first appearance."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the key columns from `rows`."""
    aliases = {name: f"_other_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    if isinstance(field.dataType, AtomicType):
        return lit(8)
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return coalesce(array_size(value), lit(0)).cast("long") * 8 + 16
    return coalesce(octet_length(to_json(value)), lit(0)) + 16


def _estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of `df` in bytes."""
    return F.sum(
        sum(
            (_estimate_field_bytes(field) for field in df.schema),
            lit(_HASH_ENTRY_BYTES).cast("long"),
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the broadcast threshold."""
    return (
        df.agg(_estimate_broadcast_bytes(df)).first()[0] or 0
    ) <= broadcast_max_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def _find_skewed_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, with each key's salt bucket count as `_slices`.

    A skewed key holds more than one bucket's share of all rows, so there are fewer skewed keys than buckets.
    """
    spark = rows.sparkSession
    key_sizes = rows.groupBy(*join_keys).agg(
        (F.count("*") / rows_per_task(spark)).alias("_tasks")
    )
    bucket_size = key_sizes.agg(F.sum("_tasks")).scalar() / (
        task_count(spark) * _SALT_BUCKETS_PER_TASK
    )
    num_buckets = ceil(least("_tasks", lit(task_count(spark))) * _SALT_BUCKETS_PER_TASK)
    return key_sizes.filter(col("_tasks") > greatest(lit(1), bucket_size)).select(
        *join_keys, num_buckets.alias("_slices")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a lookup table that grows with the input, salting skewed keys to spread them across tasks.

    Rows with a skewed key are assigned to salt buckets by a hash of `salt_cols`, which should distinguish them.
    Only the `lookup_df` rows for those keys are replicated per bucket. Adaptive query execution cannot handle
    this skew when `lookup_df` is an aggregate. The salt is deterministic, so task retries use the same buckets.
    `how` is "left", "inner", "left_semi" or "left_anti".
    """
    skewed_keys = broadcast(_find_skewed_keys(rows, join_keys))
    num_buckets = coalesce("_slices", lit(1))
    salted = null_safe_join(rows, skewed_keys, join_keys).withColumn(
        "_slice", pmod(xxhash64(*salt_cols), num_buckets)
    )
    replicated = null_safe_join(lookup_df, skewed_keys, join_keys).withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    return null_safe_join(
        salted.drop("_slices"), replicated.drop("_slices"), [*join_keys, "_slice"], how
    ).drop("_slice")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `lookup_df` with a broadcast join if it is small enough, otherwise with `salted_join`."""
    if fits_broadcast(lookup_df):
        return null_safe_join(rows, broadcast(lookup_df), join_keys, how)
    return salted_join(rows, lookup_df, join_keys, salt_cols, how)


@dataclass(frozen=True)
class SizedTable:
    """A table materialised to shared storage, with the row count and size estimate collected during the write."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.size <= broadcast_max_bytes(self.rows.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows

    def look_up(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join `rows` to this table like `lookup_join`, but without another scan to estimate its size."""
        if self.is_small:
            return null_safe_join(rows, self.for_join, join_keys, how)
        return salted_join(rows, self.rows, join_keys, salt_cols, how)


def measured(rows: DataFrame) -> SizedTable:
    """Materialise `rows` to shared storage, collecting the row count and estimated size in the same pass."""
    observation = Observation()
    materialised = materialise(
        rows.observe(
            observation,
            F.count("*").alias("count"),
            _estimate_broadcast_bytes(rows).alias("size"),
        )
    )
    return SizedTable(
        materialised, observation.get["count"], observation.get["size"] or 0
    )
