"""Interleave sources by target weight, keeping each within one block of its share in every prefix of the mix.

Each source's rows are ranked in a seeded random order and split into blocks. A block's release and deadline
are derived from its index and its source's weight, and its slot from the earliest-deadline-first schedule in
`pfair`.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from hiremill.llm.columns import pack_rows, tie_breaker, unpack_rows
from hiremill.llm.pfair import Timetable
from hiremill.operators.joins import SizedTable, null_safe_join, measured
from hiremill.session import task_count
from hiremill.sources.tables import create_literal_table

Weights = Mapping[str | None, float]

TEMPERATURE = 2.0

# Limits the size of the per-source config table, which is broadcast.
MAX_SOURCES = 1 << 17

# Weights have a resolution of 1 / MAX_WEIGHT_SUM, or of one corpus row if that is finer.
MAX_WEIGHT_SUM = 1 << 18


def temperature_weights(
    docs: DataFrame, temperature: float = TEMPERATURE
) -> dict[str | None, int]:
    """Return weights that downsample large sources, as a target row count of at least one per source.

    A source no larger than the mean is used in full, however small. A source r times the mean size is weighted
    r ** (1 / temperature) times the mean, so a temperature of 1 preserves the original proportions.
    """
    counts = docs.groupBy(col("source").cast("string")).count().head(MAX_SOURCES + 1)
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"Over {MAX_SOURCES} sources: group them into fewer before mixing"
        )
    mean = sum(count for _, count in counts) / max(len(counts), 1)
    return {
        source: min(count, math.ceil(mean * (count / mean) ** (1 / temperature)))
        for source, count in counts
    }


def to_integer_weights(
    weights: Weights, max_sum: int = MAX_WEIGHT_SUM
) -> dict[str | None, int]:
    """Convert the positive weights to the smallest integers in the same proportions, ordered by source name.

    If the integers would sum to more than `max_sum`, they are rounded to fit, but never to 0.
    """
    if any(weight < 0 for weight in weights.values()) or len(weights) > MAX_SOURCES:
        raise ValueError(f"Give at most {MAX_SOURCES} weights, none of them negative")
    names = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is None, name),
    )
    rational_weights = [
        Fraction(weights[name]).limit_denominator(10**9) for name in names
    ]
    total_weight = sum(rational_weights)
    period = min(
        math.lcm(*((weight / total_weight).denominator for weight in rational_weights)),
        max_sum - len(names),
    )
    return {
        name: max(1, round(weight / total_weight * period))
        for name, weight in zip(names, rational_weights, strict=True)
    }


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 1,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return every row with its schedule columns: weight, epoch, block, release, deadline, slot and in_mix.

    Each source's rows are put in a seeded random order and split into blocks of `block_rows`; the last block
    may be smaller. The mix ends when a source has no block left for its next slot. If `slots` is given, the mix
    has that length instead, and an exhausted source restarts, repeating its rows with a higher `epoch`.

    Rows past the end of the mix keep the slot they would have had. A source without a positive weight gets
    `weight` 0 and null slots. `in_mix` is false in both cases. Use None as the key for a null source; other
    nulls have no effect. Duplicate rows are scheduled separately, and text length does not matter. Other
    columns pass through unless their names collide with an output column. Empty input gives empty output;
    otherwise a weighted source with no rows raises ValueError.
    """
    scheduled = _build_schedule(docs, weights, block_rows, slots, seed)
    output_columns = (
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "in_mix",
    )
    return unpack_rows(scheduled, **{name: col(name) for name in output_columns})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 1,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `schedule_sources` includes in the mix, unchanged and ordered by slot."""
    scheduled = _build_schedule(docs, weights, block_rows, slots, seed)
    return unpack_rows(scheduled.filter("in_mix").sortWithinPartitions("slot", "place"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _rank_within_source(docs: DataFrame, seed: int) -> tuple[DataFrame, SizedTable]:
    """Return packed rows with their zero-based rank (`place`) within their source, and the bucket sizes.

    Each source is range-partitioned into buckets (`cell`) by its sort hash, and ranks in a bucket are offset by
    the sizes of the preceding buckets. This spreads even a heavily skewed source across all tasks.
    """
    bucket_bits = task_count(docs.sparkSession).bit_length() + 1
    sort_key = shiftrightunsigned(xxhash64(lit("mix"), lit(seed), "doc_id", "text"), 1)
    rows = pack_rows(docs, source=col("source").cast("string"), order=sort_key)
    # Hash the tie-breaker during the scan, so columns the caller doesn't select are never shuffled.
    rows = rows.withColumns(
        {"cell": shiftright("order", 63 - bucket_bits), "tie": tie_breaker(rows)}
    )
    bucket_sizes = rows.groupBy("source", "cell").agg(F.count("*").alias("size"))
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    buckets = measured(bucket_sizes.withColumn("before", cumulative_size - col("size")))
    rank_in_bucket = row_number().over(
        Window.partitionBy("source", "cell").orderBy("order", "tie")
    )
    with_offsets = buckets.look_up(rows, ["source", "cell"], ["order"])
    return (
        with_offsets.select(
            "row", "source", (col("before") + rank_in_bucket - 1).alias("place")
        ),
        buckets,
    )


def _sizes(buckets: SizedTable, weights: Weights) -> dict[str | None, int]:
    """Return the row count of each source with a positive weight."""
    names = list(to_integer_weights(weights))
    weighted_sources = broadcast(
        create_literal_table(
            buckets.rows.sparkSession, [(name,) for name in names], "source string"
        )
    )
    row_counts = dict(
        null_safe_join(buckets.rows, weighted_sources, ["source"], "left_semi")
        .groupBy("source")
        .sum("size")
        .collect()
    )
    if row_counts and (missing := [name for name in names if name not in row_counts]):
        raise ValueError(f"Sources with a weight but no rows: {missing}")
    return row_counts


def _assign_blocks(
    rows: DataFrame, block_rows: int, period: int, has_multiple_epochs: bool
) -> DataFrame:
    """Emit each row once per `epoch` with every schedule column but `slot`. Expects the source config joined in."""
    block_in_epoch = _integer_divide(col("place"), lit(block_rows))
    last_epoch = greatest(
        _integer_divide(col("needed") - 1 - block_in_epoch, col("blocks")), lit(0)
    )
    # Spark cannot prune packed columns below an explode, so only explode if a source needs multiple epochs.
    epoch = (
        explode(sequence(lit(0), last_epoch))
        if has_multiple_epochs
        else lit(0).cast("long")
    )
    # Use a decimal because billions of blocks times billions of slots would overflow a long.
    scaled_block = col("block").cast("decimal(19)") * period
    quota = col("quota")
    return (
        rows.withColumn("epoch", epoch)
        .withColumn("block", block_in_epoch + col("epoch") * coalesce("blocks", lit(0)))
        .withColumn("release", _integer_divide(scaled_block, quota))
        .withColumn(
            "deadline", _integer_divide(scaled_block + period + quota - 1, quota)
        )
        .withColumn("weight", coalesce(quota / period, lit(0.0)))
        .withColumn("in_mix", coalesce(col("block") < col("needed"), lit(False)))
    )


def _build_schedule(
    docs: DataFrame, weights: Weights, block_rows: int, slots: int | None, seed: int
) -> DataFrame:
    """Return the packed, scheduled rows, range-partitioned by slot. Rows outside the mix are spread across partitions."""
    spark = docs.sparkSession
    num_tasks = task_count(docs.sparkSession)
    rows, buckets = _rank_within_source(docs, seed)
    row_counts = _sizes(buckets, weights)
    quotas = to_integer_weights(
        weights, max(MAX_WEIGHT_SUM, sum(row_counts.values()) + len(row_counts))
    )
    block_counts = [-(-row_counts.get(name, 0) // block_rows) for name in quotas]
    # With no weighted sources, schedule a single empty placeholder source.
    timetable = Timetable.build(spark, list(quotas.values()) or [1])
    slots = timetable.first_gap(block_counts or [0]) if slots is None else slots
    period = timetable.pfair.period
    required_blocks = timetable.blocks_before(slots)

    source_config = [
        (name, index, quota, block_counts[index], required_blocks[index])
        for index, (name, quota) in enumerate(quotas.items())
    ]
    source_config = create_literal_table(
        spark,
        source_config,
        "source string, number int, quota long, blocks long, needed long",
    )
    has_multiple_epochs = any(
        required_blocks[index] > count for index, count in enumerate(block_counts)
    )
    rows = _assign_blocks(
        null_safe_join(rows, broadcast(source_config), ["source"]),
        block_rows,
        period,
        has_multiple_epochs,
    )

    block, quota = col("block"), col("quota")
    segment_start, slot_in_period = timetable.columns(
        spark, coalesce("number", lit(0)), coalesce(block % quota, lit(0))
    )
    period_start = _integer_divide(block, quota) * period
    range_index = _integer_divide(
        (period_start + segment_start).cast("decimal(19)") * num_tasks,
        lit(max(slots, 1)),
    )
    partition_id = pmod(coalesce(range_index, "place"), lit(num_tasks)).cast("int")
    partitioned = rows.withColumn("task", partition_id).repartitionById(
        num_tasks, "task"
    )
    return partitioned.sortWithinPartitions("release").withColumn(
        "slot", period_start + slot_in_period
    )
