"""SparkSession defaults, plus the broadcast size and row count limits that bound per-task memory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_MAX_BYTES = "spark.hiremill.broadcastMaxBytes"
ROWS_PER_TASK = "spark.hiremill.rowsPerTask"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job on wide rows generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "hiremill") -> SparkSession.Builder:
    """Return a session builder with the library's default settings. None of them affect results."""
    return SparkSession.builder.appName(name).config(map=SESSION_DEFAULTS)


def broadcast_max_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_MAX_BYTES, str(32 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows of one key, file or graph that a task may process before the work is split."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for stages that adaptive query execution cannot size.

    In local mode with shuffle partitions unset, use the number of cores instead of Spark's default of 200.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the tuning `settings` that are not explicitly set on the session."""
    overrides = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
