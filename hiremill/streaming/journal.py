"""Streaming sources and sinks: Parquet landing directories, append-only Parquet output and stateful aggregations."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hiremill.session import SHUFFLE_PARTITIONS, task_count, unless_set
from hiremill.sources import filesystem
from hiremill.sources.files import file_stream_reader
from hiremill.sources.lake import Lake
from hiremill.sources.tables import create_literal_table
from hiremill.sources.workspace import PARQUET_OPTIONS, new_checkpoint_path

# State is never evicted, so store it on disk with RocksDB instead of on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `path`, oldest first, with a soft limit of `max_bytes` per micro-batch."""
    return file_stream_reader(spark, schema, max_bytes).parquet(path)


def replay(
    df: DataFrame, arrival_order: Column, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay a static table in roughly equal batches to backfill a streaming job.

    Each iteration writes the next range of the numeric `arrival_order` to a landing directory and yields a
    stream over all files written so far. Run the job to completion on it before advancing the iterator.
    """
    spark = df.sparkSession
    landing_dir = new_checkpoint_path(spark, "landing")
    quantiles = df.agg(
        percentile_approx(
            arrival_order, [(n + 1) / num_batches for n in range(num_batches)]
        )
    ).first()[0] or [None]
    bounds = [None, *dict.fromkeys(quantiles[:-1]), None]
    for lower_bound, upper_bound in pairwise(bounds):
        batch_df = df if lower_bound is None else df.filter(arrival_order > lower_bound)
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(arrival_order <= upper_bound)
        )
        batch_df.write.mode("append").parquet(landing_dir)
        yield read_parquet_stream(spark, landing_dir, df.schema)


@dataclass(frozen=True)
class _StreamingJob:
    """Base class for a streaming query checkpointed in the lake. `settings` holds the Spark config it requires."""

    lake: Lake
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    @property
    def spark(self) -> SparkSession:
        """The lake's Spark session."""
        return self.lake.spark

    @property
    def folder(self) -> str:
        """The job's root directory, containing `checkpoint` and any other job data."""
        return f"{self.lake.root}/streams/{self.name}"

    def _start(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query captures the session config at startup, so these settings only need to apply during start().
        settings = {
            **_STATE_STORE_DEFAULTS,
            SHUFFLE_PARTITIONS: str(task_count(self.spark)),
            **self.settings,
        }
        with unless_set(self.spark, settings):
            return writer.start()


@dataclass(frozen=True)
class StreamingAggregation(_StreamingJob):
    """A streaming aggregation whose result is read directly from the state store, committed with every batch.

    `keys` and `values` are DDL schemas for the grouping columns and the aggregates (count, sum, min or max), in order.
    """

    keys: str
    values: str

    def start(
        self, aggregated_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Run the aggregation from the last checkpoint, every `interval` or, if unset, until the input is exhausted."""
        return self._start(
            aggregated_df.writeStream.outputMode("update").format("noop"), interval
        )

    def read(self) -> DataFrame:
        """Return the aggregates as of the last committed batch."""
        checkpoint_path = f"{self.folder}/checkpoint"
        if not filesystem.glob_exists(
            self.spark, f"{filesystem.escape_glob(checkpoint_path)}/commits/[0-9]*"
        ):
            return create_literal_table(self.spark, [], f"{self.keys}, {self.values}")
        state_df = self.spark.read.format("statestore").load(checkpoint_path)
        typed_df = state_df.select(
            col("key").cast(f"struct<{self.keys}>"),
            col("value").cast(f"struct<{self.values}>"),
        )
        return typed_df.select("key.*", "value.*")


@dataclass(frozen=True)
class ParquetAppendJob(_StreamingJob):
    """A streaming query that appends Parquet files."""

    partition_by: Sequence[str] = ()

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Append `df` from the last checkpoint, every `interval` or, if unset, until the input is exhausted."""
        if not filesystem.exists(self.spark, self._schema_file):
            filesystem.create_text(self.spark, self._schema_file, df.schema.json())
        writer = df.writeStream.format("parquet").options(
            **PARQUET_OPTIONS, path=f"{self.folder}/rows"
        )
        return self._start(writer.partitionBy(*self.partition_by), interval)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        schema = StructType.fromJson(
            json.loads(filesystem.read_text(self.spark, self._schema_file))
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows")

    @property
    def _schema_file(self) -> str:
        """Path of the saved schema, which lets the output be read before any rows are written."""
        return f"{self.folder}/schema.json"
