"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Spark's overwrite mode deletes the old files before the new ones are committed. Here every write goes to a
new directory, and only then is a small commit file created that lists the directories in the table:

    <table>/write_id=3f9c.../month=02-2026/part-....parquet
    <table>/_commits/0000000007.json

Nothing is ever deleted. `unused_folders` lists the directories that an operator or a lifecycle rule may remove.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from hiremill.functions.values import column
from hiremill.session import task_count, unless_set
from hiremill.sources import filesystem
from hiremill.sources.workspace import PARQUET_OPTIONS

WRITE_ID = "write_id"

# Digest column that lets a job identify rows it has already written. Omitted from reads unless requested.
ROW_DIGEST = "_row_digest"

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@dataclass(frozen=True)
class Commit:
    """One version of a table. `notes` holds metadata that the writing job needs after a restart."""

    number: int
    folders: list[str]
    schema: dict
    notes: dict


def _parse_partition_values(folder: str) -> dict[str, str]:
    return {
        name: unquote(value)
        for name, value in (part.split("=", 1) for part in folder.split("/")[1:])
    }


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table whose readers see only the directories listed in the latest commit.

    `variants` names the partition columns that only define subpartitions. Replacing a partition replaces all of
    its subpartitions.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    variants: Collection[str] = ()

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        commit_paths = filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/_commits/*.json"
        )
        return (
            Commit(**json.loads(filesystem.read_text(self.spark, commit_paths[-1])))
            if commit_paths
            else None
        )

    def notes(self) -> dict:
        """Return the metadata of the latest commit, or an empty dict if the table doesn't exist."""
        commit = self.latest()
        return commit.notes if commit else {}

    def partitions(self) -> list[dict[str, str]]:
        """Return the partition values, as strings, of each directory in the table."""
        commit = self.latest()
        return (
            [_parse_partition_values(folder) for folder in commit.folders]
            if commit
            else []
        )

    def read(
        self, without: Collection[str] = (), with_digest: bool = False
    ) -> DataFrame:
        """Read the latest snapshot, excluding the directories in `without`. Later writes don't affect the result."""
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        schema = [
            field
            for field in StructType.fromJson(commit.schema)
            if with_digest or field.name != ROW_DIGEST
        ]
        folders = [
            filesystem.escape_glob(f"{self.path}/{folder}")
            for folder in commit.folders
            if folder not in without
        ]
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self.spark.read.schema(
            StructType([*schema, StructField(WRITE_ID, StringType())])
        )
        with unless_set(
            self.spark, {_LISTING_PARALLELISM: str(task_count(self.spark))}
        ):
            return reader.option("basePath", self.path).parquet(*folders).drop(WRITE_ID)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the entire table with `rows`."""
        previous = self.latest()
        self._commit(
            Commit(
                _next_commit_number(previous),
                self._write(rows),
                rows.schema.toNullable().jsonValue(),
                notes,
            )
        )

    def append(self, rows: DataFrame, **notes) -> None:
        """Append `rows`, matching columns by name, without rewriting existing data."""
        self._extend(rows, notes, replace_partitions=False)

    def replace_partitions(self, rows: DataFrame, **notes) -> None:
        """Overwrite the partitions present in `rows`, preserving other partitions and other writers' metadata."""
        self._extend(rows, self.notes() | notes, replace_partitions=True)

    def retire(self, predicate: Callable[[dict[str, str]], bool]) -> list[str]:
        """Logically delete the partitions whose values satisfy `predicate` and return their directories."""
        previous = self.latest()
        folders = previous.folders if previous else []
        removed_folders = {
            folder for folder in folders if predicate(_parse_partition_values(folder))
        }
        if removed_folders:
            retained_folders = [
                folder for folder in folders if folder not in removed_folders
            ]
            self._commit(
                replace(
                    previous,
                    number=_next_commit_number(previous),
                    folders=retained_folders,
                )
            )
        return sorted(removed_folders)

    def unused_folders(self) -> list[str]:
        """List directories that were replaced, logically deleted or never committed. Call only while no job is writing."""
        commit = self.latest()
        unreferenced = set(self._folders("*")) - set(commit.folders if commit else ())
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def _extend(self, rows: DataFrame, notes: dict, replace_partitions: bool) -> None:
        previous = self.latest()
        if previous is None:
            self.replace(rows, **notes)
            return
        table_fields = {
            field.name.lower(): field for field in StructType.fromJson(previous.schema)
        }
        write_fields = [
            table_fields.setdefault(field.name.lower(), field)
            for field in rows.schema.toNullable()
        ]
        new_folders = self._write(
            rows.select(
                *(column(f.name).cast(f.dataType).alias(f.name) for f in write_fields)
            )
        )
        replaced_partitions = (
            {self._partition_of(folder) for folder in new_folders}
            if replace_partitions
            else ()
        )
        retained_folders = [
            folder
            for folder in previous.folders
            if self._partition_of(folder) not in replaced_partitions
        ]
        merged_schema = StructType(list(table_fields.values())).jsonValue()
        self._commit(
            Commit(
                _next_commit_number(previous),
                retained_folders + new_folders,
                merged_schema,
                notes,
            )
        )

    def _partition_of(self, folder: str) -> tuple[str, ...]:
        return tuple(
            value
            for name, value in _parse_partition_values(folder).items()
            if name not in self.variants
        )

    def _write(self, rows: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        # Creating a file costs as much as writing megabytes to it, so even a small partitioned write needs many tasks.
        with unless_set(
            self.spark, {_MIN_PARTITION_SIZE: "32k"} if self.partition_by else {}
        ):
            writer = rows.write.options(**PARQUET_OPTIONS).partitionBy(
                *self.partition_by
            )
            writer.parquet(f"{self.path}/{WRITE_ID}={write_id}")
        return self._folders(write_id)

    def _folders(self, write_id: str) -> list[str]:
        segments = [
            f"{WRITE_ID}={write_id}",
            *(f"{name}=*" for name in self.partition_by),
        ]
        matched_paths = filesystem.glob(
            self.spark, "/".join([filesystem.escape_glob(self.path), *segments])
        )
        return ["/".join(path.split("/")[-len(segments) :]) for path in matched_paths]

    def _commit(self, commit: Commit) -> None:
        path = f"{self.path}/_commits/{commit.number:010d}.json"
        filesystem.create_text(self.spark, path, json.dumps(asdict(commit)))


def _next_commit_number(previous: Commit | None) -> int:
    return previous.number + 1 if previous else 1
