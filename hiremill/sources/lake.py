"""Table locations and partitioning in the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from hiremill.sources.versioned import VersionedTable
from hiremill.sources.workspace import new_checkpoint_path


@dataclass(frozen=True)
class Lake:
    """The tables of one deployment, stored under a single root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake in the shared checkpoint directory."""
        return cls(spark, new_checkpoint_path(spark, "lake"))

    def _table(self, name: str, *partition_by: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", partition_by)

    @property
    def daily(self) -> VersionedTable:
        """Postings from the daily runs, partitioned by scrape date and time."""
        return self._table("daily", "scrape_date", "scrape_time")

    @property
    def months(self) -> VersionedTable:
        """Monthly datasets. A final dataset replaces the provisional one in a single commit."""
        return VersionedTable(
            self.spark,
            f"{self.root}/months",
            ("month", "is_final"),
            variants=["is_final"],
        )

    @property
    def master(self) -> VersionedTable:
        """All ads collected to date, deduplicated."""
        return self._table("master")

    @property
    def text(self) -> VersionedTable:
        """The master table with each description replaced by the technologies it mentions."""
        return self._table("text")

    @property
    def geo_cache(self) -> VersionedTable:
        """The country and city of every location string geocoded so far."""
        return self._table("geo_cache")

    @property
    def analysis(self) -> VersionedTable:
        """The cleaned and encoded postings."""
        return self._table("analysis")

    @property
    def demand(self) -> VersionedTable:
        """The demand report, partitioned by section."""
        return self._table("demand", "section")

    @property
    def log_records(self) -> VersionedTable:
        """The collectors' log records."""
        return self._table("log_records", "script", "log_date")

    def report(self, name: str) -> VersionedTable:
        """Return the table that holds a job's report on its latest run."""
        return self._table(f"reports/{name}")
