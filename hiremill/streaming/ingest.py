"""Streaming ingestion jobs for postings: CSV files, monthly datasets, the master table and the geocoding queue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from hiremill.functions.values import has_valid_values
from hiremill.operators.dedupe import RowSet, dedupe_wide_table, dedupe_by_key
from hiremill.operators.geo import filter_uncached
from hiremill.operators.joins import broadcast_if_small, union_by_name
from hiremill.plans.master import AppendReport, append
from hiremill.plans.monthly import with_month
from hiremill.schema import (
    AD_KEY,
    SCRAPE_ORDER,
    SCRAPED_SCHEMA,
    URL_KEY,
    VACANCY_KEY,
    get_lineage_columns,
)
from hiremill.sources import filesystem
from hiremill.sources.lake import Lake
from hiremill.sources.posting_csv import (
    CsvScan,
    filter_daily_files,
    is_skipped,
    scan_csv,
)
from hiremill.sources.tables import create_literal_table
from hiremill.sources.versioned import VersionedTable
from hiremill.streaming.journal import ParquetAppendJob, read_parquet_stream
from hiremill.streaming.stateful import RANK_PER_BATCH_CONF, deduplicate_stream


@dataclass(frozen=True)
class CsvIngestJob:
    """Parses incoming daily CSV files into a table partitioned by scrape date."""

    lake: Lake

    @property
    def _journal(self) -> ParquetAppendJob:
        return ParquetAppendJob(self.lake, "csv_intake", ["scrape_date"])

    def start(self, files_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingestion. Records and file statuses share one sink, so they commit atomically and stay consistent."""
        scan = scan_csv(filter_daily_files(files_df.select("path", "content")))
        return self._journal.start(
            scan.rows.withColumn("scrape_date", to_date("scraped_at")), interval
        )

    def scan(self) -> CsvScan:
        """Return all ingested data as a `CsvScan`, which exposes `records()` and `skipped()` files."""
        return CsvScan(self._journal.read(), ["path", "scraped_at", "scrape_date"])

    def read(self) -> DataFrame:
        """Return counts of loaded files, skipped files, records and remote records per scrape date."""
        is_first_row_of_file = coalesce("record_no", lit(1)) == 1
        return (
            self._journal.read()
            .groupBy("scrape_date")
            .agg(
                count_if(is_first_row_of_file & ~is_skipped()).alias("files_loaded"),
                count_if(is_skipped()).alias("files_skipped"),
                count("record_no").alias("records"),
                count_if("is_remote").alias("remote_records"),
            )
        )


@dataclass(frozen=True)
class StreamingMonthDatasets:
    """Monthly datasets equivalent to a batch run over all streamed rows, stored separately from the batch output.

    A late row can replace a retained row and thereby restore one that was dropped as a content duplicate.
    Only URL duplicates are dropped permanently, so each month stores its first row per URL with a `kept`
    flag. Each delivery is merged only with the stored rows of the months it affects.
    """

    lake: Lake

    @property
    def _journal(self) -> ParquetAppendJob:
        return ParquetAppendJob(self.lake, "months", ["delivery", "month"])

    @property
    def table(self) -> VersionedTable:
        """The table holding the first row per URL and month."""
        return VersionedTable(
            self.lake.spark,
            f"{self._journal.folder}/merged",
            ("month", "kept"),
            variants=["kept"],
        )

    def catch_up(self, scraped_df: DataFrame) -> list[str]:
        """Ingest all available input as one delivery, rewrite the affected month partitions and return those months."""
        # The delivery ID only advances when the merge commits, so an interrupted run resumes the same delivery.
        delivery_id = self.table.notes().get("delivery", 0) + 1
        self._journal.start(
            with_month(scraped_df).withColumn("delivery", lit(delivery_id))
        ).awaitTermination()
        df = self._journal.read().filter(col("delivery") == delivery_id)
        affected_months = sorted(
            month for (month,) in df.select("month").distinct().collect()
        )
        if self.table.latest():
            if not affected_months:
                return []
            df = df.unionByName(
                self.table.read()
                .filter(col("month").isin(affected_months))
                .drop("kept")
            )
        order_by = [*SCRAPE_ORDER, "delivery"]
        unique_urls_df = dedupe_wide_table(df, [*URL_KEY, "month"], order_by)
        unique_vacancies = RowSet.of(
            dedupe_by_key(unique_urls_df, [*VACANCY_KEY, "month"], order_by), order_by
        )
        self.table.replace_partitions(
            unique_vacancies.mark(unique_urls_df, "kept"), delivery=delivery_id
        )
        return affected_months

    def read(self) -> DataFrame:
        """Return the rows of all monthly datasets as of the last merged delivery."""
        return self.table.read().filter("kept").drop("kept", "delivery")

    def hand_over(self) -> AppendReport:
        """Idempotently append the monthly datasets to the lake's master table for the batch stages."""
        return append(
            self.lake.spark, [self.read().drop("month")], self.lake.master.path
        )


@dataclass(frozen=True)
class StreamingMaster:
    """An append-only master table updated by each micro-batch. Deduplication keys never expire."""

    lake: Lake

    @property
    def _journal(self) -> ParquetAppendJob:
        return ParquetAppendJob(self.lake, "master", settings=RANK_PER_BATCH_CONF)

    @property
    def _base(self) -> VersionedTable:
        return VersionedTable(self.lake.spark, f"{self._journal.folder}/base")

    def start(
        self,
        scraped_df: DataFrame,
        master_df: DataFrame | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Append incoming rows with unseen keys. The first run bootstraps the table from `master_df`.

        The first batch loads its keys into the state store, so later batches never read or shuffle the master.
        """
        spark = self.lake.spark
        if not self._base.latest():
            base_df = (
                create_literal_table(spark, [], SCRAPED_SCHEMA.toDDL())
                if master_df is None
                else master_df
            )
            self._base.replace(
                dedupe_wide_table(
                    base_df, AD_KEY, get_lineage_columns(base_df)
                ).withColumn("origin", lit("master"))
            )
        [folder] = self._base.latest().folders
        existing_keys_df = read_parquet_stream(
            spark,
            filesystem.escape_glob(f"{self._base.path}/{folder}"),
            scraped_df.select(*AD_KEY).schema,
        )
        combined_df = union_by_name(
            [
                scraped_df.withColumn("_new", lit(True)),
                existing_keys_df.withColumn("_new", lit(False)),
            ]
        )
        new_rows_df = (
            deduplicate_stream(combined_df, AD_KEY, ["_new", "row_id"])
            .filter("_new")
            .drop("_new")
        )
        return self._journal.start(
            new_rows_df.withColumn("origin", lit("scraped")), interval
        )

    def read(self) -> DataFrame:
        """Return the master as of the last committed batch, with both the base and the streamed columns."""
        return union_by_name([self._base.read(), self._journal.read()])

    def hand_over(self) -> AppendReport:
        """Idempotently append the streamed rows to the lake's master table for the batch stages."""
        return append(self.lake.spark, [self._journal.read()], self.lake.master.path)


@dataclass(frozen=True)
class GeocodingQueue:
    """Enqueues each uncached location string once, along with the row in which it first appeared."""

    lake: Lake

    @property
    def _journal(self) -> ParquetAppendJob:
        return ParquetAppendJob(
            self.lake, "geocoding_queue", settings=RANK_PER_BATCH_CONF
        )

    def start(
        self, scraped_df: DataFrame, cache_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Append each batch's new locations to the queue."""
        locations_df = scraped_df.filter(has_valid_values("location")).select(
            "location", "row_id", "scraped_at"
        )
        uncached_df = filter_uncached(
            deduplicate_stream(locations_df, ["location"], ["row_id"]),
            broadcast_if_small(cache_df),
        )
        return self._journal.start(
            uncached_df.withColumnRenamed("row_id", "first_row_id"), interval
        )

    def read(self) -> DataFrame:
        """Return the queue as (location, first_row_id, scraped_at)."""
        return self._journal.read()
