"""Dry-run analysis of appending scraped rows to the master: which rows are added and which updates are lost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    xxhash64,
)

from hiremill.functions.dates import format_month
from hiremill.operators.dedupe import RowSet, resolve_dedupe_key, dedupe_by_key
from hiremill.operators.joins import null_safe_join, salted_join, union_by_name
from hiremill.schema import AD_KEY, get_lineage_columns
from hiremill.sources.workspace import materialise

EDITABLE_COLUMNS = (
    "title",
    "company",
    "location",
    "date_posted",
    "job_level",
    "description",
)


def monthly_append_stats(master: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return the rows read, distinct keys, new keys and cumulative master size for each monthly append."""
    month = trunc(to_date("scraped_at"), "month").alias("month")
    # Master rows get a null month, so they sort first and act as the initial batch.
    combined = union_by_name([master.select(*AD_KEY), scraped.select(*AD_KEY, month)])
    key_counts = combined.groupBy(*AD_KEY, "month").agg(count("*").alias("rows"))
    key_counts = key_counts.withColumn(
        "is_new", row_number().over(Window.partitionBy(*AD_KEY).orderBy("month")) == 1
    )
    batches = key_counts.groupBy("month").agg(
        F.sum("rows").alias("rows_read"),
        count("*").alias("rows_offered"),
        count_if("is_new").alias("rows_added"),
    )
    totals = batches.withColumn(
        "master_rows", F.sum("rows_added").over(Window.orderBy("month"))
    )
    return totals.dropna(subset=["month"]).withColumn("month", format_month("month"))


def _join_master_row(
    scraped: DataFrame, master: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner-join scraped rows to the first master row per key, adding its `columns` as a `master` struct."""
    deduped = dedupe_by_key(
        master.dropna(how="all", subset=list(AD_KEY)),
        AD_KEY,
        get_lineage_columns(master),
    )
    return salted_join(
        scraped,
        deduped.select(*AD_KEY, struct(*columns).alias("master")),
        AD_KEY,
        ["row_id"],
        "inner",
    )


def find_discarded_updates(
    master: DataFrame, scraped: DataFrame, columns: Sequence[str] = EDITABLE_COLUMNS
) -> DataFrame:
    """Return one row per field where a scraped row differs from the master row that deduplication keeps.

    Rows are first joined by key and compared by hash. Full rows are fetched only for pairs whose hashes differ.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(
            *AD_KEY,
            *get_lineage_columns(df),
            xxhash64(*map(xxhash64, columns)).alias("cells")
        )

    def build_comparison(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            col("master.row_id").alias("master_row_id"),
            col("master")[name].cast("string").alias("master_value"),
            col(name).cast("string").alias("scraped_value"),
        )

    hash_pairs = _join_master_row(
        hash_rows(scraped), hash_rows(master), [*get_lineage_columns(master), "cells"]
    )
    changed = materialise(
        hash_pairs.filter("cells != master.cells").select(
            *get_lineage_columns(scraped), "master"
        )
    )
    row_pairs = _join_master_row(
        RowSet.of(changed, get_lineage_columns(scraped)).keep(scraped),
        RowSet.of(changed.select("master.*"), get_lineage_columns(master)).keep(master),
        ["row_id", *columns],
    )
    comparisons = row_pairs.select(
        "row_id", inline(array(*map(build_comparison, columns)))
    )
    return comparisons.filter(~col("master_value").eqNullSafe(col("scraped_value")))


def with_duplicate_counts(deduped: DataFrame, source: DataFrame) -> DataFrame:
    """Add a `copies` column to `deduped` with the number of `source` rows that share its deduplication key."""
    key = resolve_dedupe_key(source.columns)
    if not key:
        return deduped.withColumn("copies", lit(1).cast("long"))
    return null_safe_join(
        deduped, source.groupBy(*key).agg(count("*").alias("copies")), key
    ).fillna(0, ["copies"])
