"""Keep-first deduplication. Key comparison is exact and null-safe, and the sort order is always explicit."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from hiremill.operators.joins import SizedTable, null_safe_join, measured, salted_join
from hiremill.operators.ranking import top_n_per_group
from hiremill.schema import AD_KEY, SCRAPE_ORDER, URL_KEY, VACANCY_KEY
from hiremill.sources.workspace import materialise


def dedupe_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Each task shuffles at most one row per key."""
    return top_n_per_group(df, key, order_by, 1, rank="_place").drop("_place")


def resolve_dedupe_key(columns: Collection[str]) -> tuple[str, ...]:
    """Return the key that identifies an ad, given the available columns: id and job_url, id alone, or empty."""
    if "id" not in columns:
        return ()
    return AD_KEY if "job_url" in columns else ("id",)


def dedupe_cascade(
    df: DataFrame,
    scope: Sequence[str] = (),
    order_by: Sequence[Column | str] = SCRAPE_ORDER,
) -> DataFrame:
    """Within each `scope`, deduplicate by URL key and then by vacancy key, keeping the first row each time.

    The passes cannot be merged: a row dropped by the first must not displace another row in the second.
    """
    return dedupe_by_key(
        dedupe_by_key(df, [*URL_KEY, *scope], order_by),
        [*VACANCY_KEY, *scope],
        order_by,
    )


def _bitmap_word_index() -> Column:
    return shiftright("row_id", 6).alias("_word")


def _bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, int(row_id & 63))")


def _source_columns(order_by: Sequence[str]) -> list[str]:
    return [name for name in order_by if name != "row_id"]


@dataclass(frozen=True)
class RowSet:
    """A bitmap of the rows of a wide table that were selected using a few narrow columns.

    If the bitmap can be broadcast, the descriptions are never shuffled; otherwise they are shuffled once.
    """

    masks: SizedTable
    source: Sequence[str]

    @classmethod
    def of(cls, selected_df: DataFrame, order_by: Sequence[str]) -> "RowSet":
        """Build the bitmap. The `order_by` columns must include `row_id` and uniquely identify a row."""
        source = _source_columns(order_by)
        return cls(
            measured(
                selected_df.groupBy(*source, _bitmap_word_index()).agg(
                    bit_or(_bitmap_bit_mask()).alias("_mask")
                )
            ),
            source,
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that indicates whether each row is in the set."""
        joined_df = null_safe_join(
            df.select("*", _bitmap_word_index()),
            self.masks.for_join,
            ["_word", *self.source],
        )
        return joined_df.withColumn(
            flag_col, coalesce("_mask", lit(0)).bitwiseAND(_bitmap_bit_mask()) != 0
        ).drop("_word", "_mask")

    def keep(
        self, df: DataFrame, observation: Observation | None = None, *metrics: Column
    ) -> DataFrame:
        """Filter to the rows in the set. `observation` collects `metrics` over all rows, before filtering.

        Metrics are observed after the join, because a retried shuffle task would count its rows twice.
        """
        flagged_df = self.mark(df, "_chosen")
        return (
            (flagged_df.observe(observation, *metrics) if observation else flagged_df)
            .filter("_chosen")
            .drop("_chosen")
        )

    def partial_counts(self, count_col: str) -> DataFrame:
        """Return partial row counts that sum to the size of the set, along with their `source` columns."""
        return self.masks.rows.select(*self.source, bit_count("_mask").alias(count_col))


@dataclass(frozen=True)
class Census:
    """Table statistics: total rows, rows matching a condition, and whether the sort columns form a unique key."""

    rows: int
    matching: int
    identified: bool

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], condition: Column | bool = True
    ) -> "Census":
        """Compute the statistics in one pass over the `order_by` columns, which must include `row_id`."""
        bitmap_stats = df.groupBy(*_source_columns(order_by), _bitmap_word_index()).agg(
            count("*").alias("rows"),
            count_if(lit(condition)).alias("matching"),
            count("*")
            .eqNullSafe(bit_count(bit_or(_bitmap_bit_mask())))
            .alias("distinct"),
        )
        total, matching, collisions = bitmap_stats.agg(
            F.sum("rows"), F.sum("matching"), count_if(~col("distinct"))
        ).first()
        return cls(total or 0, matching or 0, collisions == 0)


def dedupe_wide_table(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    known: DataFrame | None = None,
    stats: Census | None = None,
) -> DataFrame:
    """Deduplicate a wide stored table like `dedupe_by_key`, excluding keys that already exist in `known`.

    Rows are selected using only the key and sort columns. Full rows are deduplicated only if `order_by`, which
    must include `row_id`, does not uniquely identify a row. Pass precomputed `stats` to skip that uniqueness check.
    """
    has_unique_order = (stats or Census.of(df, order_by)).identified
    deduped_df = dedupe_by_key(
        df.select(*dict.fromkeys([*key, *order_by])) if has_unique_order else df,
        key,
        order_by,
    )
    if known is not None:
        # Semi-join the known keys against the batch first, so a small batch avoids shuffling a large table.
        batch = measured(deduped_df)
        existing_keys = null_safe_join(
            known.select(*key), batch.for_join.select(*key), key, "left_semi"
        )
        deduped_df = null_safe_join(batch.rows, existing_keys, key, "left_anti")
    return RowSet.of(deduped_df, order_by).keep(df) if has_unique_order else deduped_df


def cascade_kept_rows(
    df: DataFrame, scope: Sequence[str] = (), order_by: Sequence[str] = SCRAPE_ORDER
) -> RowSet:
    """Return the rows of a wide stored table that `dedupe_cascade` keeps, reading only the key and sort columns."""
    keys_df = df.select(*dict.fromkeys([*order_by, *scope, *URL_KEY, *VACANCY_KEY]))
    return RowSet.of(dedupe_cascade(keys_df, scope, order_by), order_by)


def cascade_stats(
    df: DataFrame, scope: Sequence[str], order_by: Sequence[str] = SCRAPE_ORDER
) -> DataFrame:
    """Per `scope`, count the rows before and after `dedupe_cascade` and the duplicates that each pass drops."""
    url_groups = df.groupBy(*URL_KEY, *scope).agg(
        count("*").alias("rows"),
        min_by(struct(*VACANCY_KEY), struct(*order_by)).alias("vacancy"),
    )
    vacancy_groups = url_groups.groupBy(
        *(f"vacancy.{name}" for name in VACANCY_KEY), *scope
    ).agg(F.sum("rows").alias("rows"), count("*").alias("addresses"))
    return vacancy_groups.groupBy(*scope).agg(
        F.sum("rows").alias("rows_before"),
        F.sum(col("rows") - col("addresses")).alias("url_duplicates"),
        F.sum(col("addresses") - 1).alias("content_duplicates"),
        count("*").alias("rows_after"),
    )


def explain_dropped_rows(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """For each scraped row that `dedupe_cascade` drops, return the reason, the row that displaced it, and the row kept."""
    url_key = [*URL_KEY, *scope]
    vacancy_key = [*VACANCY_KEY, *scope]
    keys_df = df.select(*dict.fromkeys([*SCRAPE_ORDER, *url_key, *vacancy_key]))
    url_deduped_df = materialise(dedupe_by_key(keys_df, url_key, SCRAPE_ORDER))
    deduped_df = dedupe_by_key(url_deduped_df, vacancy_key, SCRAPE_ORDER).select(
        *vacancy_key, col("row_id").alias("kept_row_id")
    )
    survivors_by_url = salted_join(
        url_deduped_df, deduped_df, vacancy_key, ["row_id"]
    ).select(*url_key, col("row_id").alias("url_winner"), "kept_row_id")
    dropped_df = salted_join(keys_df, survivors_by_url, url_key, ["row_id"]).filter(
        col("row_id") != col("kept_row_id")
    )

    is_url_duplicate = col("row_id") != col("url_winner")
    matched_key = when(is_url_duplicate, array(*URL_KEY)).otherwise(array(*VACANCY_KEY))
    return dropped_df.select(
        "row_id",
        *scope,
        when(is_url_duplicate, "url").otherwise("content").alias("reason"),
        when(is_url_duplicate, col("url_winner"))
        .otherwise(col("kept_row_id"))
        .alias("displaced_by"),
        "kept_row_id",
        exists(matched_key, lambda value: value.isNull()).alias("null_key"),
    )
