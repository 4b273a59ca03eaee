"""The text stage: extract terms from descriptions once, so that downstream jobs work on short term lists."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from hiremill.analytics.demand import term_counts
from hiremill.functions.values import column, row_hash
from hiremill.operators.dictionary import COMMON_PHRASES, DEFAULT_SIZE, TechDictionary
from hiremill.operators.joins import null_safe_join, measured, union_by_name
from hiremill.plans.master import with_batch_lineage
from hiremill.plans.reporting import publish_report
from hiremill.sources.lake import Lake
from hiremill.sources.tables import open_dataset
from hiremill.sources.versioned import ROW_DIGEST, VersionedTable

log = logging.getLogger(__name__)

_ROW_KEY = ["row_id", ROW_DIGEST]


@dataclass(frozen=True)
class TextReport:
    """The dictionary size and the number of rows processed, reused from the stored stage and removed from it."""

    active_terms: int
    rows_processed: int
    rows_reused: int = 0
    rows_removed: int = 0


def extract(
    lake: Lake,
    tags: DataFrame,
    skip_words: DataFrame,
    master_path: str | None = None,
    dictionary_size: int = DEFAULT_SIZE,
    exact_short_terms: bool = True,
    rebuild: bool = False,
    **metadata,
) -> TextReport:
    """Build a dictionary from `tags` and `skip_words` and run `update_text_stage` with it."""
    dictionary = TechDictionary.build(
        tags, skip_words, dictionary_size, exact_short_terms
    )
    return update_text_stage(lake, dictionary, master_path, rebuild, **metadata)


def extract_phrases(
    lake: Lake,
    dictionary: TechDictionary,
    master_path: str | None = None,
    extra_terms: Collection[str] = COMMON_PHRASES,
) -> DataFrame:
    """Run `update_text_stage` including multi-token terms. Returns the `term_counts` report (overall and junior)."""
    update_text_stage(lake, dictionary.with_phrases(extra_terms), master_path)
    return publish_report(term_counts(lake.text.read()), lake.report("term_counts"))


def update_text_stage(
    lake: Lake,
    dictionary: TechDictionary,
    master_path: str | None = None,
    rebuild: bool = False,
    **metadata,
) -> TextReport:
    """Write the master (by default the lake's) to the text stage with `description` replaced by `technologies`.

    Extraction is incremental: only rows missing from the stored stage are processed, unless there is no stage, the
    dictionary has changed or `rebuild` is set. If the master has only been appended to, only its new files
    are read. If it was rewritten, batches after the last staged batch are treated as entirely new, and the
    remaining rows are compared with the stage by row hash.
    """
    master = VersionedTable(lake.spark, master_path or lake.master.path)
    commit = master.latest()
    previous_metadata = lake.text.notes()
    folders = commit.folders if commit else []
    processed_folders = set(previous_metadata.get("master_folders", ()))
    terms = [
        sorted(dictionary.terms),
        sorted(dictionary.exact_case),
        sorted(dictionary.phrases),
    ]

    reused_dfs = []
    rows_reused = 0
    rows_removed = 0
    write = lake.text.replace
    if rebuild or previous_metadata.get("terms") != terms:
        pending_df = _with_digest(open_dataset(lake.spark, master.path))
    elif processed_folders and processed_folders <= set(folders):
        pending_df = _with_digest(master.read(without=processed_folders))
        rows_reused = lake.text.read().count()
        write = lake.text.append
    else:
        df = open_dataset(lake.spark, master.path)
        stage_df = lake.text.read(with_digest=True)
        pending_df, unchanged_df, rows_reused, rows_removed = _diff_master_and_stage(
            df, stage_df
        )
        reused_dfs = [unchanged_df]

    write_metrics = Observation()
    df = union_by_name([dictionary.extract(pending_df), *reused_dfs]).observe(
        write_metrics, count("*").alias("rows")
    )
    write(df, master_folders=folders, terms=terms, **metadata)
    rows_processed = write_metrics.get["rows"] - (rows_reused if reused_dfs else 0)
    report = TextReport(
        len(dictionary.terms), rows_processed, rows_reused, rows_removed
    )
    log.info(
        "Matched %d active terms against %d postings; reused %d and removed %d",
        *vars(report).values(),
    )
    return report


def _with_digest(master: DataFrame) -> DataFrame:
    """Add a row digest that is stable across appends, which only add lineage and null columns to a row."""
    lineage_df = with_batch_lineage(master, "master")
    return lineage_df.select(
        *map(column, master.columns), row_hash(lineage_df.columns).alias(ROW_DIGEST)
    )


def _split_at_last_batch(
    master: DataFrame, stage_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the master into possibly staged rows and later batches. The digest includes the batch number."""
    if "batch_no" not in master.columns:
        return master, master.limit(0)
    batch_no = col("batch_no")
    # Rows staged without a batch number were hashed as batch 0.
    last_batch = (
        stage_df.agg(greatest(F.max(batch_no), lit(0))).first()[0]
        if "batch_no" in stage_df.columns
        else 0
    )
    return master.filter(batch_no.isNull() | (batch_no <= last_batch)), master.filter(
        batch_no > last_batch
    )


def _diff_master_and_stage(
    master: DataFrame, stage_df: DataFrame
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the unstaged master rows, the unchanged stage rows, and the reused and removed row counts."""
    old_batches_df, pending_df = map(
        _with_digest, _split_at_last_batch(master, stage_df)
    )
    signed_keys = (
        df.select(*_ROW_KEY, lit(sign).alias("sign"))
        for df, sign in ((old_batches_df, 1), (stage_df, -1))
    )
    agg_exprs = F.sum("sign").alias("balance"), count_if(col("sign") < 0).alias(
        "staged"
    )
    diff_metrics = Observation()
    is_unchanged = col("balance") == 0
    diff_df = union_by_name(list(signed_keys)).groupBy(*_ROW_KEY).agg(*agg_exprs)
    diff_df = diff_df.observe(
        diff_metrics,
        F.sum(when(is_unchanged, col("staged"))).alias("reused"),
        F.sum(when(~is_unchanged, col("staged"))).alias("removed"),
        F.sum(when(~is_unchanged, col("staged") + col("balance"))).alias("lacking"),
    )
    changed_keys = measured(diff_df.filter(~is_unchanged).select(*_ROW_KEY)).for_join
    if diff_metrics.get["lacking"]:
        pending_df = union_by_name(
            [
                null_safe_join(old_batches_df, changed_keys, _ROW_KEY, "left_semi"),
                pending_df,
            ]
        )
    missing_lineage_cols = {"batch_no", "origin"} - set(master.columns)
    obsolete_cols = set(stage_df.columns) - {*old_batches_df.columns, "technologies"}
    unchanged_df = with_batch_lineage(
        null_safe_join(stage_df, changed_keys, _ROW_KEY, "left_anti"), "master"
    ).drop(*missing_lineage_cols, *obsolete_cols)
    return (
        pending_df,
        unchanged_df,
        diff_metrics.get["reused"] or 0,
        diff_metrics.get["removed"] or 0,
    )
