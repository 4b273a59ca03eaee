"""Multi-stage pipelines that resume from the last completed stage after an interruption.

Each stage's commit metadata records the run ID and the upstream table versions. Rerunning with the same
`run_id` skips the stages whose metadata still matches; a stage that never committed has no such checkpoint.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hiremill.analytics.demand import top_terms
from hiremill.functions.dates import format_month_str
from hiremill.operators.dictionary import DEFAULT_SIZE
from hiremill.plans import cleaning, daily, geo_cache, master, monthly, text
from hiremill.plans.demand_report import TOP_TECHNOLOGIES
from hiremill.sources.lake import Lake
from hiremill.sources.versioned import VersionedTable
from hiremill.sources.workspace import materialise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    """A pipeline stage. `run` takes the commit metadata for its output table as keyword arguments."""

    name: str
    table: VersionedTable
    run: Callable[..., object]


@dataclass(frozen=True)
class FlowReport:
    """Input and output row counts per stage, the stages executed by this call, and the result."""

    rows: dict[str, tuple[int, int]]
    stages_run: list[str]
    top_technologies: DataFrame


def _run_stages(
    stages: Sequence[_Stage], run_id: str, redo: str | None = None
) -> list[str]:
    if redo is not None and redo not in [stage.name for stage in stages]:
        raise ValueError(
            f"No stage {redo!r}; there are {', '.join(stage.name for stage in stages)}"
        )
    upstream_state: list[str | int] = [run_id]
    stages_run = []
    for stage in stages:
        if stage.name == redo or stage.table.notes().get("built_on") != upstream_state:
            stage.run(built_on=upstream_state)
            stages_run.append(stage.name)
        else:
            log.info("Stage %s of run %s is already finished", stage.name, run_id)
        upstream_state = [*upstream_state, stage.table.latest().number]
    return stages_run


def run_analysis_flow(
    lake: Lake,
    run_id: str,
    tags: DataFrame,
    skip_words: DataFrame,
    answers: DataFrame,
    master_path: str | None = None,
    cache_path: str | None = None,
    dictionary_size: int = DEFAULT_SIZE,
    redo: str | None = None,
) -> list[str]:
    """Build the analysis dataset from the master by running the 'text', 'cache' and 'clean' stages.

    `redo` names a stage to rerun from its stored upstream output. Returns the names of the stages that ran.
    """

    def extract_terms(**metadata) -> None:
        text.extract(
            lake,
            tags,
            skip_words,
            master_path,
            dictionary_size,
            rebuild=redo == "text",
            **metadata,
        )

    def refresh_cache(**metadata) -> None:
        geo_cache.refresh(lake, lake.text.read(), answers, cache_path, **metadata)

    def clean_postings(**metadata) -> None:
        cleaning.clean(lake, lake.text.read(), lake.geo_cache.read(), **metadata)

    stages = [
        _Stage("text", lake.text, extract_terms),
        _Stage("cache", lake.geo_cache, refresh_cache),
        _Stage("clean", lake.analysis, clean_postings),
    ]
    return _run_stages(stages, run_id, redo)


def run_demand_flow(
    lake: Lake,
    run_id: str,
    scraped: DataFrame,
    tags: DataFrame,
    skip_words: DataFrame,
    first_master: str | None = None,
    dictionary_size: int = DEFAULT_SIZE,
) -> FlowReport:
    """Rank technologies by demand from raw scraped rows via the 'daily', 'months', 'master' and 'text' stages.

    Only the months present in `scraped` are re-merged and appended; none is finalised.
    `first_master` is the path of the seed dataset, used only while the lake has no master of its own.
    """
    input_metrics = Observation()
    run_counts = materialise(
        daily.count_rows_per_run(scraped).observe(
            input_metrics, F.sum("before").alias("rows")
        )
    )
    month_starts = monthly.distinct_scrape_months(run_counts)
    months = [format_month_str(start) for start in month_starts]
    row_counts = {"scraped": input_metrics.get["rows"] or 0}

    def read_runs() -> DataFrame:
        return monthly.read_daily_runs(lake, month_starts)

    def read_months() -> DataFrame:
        return (
            lake.months.read()
            .filter(col("month").isin(months))
            .drop(*lake.months.partition_by)
        )

    def store_runs(**metadata) -> None:
        daily.dedupe_and_store_runs(lake, scraped, run_counts, **metadata)

    def merge_months(**metadata) -> None:
        row_counts["daily"] = monthly.store_months(
            lake, read_runs(), months, **metadata
        )

    def append_to_master(**metadata) -> None:
        source_path = (
            first_master
            if first_master and not lake.master.latest()
            else lake.master.path
        )
        append_report = master.append(
            lake.spark, [read_months()], source_path, lake.master.path, **metadata
        )
        row_counts.update(
            months=append_report.rows_read, master=append_report.total_rows
        )

    def extract_terms(**metadata) -> None:
        text_report = text.extract(
            lake, tags, skip_words, dictionary_size=dictionary_size, **metadata
        )
        row_counts["text"] = text_report.rows_processed + text_report.rows_reused

    stages = [
        _Stage("daily", lake.daily, store_runs),
        _Stage("months", lake.months, merge_months),
        _Stage("master", lake.master, append_to_master),
        _Stage("text", lake.text, extract_terms),
    ]
    stages_run = _run_stages(stages, run_id)

    # Stages report their own row counts, so a table is only counted here if the reporting stage was skipped.
    readers = {
        "daily": read_runs,
        "months": read_months,
        "master": lake.master.read,
        "text": lake.text.read,
    }
    row_counts |= {
        name: read().count() for name, read in readers.items() if name not in row_counts
    }
    ordered_counts = [row_counts[name] for name in ("scraped", *readers)]
    stage_counts = {
        stage.name: (ordered_counts[i], ordered_counts[i + 1])
        for i, stage in enumerate(stages)
    }
    for name, (rows_in, rows_out) in stage_counts.items():
        log.info("Stage %s: %d rows in, %d rows out", name, rows_in, rows_out)
    return FlowReport(
        stage_counts, stages_run, top_terms(lake.text.read(), TOP_TECHNOLOGIES)
    )
