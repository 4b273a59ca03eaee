"""Command-line interface with one command per job. Inputs may be Parquet, a `.csv` dataset or a lake table."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hiremill.functions.dates import previous_month
from hiremill.operators import log_files, search
from hiremill.operators.dictionary import (
    COMMON_PHRASES,
    DEFAULT_SIZE,
    TechDictionary,
    default_skip_words,
)
from hiremill.plans import (
    cleaning,
    daily,
    demand_report,
    flows,
    geo_cache,
    logs,
    master,
    monthly,
    text,
)
from hiremill.queries.catalog import all_queries
from hiremill.schema import SCRAPED_SCHEMA
from hiremill.session import session_builder
from hiremill.sources import files
from hiremill.sources.geo_files import write_cache_json
from hiremill.sources.lake import Lake
from hiremill.sources.legacy_csv import export_csv
from hiremill.sources.tables import SCHEMAS, find_dataset, open_dataset
from hiremill.streaming import counters, ingest
from hiremill.streaming.journal import read_parquet_stream

log = logging.getLogger(__name__)

_TABLES = (
    "daily",
    "months",
    "master",
    "text",
    "geo_cache",
    "analysis",
    "demand",
    "log_records",
)
_STREAMS = ("csv", "master", "geocoding", "demand", "provinces", "errors")
_LIVE_TABLES = {
    "months": ingest.StreamingMonthDatasets,
    "master": ingest.StreamingMaster,
}
_STREAM_OPTIONS = ("--lake", "--source", "--max-batch-bytes")

# Argument definitions shared by all commands, keyed by argument name.
_OPTIONS = {
    "--lake": dict(required=True, help="root folder of the stored tables"),
    "--listings": dict(required=True, help="what the boards list"),
    "--plan": dict(help="the searches of a run"),
    "--sites": dict(
        nargs="+", help="boards to ask with the standard grid, in place of --plan"
    ),
    "--run-at": dict(type=datetime.fromisoformat, help="do one run, at this time"),
    "--days": dict(
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="do the runs of these days",
    ),
    "--scraped": dict(required=True, help="raw scraped rows"),
    "--run-date": dict(type=date.fromisoformat, help="default: today"),
    "--auto": dict(
        action="store_true",
        help="finalise the previous month and retire its daily runs",
    ),
    "--csv-root": dict(
        help="read the daily CSV folders under this root instead of the lake's runs"
    ),
    "--run-id": dict(
        required=True, help="give the same id again to resume after a stop"
    ),
    "files": dict(nargs="*", help="CSV files, in the order in which to append them"),
    "--folder": dict(help="append every CSV file of this folder"),
    "--datasets": dict(nargs="+", help="append these datasets instead of CSV files"),
    "--master": dict(help="default: the lake's master"),
    "--output": dict(help="write the result here"),
    "--keep-duplicates": dict(action="store_true", help="remove no row"),
    "--tags": dict(help="tags with their popularity"),
    "--skip-words": dict(
        help="words that are no technologies; default: the built-in lists"
    ),
    "--dictionary-size": dict(
        type=int, default=DEFAULT_SIZE, help="how many of the most popular tags to take"
    ),
    "--any-case": dict(action="store_true", help="let 'Go' and 'C#' match too"),
    "--phrases": dict(
        nargs="*",
        metavar="TERM",
        help="also match terms of several tokens: the tags, CI/CD and these",
    ),
    "--postings": dict(
        help="default: what the stage before left in the lake; a .csv file holds list text"
    ),
    "--answers": dict(required=True, help="the geocoder's replies"),
    "--cache": dict(
        help="a location cache, as a table or .json file, to use besides the lake's"
    ),
    "--retry-errors": dict(
        action="store_true", help="also look up again what failed before"
    ),
    "--country-only": dict(action="store_true", help="keep no city"),
    "--redo": dict(
        choices=("text", "cache", "clean"),
        help="run this stage and the later ones again",
    ),
    "--root": dict(
        required=True,
        help="the folder, or glob of folders, with log files at any depth",
    ),
    "--script": dict(
        default=log_files.SCRAPE_SCRIPT, help="the name of the scraper's log folder"
    ),
    "--lines": dict(type=int, default=20, help="how many rows or lines to show"),
    "job": dict(choices=_STREAMS),
    "--source": dict(
        required=True,
        help="folder in which Parquet files land; for csv, the one that holds scraps/",
    ),
    "--interval": dict(
        help="keep running with this trigger interval, such as '5 minutes'"
    ),
    "--max-batch-bytes": dict(
        type=int, help="take in about this many bytes of files at a time"
    ),
    "table": dict(choices=_TABLES),
    "live_table": dict(choices=list(_LIVE_TABLES)),
    "name": dict(
        choices=sorted(all_queries()), metavar="name", help="see the command 'queries'"
    ),
    "data_dir": dict(help="folder with one <table>.parquet per input table"),
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _load_word_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    if not args.tags:
        raise ValueError("This job needs --tags")
    skip_words = (
        open_dataset(spark, args.skip_words)
        if args.skip_words
        else default_skip_words(spark)
    )
    return open_dataset(spark, args.tags), skip_words


@_register_command(
    "scrape", "--lake", "--listings", "--plan", "--sites", "--run-at", "--days"
)
def _scrape(spark: SparkSession, args: Namespace) -> None:
    """Run the daily searches for one run time, a range of days or all listed days."""
    if not (args.plan or args.sites):
        raise ValueError("Give --plan or --sites")
    plan = (
        open_dataset(spark, args.plan)
        if args.plan
        else search.build_search_grid(spark, args.sites)
    )
    run_range = (
        [datetime.combine(day, search.DAILY_RUN_TIME) for day in args.days]
        if args.days
        else [args.run_at] * 2
    )
    daily.scrape(
        Lake(spark, args.lake), open_dataset(spark, args.listings), plan, *run_range
    )


@_register_command("close-runs", "--lake", "--scraped")
def _store_runs(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate externally scraped rows and store them as daily runs."""
    daily.dedupe_and_store_runs(
        Lake(spark, args.lake), open_dataset(spark, args.scraped)
    )


@_register_command("join", "--lake", "--run-date", "--auto", "--csv-root")
def _merge_month(spark: SparkSession, args: Namespace) -> None:
    """Merge the current month's runs into a provisional dataset, or with --auto finalise the previous month.

    With both --auto and --csv-root, the daily folders that are no longer needed are listed afterwards.
    """
    lake = Lake(spark, args.lake)
    run_date = args.run_date or date.today()
    if args.csv_root and args.auto:
        daily_files = files.read_daily_files(
            spark, args.csv_root, previous_month(run_date)
        )
        folders = monthly.finalise_month_from_files(lake, daily_files, run_date)
        for row in folders.filter("retired").orderBy("folder").toLocalIterator():
            print(row.folder)
    elif args.csv_root:
        monthly.consolidate_files(
            lake, files.read_daily_files(spark, args.csv_root, run_date)
        )
    else:
        monthly.consolidate_month(lake, run_date, final=args.auto)


@_register_command("backfill", "--lake", "--scraped", "--run-id")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all monthly datasets."""
    monthly.backfill(
        Lake(spark, args.lake), open_dataset(spark, args.scraped), args.run_id
    )


@_register_command(
    "append",
    "--lake",
    "files",
    "--folder",
    "--datasets",
    "--master",
    "--output",
    "--keep-duplicates",
)
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files or datasets to the master table."""
    lake = Lake(spark, args.lake)
    remove_duplicates = not args.keep_duplicates
    if args.datasets:
        partition_cols, batches = lake.months.partition_by, [
            open_dataset(spark, path) for path in args.datasets
        ]
        batches = [
            df.drop(*partition_cols) if set(partition_cols) <= set(df.columns) else df
            for df in batches
        ]
        master.append(
            spark,
            batches,
            args.master or lake.master.path,
            args.output,
            remove_duplicates,
        )
    else:
        master.append_csv_files(
            lake, args.files, args.folder, args.master, args.output, remove_duplicates
        )


@_register_command(
    "extract",
    "--lake",
    "--tags",
    "--skip-words",
    "--master",
    "--dictionary-size",
    "--any-case",
    "--phrases",
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the technologies mentioned in the master table's descriptions."""
    lake = Lake(spark, args.lake)
    dictionary = TechDictionary.build(
        *_load_word_tables(spark, args), args.dictionary_size, not args.any_case
    )
    if args.phrases is None:
        text.update_text_stage(lake, dictionary, args.master)
    else:
        text.extract_phrases(
            lake, dictionary, args.master, [*COMMON_PHRASES, *args.phrases]
        )


@_register_command(
    "geocode", "--lake", "--answers", "--postings", "--cache", "--retry-errors"
)
def _geocode(spark: SparkSession, args: Namespace) -> None:
    """Add missing locations to the geocoding cache."""
    lake = Lake(spark, args.lake)
    postings = open_dataset(spark, args.postings or lake.text.path)
    geo_cache.refresh(
        lake, postings, open_dataset(spark, args.answers), args.cache, args.retry_errors
    )


@_register_command(
    "clean", "--lake", "--postings", "--cache", "--country-only", "--output"
)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean and encode postings into the analysis dataset, and with --output also export it as CSV."""
    lake = Lake(spark, args.lake)
    source = args.postings or lake.text.path
    cache = geo_cache.load_merged_cache(lake, args.cache)
    if source.endswith(".csv"):
        cleaning.clean_csv(lake, source, cache, args.output, args.country_only)
        return
    cleaning.clean(lake, open_dataset(spark, source), cache, args.country_only)
    if args.output:
        export_csv(lake.analysis.read(), args.output)


@_register_command(
    "analyse",
    "--lake",
    "--run-id",
    "--tags",
    "--skip-words",
    "--answers",
    "--master",
    "--cache",
    "--redo",
)
def _run_analysis(spark: SparkSession, args: Namespace) -> None:
    """Run the extract, geocode and clean stages in order."""
    inputs = (*_load_word_tables(spark, args), open_dataset(spark, args.answers))
    flows.run_analysis_flow(
        Lake(spark, args.lake),
        args.run_id,
        *inputs,
        args.master,
        args.cache,
        redo=args.redo,
    )


@_register_command("report", "--lake", "--postings", "--lines")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Store the demand report for the analysis dataset and show the first rows of each section."""
    lake = Lake(spark, args.lake)
    source = args.postings or lake.analysis.path
    if source.endswith(".csv"):
        sections = demand_report.report_from_csv(lake, source)
    else:
        sections = demand_report.report(lake, open_dataset(spark, source))
    for name, section in sections.items():
        section.withColumnRenamed("label", name).show(args.lines, truncate=False)


@_register_command(
    "flow", "--lake", "--run-id", "--scraped", "--tags", "--skip-words", "--master"
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run the daily, monthly, master and text stages on scraped rows and show the top technologies."""
    inputs = (open_dataset(spark, args.scraped), *_load_word_tables(spark, args))
    flows.run_demand_flow(
        Lake(spark, args.lake), args.run_id, *inputs, args.master
    ).top_technologies.show()


@_register_command("logs", "--lake", "--root")
def _ingest_logs(spark: SparkSession, args: Namespace) -> None:
    """Parse the collectors' log files and store the records."""
    logs.store_records(Lake(spark, args.lake), files.read_log_lines(spark, args.root))


@_register_command("tail", "--root", "--lines")
def _tail_logs(spark: SparkSession, args: Namespace) -> None:
    """Show the last lines of the newest log file in each log folder."""
    lines = files.read_log_lines(spark, args.root)
    last_lines = log_files.tail_lines(lines, args.lines).join(
        log_files.latest_file_per_folder(lines), "path", "left_semi"
    )
    for row in last_lines.orderBy("path", "line_id").toLocalIterator():
        print(f"{row.path}: {row.line}")


@_register_command("log-status", "--root", "--script", "--lines")
def _log_status(spark: SparkSession, args: Namespace) -> None:
    """Show each log folder with its scrape run counts and the last lines of its newest file."""
    for row in (
        logs.report_log_status(spark, args.root, args.script, args.lines)
        .orderBy("folder")
        .toLocalIterator()
    ):
        print(
            f"{row.folder}: {row.file_count} files, {row.unfinished_runs} of {row.scrape_runs} runs unfinished"
        )
        print(f"{row.newest_path}, modified {row.modified_at}:\n{row.last_lines}\n")


def _resolve_streaming_job(lake: Lake, args: Namespace) -> tuple:
    """Return the streaming job selected by `args.job`, followed by its static inputs."""
    match args.job:
        case "csv":
            return (ingest.CsvIngestJob(lake),)
        case "master":
            return ingest.StreamingMaster(lake), find_dataset(
                lake.spark, args.master or lake.master.path
            )
        case "geocoding":
            return ingest.GeocodingQueue(lake), geo_cache.load_merged_cache(
                lake, args.cache
            )
        case "demand":
            return counters.StreamingDemandCounts(lake), TechDictionary.build(
                *_load_word_tables(lake.spark, args)
            )
        case "provinces":
            return counters.RollingProvinceCounts(lake), geo_cache.load_merged_cache(
                lake, args.cache
            )
        case _:
            return (counters.ErrorWindows(lake),)


@_register_command(
    "stream",
    "job",
    *_STREAM_OPTIONS,
    "--interval",
    "--master",
    "--cache",
    "--tags",
    "--skip-words",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the available files and show its first rows, or with --interval keep it running."""
    if args.job == "csv":
        stream_df = files.stream_daily_files(spark, args.source, args.max_batch_bytes)
    else:
        schema = SCHEMAS["log_lines"] if args.job == "errors" else SCRAPED_SCHEMA
        stream_df = read_parquet_stream(
            spark, args.source, schema, args.max_batch_bytes
        )
    job, *inputs = _resolve_streaming_job(Lake(spark, args.lake), args)
    job.start(stream_df, *inputs, interval=args.interval).awaitTermination()
    job.read().show()


@_register_command("stream-months", *_STREAM_OPTIONS)
def _stream_months(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly arrived scraped rows and rewrite the affected live monthly datasets."""
    scraped = read_parquet_stream(
        spark, args.source, SCRAPED_SCHEMA, args.max_batch_bytes
    )
    updated_months = ingest.StreamingMonthDatasets(Lake(spark, args.lake)).catch_up(
        scraped
    )
    log.info("Months rewritten: %s", ", ".join(updated_months) or "none")


@_register_command("hand-over", "live_table", "--lake")
def _promote_live_table(spark: SparkSession, args: Namespace) -> None:
    """Append the live months or live master table to the lake's master table for the batch stages."""
    _LIVE_TABLES[args.live_table](Lake(spark, args.lake)).hand_over()


@_register_command("export", "table", "--lake", "--output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a table as CSV to a new folder, or the location cache to a new .json file."""
    if not args.output:
        raise ValueError("Give --output")
    df = getattr(Lake(spark, args.lake), args.table).read()
    write = write_cache_json if args.table == "geo_cache" else export_csv
    write(df, args.output)


@_register_command("unused", "table", "--lake")
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a table that were replaced or retired and may be deleted."""
    for folder in getattr(Lake(spark, args.lake), args.table).unused_folders():
        print(folder)


@_register_command("queries")
def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


@_register_command("query", "name", "data_dir", "--output", "--lines")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a data folder, and show its first rows or write it as Parquet."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.lines)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="hiremill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    # Match the collectors' log format so that the log jobs can parse these logs too.
    logging.basicConfig(
        format="%(asctime)s - %(levelname)s - %(message)s", datefmt="%H:%M:%S"
    )
    logging.getLogger("hiremill").setLevel(logging.INFO)
    try:
        args.run(spark or session_builder().getOrCreate(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
