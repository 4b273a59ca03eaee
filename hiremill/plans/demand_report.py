"""Report stage: job demand by technology, seniority level and location."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    grouping,
    lit,
    posexplode_outer,
    when,
)

from hiremill.analytics import demand, geography
from hiremill.functions.values import has_valid_values
from hiremill.operators.joins import union_by_name
from hiremill.operators.ranking import value_counts
from hiremill.sources.lake import Lake
from hiremill.sources.legacy_csv import import_analysis_csv
from hiremill.sources.workspace import materialise

log = logging.getLogger(__name__)

# Required columns per report section. A section is empty if cleaning pruned any of its columns.
SECTIONS = {
    "level": ["job_level"],
    "technology": ["technologies"],
    "junior_technology": ["technologies", "job_level"],
    "remote": ["is_remote", "country"],
    "province": ["country", "city"],
}
TOP_TECHNOLOGIES = 10

_INPUTS = {
    "job_level": "string",
    "is_remote": "boolean",
    "technologies": "array<string>",
}
_PLACE_INPUTS = {"country": "string", "city": "string"}


def _format_section(
    counts: DataFrame, section: Column | str, label: Column | str
) -> DataFrame:
    return counts.select(lit(section), label, "postings").toDF(
        "section", "label", "postings"
    )


def _aggregate_counts(postings: DataFrame, place_cols: Sequence[str]) -> DataFrame:
    """Count by job level and term, and by remote flag and `place_cols`, in one pass using grouping sets.

    Columns outside a row's grouping set are null. `mentions` counts a posting under each of its terms,
    while `postings` counts it only once, under its first term.
    """
    by_term = ["job_level", "term"]
    by_place = ["is_remote", *place_cols]
    exploded = postings.select(
        "job_level",
        *by_place,
        posexplode_outer("technologies").alias("term_no", "term"),
    )
    counts = exploded.groupingSets([by_term, by_place], *by_term, *by_place).agg(
        when(grouping("term") == 0, array("term")).alias("technologies"),
        count("term_no").alias("mentions"),
        count_if(coalesce("term_no", lit(0)) == 0).alias("postings"),
    )
    return materialise(counts.drop("term"))


def report(
    lake: Lake, postings: DataFrame, cache: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write all sections in one run and return each as a (label, postings) DataFrame, sorted by descending count.

    `postings` is either the analysis dataset or, when the location `cache` is given, the text-stage table.
    """
    input_types = _INPUTS if cache is not None else _INPUTS | _PLACE_INPUTS
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in input_types.items()
        if name not in postings.columns
    }
    postings = postings.withColumns(null_cols)
    for section, required_cols in SECTIONS.items():
        if missing_cols := [name for name in required_cols if name in null_cols]:
            log.warning(
                "The section %s is empty, because the postings have no column %s",
                section,
                " or ".join(missing_cols),
            )

    counts = _aggregate_counts(
        postings, list(_PLACE_INPUTS) if cache is None else ["location"]
    )
    levels = value_counts(
        counts.filter(has_valid_values("job_level")), "job_level", weight="postings"
    )
    technologies = demand.top_terms_by_segment(
        counts, TOP_TECHNOLOGIES, weight="mentions"
    )
    remote = geography.remote_counts_by_place(counts, cache, weight="postings")
    sections = [
        _format_section(levels, "level", "job_level"),
        _format_section(
            technologies,
            when(col("segment") == "all", "technology").otherwise("junior_technology"),
            "term",
        ),
        _format_section(remote, "remote", concat_ws("|", "country", "city")),
        _format_section(
            geography.province_counts(counts, cache, weight="postings"),
            "province",
            "province",
        ),
    ]
    sort_order = [desc("postings"), "label"]
    lake.demand.replace(
        union_by_name(sections)
        .hint("rebalance", "section")
        .sortWithinPartitions("section", *sort_order)
    )
    report_df = lake.demand.read()
    return {
        name: report_df.filter(col("section") == name)
        .drop("section")
        .orderBy(*sort_order)
        for name in SECTIONS
    }


def report_from_csv(lake: Lake, path: str) -> dict[str, DataFrame]:
    """Run `report` on an analysis dataset stored as CSV with list literals. Needs no master, dictionary or cache."""
    return report(lake, import_analysis_csv(lake.spark, path))
