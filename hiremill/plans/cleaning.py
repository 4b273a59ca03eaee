"""Cleaning stage: transform collected postings into the dataset used for analysis and modelling."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hiremill.operators import cleaning, encoding, geo
from hiremill.plans.reporting import publish_report
from hiremill.schema import require_columns
from hiremill.sources.lake import Lake
from hiremill.sources.legacy_csv import export_csv, import_text_stage_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """The pruned columns, and the locations left unresolved because of cache misses."""

    empty_columns: tuple[str, ...]
    sparse_columns: tuple[str, ...]
    uncached_locations: DataFrame


def clean(
    lake: Lake,
    postings: DataFrame,
    cache: DataFrame,
    country_only: bool = False,
    min_filled_percent: float = cleaning.MIN_FILLED_PERCENT,
    **metadata,
) -> CleaningReport:
    """Write the analysis dataset, with types cast, nulls normalised, and identifying or sparse columns dropped.

    `site` becomes `site_code`, `company` becomes `company_band`, and `location` becomes `country` and
    `city`, unless the source column was pruned. The site code mapping is saved as the `site_codes` report.
    The postings are not shuffled as long as the three lookup tables are small enough to broadcast.
    """
    require_columns(postings, "row_id", purpose="Cleaning")
    selected = cleaning.select_analysis_columns(postings)
    column_status = dict(
        cleaning.profile_columns(selected, min_filled_percent)
        .select("column_name", "verdict")
        .collect()
    )
    empty_cols, sparse_cols = (
        tuple(name for name in column_status if column_status[name] == status)
        for status in ("empty", "sparse")
    )
    log.info(
        "Pruned as empty: %s; pruned as sparse: %s",
        ", ".join(empty_cols) or "none",
        ", ".join(sparse_cols) or "none",
    )

    df = cleaning.normalise(selected.drop(*empty_cols, *sparse_cols))
    counts = encoding.count_column_values(
        selected, ["company", "location", *(["site"] if "site" in df.columns else [])]
    )
    if "site" in df.columns:
        df = encoding.encode_sites(
            df,
            publish_report(
                encoding.site_codes_from_counts(counts["site"]),
                lake.report("site_codes"),
            ),
        )
    if "company" in df.columns:
        df = encoding.encode_companies(
            df,
            encoding.band_companies_from_counts(
                counts["company"].dropna(subset=["company"])
            ),
        )
    if "location" in df.columns:
        df = geo.enrich_with_location(
            df, cache, ["country"] if country_only else ["country", "city"]
        ).drop("location")
    lake.analysis.replace(df, **metadata)

    cache_misses = geo.filter_uncached(
        counts["location"].select("location", "postings").dropna(), cache
    )
    warning_template = "{location!r} is not in the location cache ({postings} postings)"
    return CleaningReport(
        empty_cols,
        sparse_cols,
        publish_report(
            cache_misses, lake.report("uncached_locations"), warning_template
        ),
    )


def clean_csv(
    lake: Lake,
    path: str,
    cache: DataFrame,
    output_path: str | None = None,
    country_only: bool = False,
) -> CleaningReport:
    """`clean` a text stage kept as CSV, whose `description` is list text such as ['aws', 'sql'].

    With `output`, the result is also written to that new folder in the same form, `location` being a pair.
    """
    report = clean(lake, import_text_stage_csv(lake.spark, path), cache, country_only)
    if output_path:
        export_csv(lake.analysis.read(), output_path, terms_column="description")
    return report
