"""Import and export whole datasets as CSV with a header row, for tools that don't read Parquet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    get,
    lit,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import AtomicType, IntegerType, StringType

from hiremill.functions.csv_text import rejection_reason, cast_cell
from hiremill.functions.list_text import from_list_text, to_list_text
from hiremill.functions.values import column
from hiremill.operators.joins import SizedTable, measured
from hiremill.schema import SCRAPED_SCHEMA
from hiremill.sources.csv_records import read_records
from hiremill.sources.posting_csv import resolve_column_names
from hiremill.sources.workspace import materialise

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COLUMN_TYPES = {field.name: field.dataType for field in SCRAPED_SCHEMA} | {
    "batch_no": IntegerType(),
    "site_code": IntegerType(),
    "company_band": IntegerType(),
}


def read_csv_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file of any size, or a directory of them, into typed rows, using each file's own header.

    If there is no `row_id` column, one is assigned from 0 in path and record order. Partial reads are not allowed:
    a missing header, an unclosed quote or a record wider than its header raises a ValueError that names the file.
    """
    records_df = materialise(read_records(spark, path))
    file_summary = _summarise_files(records_df)
    layouts = (
        file_summary.rows.groupBy("header", "reason")
        .agg(F.min("path").alias("path"))
        .collect()
    )
    if not layouts:
        raise ValueError(f"Cannot read {path}: no header")
    layouts.sort(key=lambda layout: layout.path)
    if invalid_layout := next((layout for layout in layouts if layout.reason), None):
        raise ValueError(f"Cannot read {invalid_layout.path}: {invalid_layout.reason}")

    headers = list(
        dict.fromkeys(name for layout in layouts for name in layout.header if name)
    )
    known_columns = [name for name in headers if name in _COLUMN_TYPES]
    aliases = resolve_column_names(
        [name for name in headers if name not in known_columns],
        [*known_columns, "row_id"],
    )
    column_indices = transform(
        lit(headers), lambda name: (array_position("header", name) - 1).cast("int")
    )
    file_lookup = measured(
        file_summary.rows.select("path", "rows_before", column_indices.alias("places"))
    )
    joined_df = file_lookup.look_up(
        records_df.filter("record_no > 0"), ["path"], ["record_no"], "inner"
    )
    cells = {
        name: get("cells", get("places", index)) for index, name in enumerate(headers)
    }
    values = [
        cast_cell(cells[name], _COLUMN_TYPES.get(name, StringType())).alias(
            aliases.get(name, name)
        )
        for name in cells
    ]
    row_id = (col("rows_before") + col("record_no") - 1).alias("row_id")
    return (
        joined_df.select(*values)
        if "row_id" in headers
        else joined_df.select(row_id, *values)
    )


def _summarise_files(records_df: DataFrame) -> SizedTable:
    """Return each file's `header`, row offset in the dataset (`rows_before`) and rejection `reason`, if any."""
    files_df = records_df.groupBy("path").agg(
        F.max(when(col("record_no") == 0, col("cells"))).alias("header"),
        bool_or("quote_open").alias("quote_open"),
        F.max(size("cells")).alias("widest"),
        F.max("record_no").alias("rows"),
    )
    reason = rejection_reason(
        col("header").isNull(), col("quote_open"), col("widest") > size("header")
    )
    row_offset = F.sum("rows").over(Window.orderBy("path")) - col("rows")
    return measured(
        files_df.select(
            "path", "header", row_offset.alias("rows_before"), reason.alias("reason")
        )
    )


def export_csv(rows: DataFrame, path: str, terms_column: str = "technologies") -> None:
    """Write postings from any pipeline stage as CSV to a new directory.

    `technologies` is serialised as a list literal and renamed to `terms_column`. `country` and `city` are combined
    into one list literal in `location`. Any other nested column is serialised as JSON.
    """
    if "technologies" in rows.columns:
        rows = rows.withColumn("technologies", to_list_text(col("technologies")))
        rows = rows.withColumnRenamed("technologies", terms_column)
    if {"country", "city"} <= set(rows.columns):
        location = when(col("country").isNotNull(), array("country", "city"))
        rows = rows.withColumn("location", to_list_text(location)).drop(
            "country", "city"
        )
    nested_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    rows.withColumns(
        {name: to_json(column(name)) for name in nested_columns}
    ).write.options(**_CSV_OPTIONS).csv(path)


def _with_terms(df: DataFrame) -> DataFrame:
    """Parse the list literal in `technologies` (`description` in older files), keeping the raw text as `terms_text`."""
    source_column = "technologies" if "technologies" in df.columns else "description"
    if source_column not in df.columns:
        return df
    parsed_df = df.withColumns(
        {
            "terms_text": col(source_column),
            source_column: from_list_text(col(source_column)),
        }
    )
    return parsed_df.withColumnRenamed(source_column, "technologies")


def import_text_stage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported text stage, parsing its list literals into `technologies`. Non-list values parse to null."""
    return _with_terms(read_csv_dataset(spark, path)).drop("terms_text")


def import_analysis_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported analysis data, parsing its list literals into `technologies`, `country` and `city`.

    The raw strings are kept as `terms_text` and `place_text`. Non-list values parse to null.
    """
    df = _with_terms(read_csv_dataset(spark, path)).withColumnRenamed(
        "location", "place_text"
    )
    if "place_text" in df.columns:
        df = df.withColumn("_place", from_list_text(col("place_text")))
        df = df.withColumns(
            {"country": get("_place", 0), "city": get("_place", 1)}
        ).drop("_place")
    return df
