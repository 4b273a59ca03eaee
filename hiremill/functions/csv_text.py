"""Parse CSV text into records and cells.

Spark's CSV reader applies one header to all files and silently repairs malformed records. Collector files
each have their own header and must be rejected entirely when malformed, so they are parsed here.
Quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long cells.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType

# Cell values that are read as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "<NA>", "None", "nan", "NaN", "null", "NULL")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_PREAMBLE_PATTERN = r"(?:\A\uFEFF)?+(?:\r?\n)*+"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_records(content: Column) -> Column:
    """Split file content into records, including the header and skipping the byte-order mark and blank lines."""
    return array_remove(
        regexp_extract_all(content, lit(f"{_PREAMBLE_PATTERN}({_RECORD_PATTERN})"), 1),
        "",
    )


def first_line(content: Column) -> Column:
    """Return the first non-blank line regardless of quoting, or an empty string if there is none."""
    return regexp_extract(content, _PREAMBLE_PATTERN + r"((?:[^\r\n]++|\r(?!\n))*+)", 1)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends inside a quoted cell. This can only happen in a file's last record."""
    return record.rlike(rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def has_too_many_cells(record: Column, max_cells: Column) -> Column:
    """Check whether the record has more than `max_cells` cells, without splitting it."""
    return (
        regexp_instr(
            record,
            concat(
                lit(rf"\A(?:{_CELL_PATTERN},){{"), max_cells.cast("string"), lit("}+")
            ),
        )
        > 0
    )


def rejection_reason(
    missing_header: Column, unclosed_quote: Column, too_many_cells: Column
) -> Column:
    """Return the reason a file failed validation, or null if it is valid."""
    return (
        when(missing_header, "no header")
        .when(unclosed_quote, "unclosed quote")
        .when(too_many_cells, "record wider than the header")
    )


def _unquote(cell: Column) -> Column:
    """Remove CSV quoting from a cell. Text after the closing quote is rare and is kept as is, via a slower path."""

    def unescape_quotes(text: Column, replacement: str = '"') -> Column:
        return replace(text, lit('""'), lit(replacement))

    inner = substr(cell, lit(2), length(cell) - 2)
    quoted, suffix = (
        regexp_extract(cell, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return (
        when(~cell.startswith('"'), cell)
        .when(
            cell.endswith('"') & ~unescape_quotes(inner, "").contains('"'),
            unescape_quotes(inner),
        )
        .otherwise(concat(unescape_quotes(quoted), suffix))
    )


def split_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1),
        _unquote,
    )


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type`, returning null for null markers and invalid values."""
    if data_type == DoubleType():
        return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast(data_type))
    if data_type == BooleanType():
        return when(cell.rlike(r"(?i)\A(?:true|false)\z"), cell.try_cast(data_type))
    return when(~cell.isin(*NULL_MARKERS), cell.try_cast(data_type))
