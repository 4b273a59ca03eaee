"""Lists as they appear in a cell of the old CSV exports: ['aws', 'sql'] or ["L'Horta", 'Valencia']."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    lit,
    replace,
    transform,
    when,
)

_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def _quote_item(item: Column) -> Column:
    escaped = item
    for character, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    double_quoted = concat(lit('"'), replace(escaped, lit('"'), lit(r"\"")), lit('"'))
    return when(item.contains("'"), double_quoted).otherwise(
        concat(lit("'"), escaped, lit("'"))
    )


def to_list_text(items: Column) -> Column:
    """Serialise an array of strings as a list literal. Null input returns null."""
    return concat(lit("["), array_join(transform(items, _quote_item), ", "), lit("]"))


def from_list_text(text: Column) -> Column:
    """Parse a list literal into an array of strings. Any other input returns null."""
    options = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
    return from_json(
        when(text.rlike(r"(?s)\A\s*\[.*\]\s*\z"), text), "array<string>", options
    )
