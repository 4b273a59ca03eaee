"""Distinguish valid values from the missing-value placeholders used by job boards and legacy exports."""

import zlib
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, when

from hiremill.schema import JUNIOR_LEVEL

# Cell values that mean "missing". Matching is exact, including case and whitespace: 'unknown' is a valid value.
PLACEHOLDERS = ("", "[]", "nan", "None", "Unknown", "N/A", "<NA>")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from a CSV header."""
    return col(_quote_identifier(name))


def row_hash(column_names: Collection[str]) -> Column:
    """Hash the given columns, ignoring column order and null values."""
    salted_exprs = (
        f"nvl2({_quote_identifier(name)}, {zlib.crc32(name.encode())}L, NULL), {_quote_identifier(name)}"
        for name in sorted(column_names)
    )
    return expr(f"xxhash64({', '.join(salted_exprs)})")


def has_valid_values(*column_names: str) -> Column:
    """Build a filter for rows in which none of the given string columns is null or a placeholder."""
    # A SQL string takes one JVM call instead of dozens, which adds up on wide tables.
    return expr(
        " AND ".join(
            f"{_quote_identifier(name)} NOT IN {PLACEHOLDERS}" for name in column_names
        )
    )


def null_if_placeholder(name: str) -> Column:
    """Replace placeholder values with null."""
    return when(has_valid_values(name), column(name))


def null_if_undisclosed(name: str) -> Column:
    """Replace 0, -0.0 and NaN, which indicate undisclosed pay, with null."""
    amount = column(name)
    return when((amount != 0) & ~isnan(amount), amount)


def is_finite(name: str) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(column(name)) < float("inf")


def valid_pay(name: str = "min_amount") -> Column:
    """Return the amount if it is valid for pay statistics (finite and positive), otherwise null."""
    return when((column(name) > 0) & is_finite(name), column(name))


def is_junior() -> Column:
    """Check whether a posting is entry-level. Never returns null."""
    return col("job_level").eqNullSafe(JUNIOR_LEVEL)
