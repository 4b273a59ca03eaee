"""Helpers to pass input columns through an operator without name collisions, and to bind values in expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

# Composite key that distinguishes rows with a duplicate or null doc_id.
DOCUMENT_KEY = ("doc_id", "text_hash")


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `working_cols` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def pack_with_document_key(docs: DataFrame) -> DataFrame:
    """Pack the documents and add the `DOCUMENT_KEY` columns."""
    return pack_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and append `results`, replacing in place any column with the same name."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    # Use two selects: in a single one, an input column could shadow a working column inside a result's lambda.
    computed = rows.select(
        "row", *(value.alias(f"result_{name}") for name, value in results.items())
    )
    return computed.select(
        *(
            input_cols | {name: col(f"result_{name}").alias(name) for name in results}
        ).values()
    )


def tie_breaker(rows: DataFrame) -> Column:
    """Hash the atomic fields of packed rows, as a final sort key that keeps the order stable across task retries."""
    atomic = (
        field
        for field in rows.schema["row"].dataType
        if isinstance(field.dataType, AtomicType)
    )
    return xxhash64(
        *(
            col("row")[field.name]
            for field in atomic
            if not isinstance(field.dataType, VariantType)
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
