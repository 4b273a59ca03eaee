"""Derive countries, cities and provinces from geocoder responses and cached locations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    substring_index,
    trim,
    when,
)

HOME_COUNTRY = "España"

# Sentinel values cached as both country and city when a location is not found or its lookup fails.
NOT_FOUND = "Desconocido"
LOOKUP_FAILED = "Error"


def first_address_part(address: Column | str) -> Column:
    """Return the text before the first comma, trimmed of spaces."""
    return trim(substring_index(address, ",", 1))


def last_address_part(address: Column | str) -> Column:
    """Return the text after the last comma, trimmed of spaces."""
    return trim(substring_index(address, ",", -1))


def has_province(country: str = HOME_COUNTRY) -> Column:
    """Check whether a location is in `country` and is resolved below country level."""
    return (col("country") == country) & (col("city") != country)


def province() -> Column:
    """The city without its suffix, so that 'Madrid, Comarca de' counts for 'Madrid'."""
    return first_address_part("city").alias("province")


def resolve_place(response: Column) -> list[Column]:
    """Extract country, city and status columns from a geocoder response. A null response counts as a failure.

    Structured attributes take precedence, with the free-form address as a fallback.
    """
    failed = coalesce(response["failed"], lit(True))
    address = response["address"]

    def resolve_field(attributes: tuple[str, ...], fallback: Column) -> Column:
        attribute_value = nullif(
            coalesce(*(response["attributes"][name] for name in attributes)), lit("")
        )
        sentinel = when(failed, LOOKUP_FAILED).when(address.isNull(), NOT_FOUND)
        return coalesce(sentinel, attribute_value, fallback)

    return [
        resolve_field(("country", "cntry_name"), last_address_part(address)).alias(
            "country"
        ),
        resolve_field(
            ("city", "region", "district"), first_address_part(address)
        ).alias("city"),
        when(failed, "error")
        .when(address.isNull(), "not_found")
        .otherwise("resolved")
        .alias("status"),
    ]
