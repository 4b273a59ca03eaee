"""Look up queries by name for the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hiremill.queries import (
    blind_spots,
    cleaning,
    collection,
    csv_files,
    demand,
    estimates,
    geography,
    logs,
    market,
    master,
    models,
    months,
    sightings,
    stacks,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    collection,
    csv_files,
    months,
    master,
    sightings,
    cleaning,
    geography,
    demand,
    stacks,
    market,
    blind_spots,
    logs,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB statement that produces the same rows as `query`, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
