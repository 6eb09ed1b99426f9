"""Query registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    dimensions,
    estimates,
    ingest,
    loads,
    merges,
    quality,
    reports,
    steps,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    loads,
    dimensions,
    merges,
    reports,
    trends,
    quality,
    streams,
    estimates,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"{name:27} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
