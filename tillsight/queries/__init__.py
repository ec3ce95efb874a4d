"""Named queries over a data folder: functions of ``(spark, folder)`` that return a DataFrame.

The folder holds the tables of ``tillsight.sources.tables``. All other arguments have defaults. Queries that
write do so under ``output``, or by default in a new folder under ``spark.checkpoint.dir``; the data folder
itself is never modified. ``sql/`` holds equivalent DuckDB queries that the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.queries import (
    files,
    models,
    orders,
    overview,
    quality,
    regional,
    repeat,
    spending,
    streams,
    trends,
)

_QUERY_MODULES = (
    streams,
    files,
    quality,
    orders,
    repeat,
    trends,
    regional,
    spending,
    overview,
    models,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
