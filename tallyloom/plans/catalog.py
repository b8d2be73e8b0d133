"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import (
    counting,
    estimates,
    event_log,
    migration,
    models,
    properties,
    streams,
    vocabulary,
)

_QUERY_MODULES = (
    counting,
    vocabulary,
    event_log,
    properties,
    migration,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
