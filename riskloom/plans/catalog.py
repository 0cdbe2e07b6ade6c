"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    apps,
    examples,
    features,
    forests,
    networks,
    scores,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (scores, features, examples, updates, apps, forests, networks, streams)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
