"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from accountwire.queries import (
    changes,
    customers,
    files,
    portfolio,
    publishing,
    quality,
    stages,
    streams,
    synthetic,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    publishing,
    stages,
    files,
    synthetic,
    changes,
    topic,
    quality,
    portfolio,
    customers,
    streams,
]


def find_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
