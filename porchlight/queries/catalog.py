"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from porchlight.queries import (
    districts,
    files,
    homes,
    lifecycle,
    market,
    models,
    preparation,
    profiling,
    quality,
    sketches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    files,
    preparation,
    profiling,
    quality,
    market,
    districts,
    lifecycle,
    homes,
    sketches,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic module, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
