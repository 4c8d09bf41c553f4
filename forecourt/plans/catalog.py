"""Named query discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import (
    charts,
    crawl,
    extraction,
    features,
    loading,
    market,
    model_names,
    model_selection,
    pricing,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    crawl,
    extraction,
    loading,
    quality,
    model_names,
    features,
    model_selection,
    pricing,
    charts,
    market,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
