"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trapcast.queries import (
    classifiers,
    deliveries,
    features,
    logistic,
    observations,
    predictions,
    quality,
    sampling,
    stored_tables,
    streams,
    weather,
)

_MODULES = (
    deliveries,
    quality,
    weather,
    observations,
    features,
    sampling,
    stored_tables,
    logistic,
    classifiers,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
