"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridgecast.plans import (
    fetching,
    forecast,
    models,
    observations,
    reports,
    steps,
    streams,
    telemetry,
    verification,
)

_MODULES = (
    reports,
    fetching,
    forecast,
    observations,
    telemetry,
    verification,
    streams,
    models,
    steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
