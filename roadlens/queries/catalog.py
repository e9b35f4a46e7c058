"""Discovery and lookup of named queries."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadlens.queries import (
    feeds,
    geography,
    loading,
    modelling,
    quality,
    reports,
    requests,
    risk,
    streams,
    timelines,
    upkeep,
)

_QUERY_MODULES = (
    reports,
    loading,
    requests,
    feeds,
    upkeep,
    quality,
    risk,
    timelines,
    geography,
    modelling,
    streams,
)


class NamedQuery(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def get_named_queries() -> dict[str, NamedQuery]:
    """Return the query modules' public functions by name, with their reference SQL where defined."""
    return {
        name: NamedQuery(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
