"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that also publish tables or reports write them to a new folder under
`spark.checkpoint.dir`. To set the output location, call the job in `debtlens.plans` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from debtlens.queries import (
    analysis,
    borrowing,
    building_blocks,
    existing_debt,
    indicators,
    intake,
    offers,
    risk,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    series,
    building_blocks,
    existing_debt,
    borrowing,
    offers,
    indicators,
    risk,
    analysis,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
