"""Registry of named queries. Each takes a session and a dataset folder and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The packages that have a ``queries`` module.
AREAS = (
    "reports",
    "plans",
    "ledger",
    "quality",
    "warehouse",
    "insights",
    "fraud",
    "models",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the queries defined in one package, keyed by name."""
    module = import_module(f"swipelake.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
