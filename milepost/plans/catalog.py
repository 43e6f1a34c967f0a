"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    detection,
    enforcement,
    files,
    learning,
    quality,
    safety,
    streams,
    traffic,
    upkeep,
)

_QUERY_MODULES = (
    detection,
    files,
    streams,
    upkeep,
    quality,
    enforcement,
    safety,
    traffic,
    learning,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Return every public function of the query modules by name, with its `<NAME>_SQL` constant if defined."""
    return {
        name: Query(
            member, inspect.getdoc(member), getattr(module, f"{name.upper()}_SQL", None)
        )
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
