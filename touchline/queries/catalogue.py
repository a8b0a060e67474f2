"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from touchline.queries import (
    careers,
    curation,
    exploration,
    goals,
    lineups,
    models,
    players,
    profiling,
    publishing,
    quality,
    reports,
    results,
    streams,
    teams,
    updates,
)

QUERY_MODULES = (
    profiling,
    quality,
    exploration,
    curation,
    publishing,
    updates,
    reports,
    teams,
    players,
    lineups,
    careers,
    goals,
    results,
    streams,
    models,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


QUERIES = discover_queries(*QUERY_MODULES)


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a query with default parameters, or None if undefined."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
