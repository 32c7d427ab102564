"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from doclake.queries import (
    assistant,
    compliance,
    curation,
    evaluation,
    extraction,
    governance,
    ingestion,
    models,
    monitoring,
    search,
    semantic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    extraction,
    curation,
    compliance,
    semantic,
    models,
    governance,
    search,
    assistant,
    evaluation,
    monitoring,
)


def get_all_queries() -> dict[str, Query]:
    return discover_queries(*_QUERY_MODULES)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return every public function defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
