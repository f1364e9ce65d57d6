"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lotbook.queries import (
    audits,
    companies,
    ingestion,
    learning,
    markets,
    models,
    portfolios,
    positions,
)


def collect_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(
    ingestion, models, positions, companies, audits, portfolios, markets, learning
)
