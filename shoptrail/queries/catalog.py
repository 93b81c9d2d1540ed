"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import (
    demographics,
    estimates,
    exploration,
    features,
    leaderboards,
    live,
    models,
    preparation,
    rebalancing,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    leaderboards,
    demographics,
    preparation,
    exploration,
    features,
    estimates,
    rebalancing,
    models,
    live,
    steps,
)

# Register every public function defined in a query module.
QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
