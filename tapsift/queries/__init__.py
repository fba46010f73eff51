"""Named queries: functions that take ``(spark, data_dir)`` and run a job on a directory of tables.

If a query can be expressed in SQL, the sibling module ``<topic>_sql`` defines its DuckDB reference
SQL as a constant with the query's name in uppercase. The tests compare the results of the two.
"""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapsift.queries import (
    anomalies,
    baselines,
    entropies,
    estimates,
    logs,
    streams,
    threats,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    logs,
    anomalies,
    traffic,
    entropies,
    baselines,
    threats,
    streams,
    estimates,
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB reference SQL for a named query, or ``None`` if it has none."""
    module_name = f"{get_query_catalogue()[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)
