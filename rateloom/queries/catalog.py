"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rateloom.queries import (
    backtests,
    features,
    forecasts,
    quality,
    quotes,
    recent,
    refresh,
    storage,
    streams,
    summaries,
    timeline,
    views,
)

_TABLE_QUERY_MODULES = (
    summaries,
    features,
    recent,
    timeline,
    quality,
    quotes,
    forecasts,
    backtests,
)
_JOB_QUERY_MODULES = (storage, refresh, views, streams)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (*_TABLE_QUERY_MODULES, *_JOB_QUERY_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
