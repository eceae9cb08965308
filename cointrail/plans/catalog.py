"""Registry of all queries by name, used by the CLI."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from cointrail.plans import (
    activity,
    addresses,
    audit,
    coins,
    estimates,
    ingest,
    investigations,
    learning,
    network,
    reports,
    streams,
    tracing,
    watchlist,
)

QUERY_MODULES = (
    reports,
    ingest,
    audit,
    activity,
    coins,
    addresses,
    investigations,
    watchlist,
    tracing,
    network,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
