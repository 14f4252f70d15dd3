"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktide.queries import (
    ads,
    feeds,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    predictions,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    feeds,
    items,
    pages,
    traffic,
    marketing,
    ads,
    logins,
    orders,
    payments,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
