"""Filter predicates shared across jobs. String comparisons are exact and case-sensitive."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

# File extensions of the static assets that a browser loads with a page.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def all_not_null(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return reduce(and_, (isnotnull(column) for column in columns))


def has_behavior(behavior: str) -> Column:
    return col("behavior") == behavior


def has_event_type(event_type: str) -> Column:
    """Match the event type null-safely, so that the negation includes rows with a null type."""
    return col("event_type").eqNullSafe(event_type)


def has_method(method: str) -> Column:
    return col("http_method") == method


def is_static_asset(suffixes: Sequence[str] = STATIC_SUFFIXES) -> Column:
    """Match full URLs ending in one of the suffixes; ``/a.css?v=1`` and ``/a.PNG`` do not match."""
    url = col("url")
    return reduce(or_, (url.endswith(suffix) for suffix in suffixes))


def is_page_request() -> Column:
    """Match GET requests, excluding static assets."""
    return has_method("GET") & ~is_static_asset()


def has_transaction() -> Column:
    """Match rows whose transaction ID is neither null nor empty."""
    return col("tx_id") != ""
