"""Test every catalog query against its reference SQL on shop, edge-case and empty tables."""

import pytest

from clicktide.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def assert_query_matches_sql(spark, name, data_dir):
    return assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("tables", ["shop", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(side_by_side, shop_dir, odd_dir, name, tables):
    def check(spark, name, tables):
        assert (
            assert_query_matches_sql(
                spark, name, {"shop": shop_dir, "odd": odd_dir}[tables]
            )
            > 0
        )

    side_by_side(check)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(side_by_side, empty_dir, name):
    def check(spark, name):
        if name in QUERIES_WITH_SQL:
            assert_query_matches_sql(spark, name, empty_dir)
        else:
            assert QUERIES[name](spark, empty_dir).isEmpty()

    side_by_side(check)
