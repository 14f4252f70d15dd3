"""Test physical plans for required optimizations and disallowed operators."""

import pytest

from clicktide.queries.catalog import all_queries

# The queries that return their whole computation as one lazy plan.
TABLE_QUERIES = [
    "ad_click_attribution",
    "cap_clicks",
    "channel_counts",
    "counts_with_lateness",
    "double_payments",
    "feed_lateness_profile",
    "hot_items_without_flooders",
    "hot_urls",
    "interval_match",
    "login_fail_bursts",
    "login_takeover_suspects",
    "purchase_funnel",
    "reconcile",
    "running_visitors",
    "unmatched_payments",
]


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(name):
        all_queries()[name](spark, shop_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_plans_have_no_python_udfs_or_cartesian_products(plan_of, name):
    plan = plan_of(name)
    for operator in ("EvalPython", "InPandas", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("hot_items")
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan


@pytest.mark.parametrize(
    "name", ["hot_items", "cap_clicks", "blacklist_warnings", "rising_items"]
)
def test_partial_group_limit_is_applied_before_shuffle(plan_of, name):
    assert ", Partial" in plan_of(name)


def test_rows_are_not_expanded_per_window_before_shuffle(plan_of):
    plan_tree = plan_of("province_clicks").split("\n\n")[0]
    assert "Expand" not in plan_tree
    assert plan_tree.count("Exchange") == 2
