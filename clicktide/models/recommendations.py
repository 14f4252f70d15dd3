"""Recommend unseen items, scored by category preference times item popularity in the category.

A user's preference is the category distribution of their items, smoothed towards the global
distribution. The smoothing strength is estimated from the variation between users.

No user-item cross join is needed. All users rank the items of a category in the same order, and the
same holds across all the categories a user never interacted with. Items are therefore ranked once
per *group* (the ``shelf`` column): one group for each category and one global group. The exact top
items are among the highest-ranked unseen items in the user's groups.

For nearly all users, those items are in the *head* of each group, where a single bitmask (the
``front`` column) records what the user has seen. Their candidates are generated and ranked within
one partition. Only heavy users, who have seen almost an entire head, need a search beyond it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    mode,
    negative,
    sequence,
    when,
)

from clicktide.functions.predicates import all_not_null
from clicktide.models.training import get_last_day, with_day
from clicktide.operators.ranking import top_n
from clicktide.operators.sequences import total, with_preceding_aggregates
from clicktide.operators.skew import lookup_join
from clicktide.session import get_shuffle_partitions
from clicktide.storage import materialize

BEHAVIORS = ("pv", "fav", "cart", "buy")
# Sentinel group ids outside the category id range, for all items and for uncategorized items.
GLOBAL_GROUP_ID = 2**32
UNCATEGORIZED_GROUP_ID = 2**32 + 1
MIN_SMOOTHING, MAX_SMOOTHING = 0.1, 1000.0
# The head holds one item per bit of a long bitmask.
HEAD_SIZE = 64
CANDIDATES_PER_TASK = 2**20


def select_training_events(behavior: DataFrame) -> DataFrame:
    """Return the valid events from all but the last day, which is held out for evaluation."""
    is_valid = all_not_null("user_id", "item_id", "ts") & col("behavior").isin(
        *BEHAVIORS
    )
    events = with_day(behavior.filter(is_valid))
    return events.filter(col("day") < get_last_day(events))


def recommend(
    events: DataFrame, top: int = 10, smoothing: float | None = None
) -> DataFrame:
    """Rank each user's ``top`` unseen items. ``score`` is the next-item probability."""
    user_items = events.groupBy("user_id", "item_id").agg(
        F.min("category_id").alias("category_id")
    )
    interactions = materialize(user_items, "seen")
    item_ranks = materialize(_rank_items_by_popularity(interactions), "shelves")
    preferences = materialize(
        _aggregate_user_preferences(_join_item_ranks(interactions, item_ranks)),
        "tastes",
    )
    heavy_users = (
        preferences.filter(bit_count("front") + top > HEAD_SIZE)
        .select("user_id")
        .distinct()
    )
    heavy_users = materialize(heavy_users, "thorough")
    with_weight = _fit_preference_weighter(preferences, smoothing)

    def select_heavy_users(df: DataFrame) -> DataFrame:
        return materialize(
            lookup_join(df, heavy_users, ["user_id"], "left_semi"), "thorough"
        )

    seen_ranks = materialize(
        _join_item_ranks(select_heavy_users(interactions), item_ranks), "placed"
    )
    unseen_ranks = _find_first_unseen_ranks(
        seen_ranks, with_weight(select_heavy_users(preferences)), top
    )
    heavy_user_candidates = lookup_join(
        materialize(unseen_ranks, "places"), item_ranks, ["shelf", "place"]
    )

    num_partitions = max(
        get_shuffle_partitions(events.sparkSession),
        preferences.count() * top // CANDIDATES_PER_TASK,
    )
    light_user_preferences = lookup_join(
        preferences, heavy_users, ["user_id"], "left_anti"
    ).repartition(num_partitions, "user_id")
    head_candidates = _generate_head_candidates(
        with_weight(light_user_preferences), item_ranks, top
    )
    return _select_top_candidates(head_candidates, top).union(
        _select_top_candidates(heavy_user_candidates, top)
    )


def _select_top_candidates(candidates: DataFrame, top: int) -> DataFrame:
    score = col("weight") * col("users")
    max_scores = candidates.groupBy("user_id", "item_id").agg(
        F.max(score).alias("score")
    )
    return top_n(max_scores, ["user_id"], "score", "item_id", top)


def _rank_items_by_popularity(interactions: DataFrame) -> DataFrame:
    """Count each item's ``users`` and add its 0-based rank (``place``) by category and globally."""
    category = coalesce(
        mode("category_id", True).cast("long"), lit(UNCATEGORIZED_GROUP_ID)
    )
    items = interactions.groupBy("item_id").agg(
        count("*").alias("users"), category.alias("category")
    )
    item_groups = materialize(items, "items").select(
        "item_id",
        "users",
        negative("users").alias("order"),
        explode(array("category", lit(GLOBAL_GROUP_ID))).alias("shelf"),
    )
    ranked = with_preceding_aggregates(
        item_groups, ["shelf"], ["order", "item_id"], place=total(lit(1))
    )
    return ranked.drop("order")


def _join_item_ranks(interactions: DataFrame, item_ranks: DataFrame) -> DataFrame:
    return lookup_join(
        interactions.select("user_id", "item_id"), item_ranks.drop("users"), ["item_id"]
    )


def _aggregate_user_preferences(seen_ranks: DataFrame) -> DataFrame:
    """Compute the seen-item count (``picks``) and head bitmask (``front``) per user and group."""
    bit = when(col("place") < HEAD_SIZE, _rank_bit_mask()).otherwise(0)
    return seen_ranks.groupBy("user_id", "shelf").agg(
        count("*").alias("picks"), bit_or(bit).alias("front")
    )


def _rank_bit_mask() -> Column:
    return expr("shiftleft(1L, int(place))")


def _fit_preference_weighter(
    preferences: DataFrame, smoothing: float | None
) -> Callable[[DataFrame], DataFrame]:
    """Fit on all preferences and return a function that adds ``weight`` for any subset of users.

    A user's score for an item is this weight times the item's user count.
    """
    is_global = col("shelf") == GLOBAL_GROUP_ID
    interaction_count = col("picks").cast("double")
    group_totals = materialize(
        preferences.groupBy("shelf").agg(
            F.sum(interaction_count).alias("demand"),
            F.sum(interaction_count * (interaction_count - 1)).alias("pairs"),
        ),
        "demand",
    )
    sums = group_totals.agg(
        F.sum(when(is_global, col("demand"))),
        F.sum(when(is_global, col("pairs"))),
        F.sum(when(~is_global, col("demand") ** 2)),
        F.sum(when(~is_global, col("pairs"))),
    ).first()
    total_interactions, total_pairs, sum_of_squares, same_category_pairs = (
        value or 0.0 for value in sums
    )
    total_interactions = max(total_interactions, 1.0)
    if smoothing is None:
        smoothing = _estimate_smoothing(
            same_category_pairs / max(total_pairs, 1.0),
            sum_of_squares / total_interactions**2,
        )

    # Each user has one row per category plus a global row, whose count is the user's total.
    user_total = F.max(interaction_count).over(Window.partitionBy("user_id"))
    category_term = when(is_global, 0.0).otherwise(interaction_count / col("demand"))
    weight = (category_term + smoothing / total_interactions) / (user_total + smoothing)

    def with_weight(df: DataFrame) -> DataFrame:
        return lookup_join(df, group_totals, ["shelf"]).select(
            *df.columns, weight.alias("weight")
        )

    return with_weight


def _estimate_smoothing(
    within_user_match_rate: float, baseline_match_rate: float
) -> float:
    """Estimate the Dirichlet concentration from how often two interactions share a category."""
    excess = within_user_match_rate - baseline_match_rate
    if excess <= 0:
        return MAX_SMOOTHING
    return min(max((1 - within_user_match_rate) / excess, MIN_SMOOTHING), MAX_SMOOTHING)


def _generate_head_candidates(
    preferences: DataFrame, item_ranks: DataFrame, top: int
) -> DataFrame:
    """Join each user and group to the first ``top`` unseen items in the group's head."""
    head_items = materialize(item_ranks.filter(col("place") < HEAD_SIZE), "fronts")
    is_unseen = col("front").bitwiseAND(_rank_bit_mask()) == 0
    num_seen_before = bit_count(expr("front & ~shiftleft(-1L, int(place))"))
    candidates = lookup_join(preferences, head_items, ["shelf"])
    return candidates.filter(is_unseen & (col("place") - num_seen_before < top))


def _find_first_unseen_ranks(
    seen_ranks: DataFrame, preferences: DataFrame, top: int
) -> DataFrame:
    """Return a superset of the first ``top`` unseen ranks for each user and group.

    These are within the first ``picks + top`` ranks, and at most ``top`` positions after the start
    of the group or a seen item. Generating them from the seen items spreads the work for a very
    active user, such as a crawler, across tasks.
    """
    join_keys = ["user_id", "shelf"]
    rank = col("place")
    in_search_range = rank < col("picks") + top
    preferences = materialize(preferences, "weights")
    start_ranks = lookup_join(
        seen_ranks.select(*join_keys, "place"), preferences, join_keys
    ).filter(in_search_range)
    return (
        start_ranks.unionByName(preferences.withColumn("place", lit(-1)))
        .withColumn("step", explode(sequence(lit(0), lit(top))))
        .withColumn("place", rank + col("step"))
        .filter(in_search_range)
        .groupBy(*join_keys, "place", "weight")
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
        .drop("step")
    )
