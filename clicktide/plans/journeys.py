"""User journey analytics: sessionization, cohort retention and the purchase funnel."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.functions.time import MINUTE, period_index, shift_timestamp, utc_day
from clicktide.operators.sequences import greatest, with_preceding_aggregates
from clicktide.plans.traffic import filter_visits

SESSION_IDLE_TIMEOUT = 30 * MINUTE
SESSION_COUNTS = ("event_count", "views", "buys")


def build_partial_sessions(
    behavior: DataFrame, idle_timeout: timedelta = SESSION_IDLE_TIMEOUT
) -> DataFrame:
    """Pre-aggregate events into one partial session per user and period of ``idle_timeout``.

    No gap within such a period is long enough to end a session. Even a hot key, such as a crawler,
    is reduced to one row per period.
    """
    return (
        behavior.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id", period_index("ts", idle_timeout).alias("period"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("event_count"),
            count_if(has_behavior("pv")).alias("views"),
            count_if(has_behavior("buy")).alias("buys"),
        )
        .drop("period")
    )


def merge_sessions(
    sessions: DataFrame, idle_timeout: timedelta = SESSION_IDLE_TIMEOUT
) -> DataFrame:
    """Merge a user's partial or existing sessions that overlap or are within ``idle_timeout``."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    active_until = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > shift_timestamp(
        "active_until", idle_timeout
    )
    return (
        sessions.withColumn("active_until", active_until)
        .withColumn("session", count_if(is_new_session).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in SESSION_COUNTS),
        )
        .drop("session")
    )


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Compute daily retention per cohort, where a visitor's cohort is the day of their first view."""
    user_days = (
        filter_visits(behavior)
        .select("user_id", utc_day("ts").alias("event_day"))
        .distinct()
    )
    cohort_window = Window.partitionBy("cohort_day")
    return (
        user_days.withColumn(
            "cohort_day", F.min("event_day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", "event_day")
        .agg(count("*").alias("visitors"))
        .withColumn("cohort_size", min_by("visitors", "event_day").over(cohort_window))
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the users per item who reach each funnel step in order: view, add to cart, purchase."""
    keys = ["user_id", "item_id"]
    funnel_events = behavior.filter(
        all_not_null(*keys, "ts") & col("behavior").isin("pv", "cart", "buy")
    )
    funnel_events = with_preceding_aggregates(
        funnel_events, keys, ["ts", "seq"], viewed=greatest(has_behavior("pv"))
    )
    sort_key = struct("ts", "seq")
    return (
        funnel_events.groupBy(*keys)
        .agg(
            F.max(has_behavior("pv")).alias("viewed"),
            F.min(when(has_behavior("cart") & col("viewed"), sort_key)).alias(
                "first_cart"
            ),
            F.max(when(has_behavior("buy"), sort_key)).alias("last_buy"),
        )
        .filter("viewed")
        .groupBy("item_id")
        .agg(
            count("*").alias("viewers"),
            count("first_cart").alias("carted"),
            count_if(col("last_buy") > col("first_cart")).alias("bought"),
        )
    )
