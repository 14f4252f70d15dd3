"""Trending item analytics based on the behaviour feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lag,
    lit,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.functions.time import (
    HOUR,
    MINUTE,
    period_end,
    period_index,
    shift_timestamp,
    utc_day,
)
from clicktide.operators.contenders import Contest
from clicktide.operators.ranking import format_leaderboard, top_n
from clicktide.operators.skew import lookup_join
from clicktide.operators.windows import Sliding, sliding_counts, sum_sliding_runs
from clicktide.storage import materialize

ITEM_WINDOW = Sliding(HOUR, 5 * MINUTE)
TOP_ITEMS = 3


def filter_item_views(behavior: DataFrame) -> DataFrame:
    return behavior.filter(has_behavior("pv") & all_not_null("item_id", "ts"))


def item_view_counts(behavior: DataFrame, window: Sliding = ITEM_WINDOW) -> DataFrame:
    """Count views per item and sliding window."""
    return sliding_counts(filter_item_views(behavior), ["item_id"], window)


def hot_items(
    behavior: DataFrame, window: Sliding = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank the most viewed items in each window."""
    return Contest(filter_item_views(behavior), "item_id", window, top).board()


def item_reports(board: DataFrame) -> DataFrame:
    """Format a ``hot_items`` leaderboard as one text report per window."""
    return format_leaderboard(
        board, concat(lit("item="), "item_id", lit(" views="), "cnt")
    )


def hot_items_by_category(
    behavior: DataFrame, window: Sliding = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items within each category, using the ``category_id`` recorded on each view."""
    views = filter_item_views(behavior).filter(all_not_null("category_id"))
    return Contest(views, "item_id", window, top, groups=["category_id"]).board()


def hot_items_excluding_blacklist(
    behavior: DataFrame,
    blacklist: DataFrame,
    window: Sliding = ITEM_WINDOW,
    top: int = TOP_ITEMS,
) -> DataFrame:
    """Rank items excluding views by blacklisted users, and count those views in ``dropped``.

    ``blacklist`` has one row per ``user_id`` and ``event_day`` on which that user is blacklisted.
    """
    blacklist_flags = materialize(blacklist.withColumn("barred", lit(1)), "blacklist")
    views = filter_item_views(behavior).select(
        "seq", "user_id", "item_id", "ts", utc_day("ts").alias("event_day")
    )
    flagged_views = lookup_join(
        views, blacklist_flags, ["user_id", "event_day"], "left"
    )
    dropped = zeroifnull("barred")
    pruner = Contest(flagged_views, "item_id", window, top, weight=1 - dropped)
    runs = sum_sliding_runs(
        pruner.contenders(), ["item_id"], window, cnt=1 - dropped, dropped=dropped
    )
    return pruner.rank(runs)


def leaderboard_streaks(
    board: DataFrame, slide: timedelta = ITEM_WINDOW.slide
) -> DataFrame:
    """Find each item's streaks of consecutive windows on a leaderboard with few rows per window."""
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        board.withColumn("streak", period_index("window_end", slide) - row_number)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def rising_items(
    behavior: DataFrame, window_size: timedelta = HOUR, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by their increase in views over the immediately preceding tumbling window."""
    counts = (
        filter_item_views(behavior)
        .groupBy(period_end("ts", window_size).alias("window_end"), "item_id")
        .agg(count("*").alias("cnt"))
    )
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = lag("window_end").over(item_window) == shift_timestamp(
        "window_end", -window_size
    )
    gains = counts.withColumn(
        "previous_cnt", when(is_consecutive, lag("cnt").over(item_window)).otherwise(0)
    ).withColumn("gain", col("cnt") - col("previous_cnt"))
    return top_n(gains.filter(col("gain") > 0), ["window_end"], "gain", "item_id", top)


def mean_event_time(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the whole epoch seconds per key. A decimal sum stays exact at any row count."""
    total_seconds = F.sum(unix_seconds("ts").cast("decimal(20, 0)")).cast("double")
    return events.groupBy(*keys).agg(
        count("ts").alias("views"),
        try_divide(total_seconds, count("ts")).alias("mean_epoch_s"),
    )
