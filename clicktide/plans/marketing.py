"""Marketing channel metrics computed from app events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, max_by, min_by, struct, when

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.functions.time import HOUR, SECOND, shift_timestamp
from clicktide.operators.windows import Sliding, sliding_counts

CHANNEL_WINDOW = Sliding(HOUR, 5 * SECOND)
ALL_CHANNELS = "total"


def filter_countable_events(events: DataFrame) -> DataFrame:
    """Drop uninstalls and events with a null behaviour or timestamp."""
    return events.filter(~has_behavior("UNINSTALL") & all_not_null("ts"))


def with_total_channel(events: DataFrame) -> DataFrame:
    return events.withColumn("channel", lit(ALL_CHANNELS))


def channel_counts(events: DataFrame, window: Sliding = CHANNEL_WINDOW) -> DataFrame:
    """Count events per channel and sliding window."""
    counts = sliding_counts(filter_countable_events(events), ["channel"], window)
    return counts.select(
        shift_timestamp("window_end", -window.size).alias("window_start"), "*"
    )


def total_counts(events: DataFrame, window: Sliding = CHANNEL_WINDOW) -> DataFrame:
    """Count events per sliding window across all channels."""
    return channel_counts(with_total_channel(events), window)


def channel_conversion(events: DataFrame) -> DataFrame:
    """Count users at each conversion stage per channel, using first-touch attribution."""
    event_order = struct("ts", "seq")
    is_install = has_behavior("INSTALL")
    is_uninstall = has_behavior("UNINSTALL")
    return (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(
            min_by("channel", event_order).alias("channel"),
            F.max(is_install).alias("installed"),
            F.max(has_behavior("PURCHASE")).alias("purchased"),
            max_by(is_install, when(is_install | is_uninstall, event_order)).alias(
                "kept"
            ),
        )
        .groupBy("channel")
        .agg(
            count("*").alias("users"),
            count_if("installed").alias("installers"),
            count_if("purchased").alias("purchasers"),
            count_if("kept").alias("still_installed"),
        )
    )
