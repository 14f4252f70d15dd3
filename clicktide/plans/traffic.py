"""Page views and unique visitors computed from the behaviour feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    struct,
)

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.functions.slots import (
    SLOT_BITS,
    bitmap_bit_mask,
    bitmap_word_index,
    visitor_slot,
)
from clicktide.functions.time import DAY, HOUR, MINUTE, period_end, period_start
from clicktide.operators.sequences import total, with_preceding_aggregates
from clicktide.operators.windows import Sliding, sliding_distinct_counts

VISITOR_WINDOW = Sliding(HOUR, 5 * MINUTE)
# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def window_end(window_size: timedelta) -> Column:
    return period_end("ts", window_size).alias("window_end")


def filter_views(behavior: DataFrame) -> DataFrame:
    return behavior.filter(has_behavior("pv") & all_not_null("ts"))


def filter_visits(behavior: DataFrame) -> DataFrame:
    """Keep page views with a non-null user ID."""
    return filter_views(behavior).filter(all_not_null("user_id"))


def page_views(behavior: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    return (
        filter_views(behavior)
        .groupBy(window_end(window_size))
        .agg(count("*").alias("pv"))
    )


def unique_visitors(behavior: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Count exact distinct users per tumbling window.

    Spark shuffles by window and user, so each window is spread across tasks.
    """
    return (
        filter_visits(behavior)
        .groupBy(window_end(window_size))
        .agg(count_distinct("user_id").alias("uv"))
    )


def sliding_unique_visitors(
    behavior: DataFrame, window: Sliding = VISITOR_WINDOW
) -> DataFrame:
    counts = sliding_distinct_counts(filter_visits(behavior), "user_id", window)
    return counts.withColumnsRenamed({"cnt": "pv", "members": "uv"})


def with_bitmap_slot(
    behavior: DataFrame, window_size: timedelta = HOUR, bits: int = SLOT_BITS
) -> DataFrame:
    """Assign each visit to a tumbling window and a slot in that window's visitor bitmap."""
    slot = visitor_slot("user_id", bits).alias("slot")
    return filter_visits(behavior).select(
        "seq", window_end(window_size), "user_id", "ts", slot
    )


def unique_visitors_bitmap(
    behavior: DataFrame,
    window_size: timedelta = HOUR,
    bit_widths: Sequence[int] = (12, 20, SLOT_BITS),
) -> DataFrame:
    """Compare the exact visitor count with estimates from bitmaps of ``2 ** slot_bits`` slots."""
    visitors = (
        filter_visits(behavior).select(window_end(window_size), "user_id").distinct()
    )
    hashed_visitors = visitors.select(
        "window_end", visitor_slot("user_id", max(bit_widths)).alias("widest")
    )
    slots = [
        struct(lit(bits).alias("slot_bits"), (col("widest") % 2**bits).alias("slot"))
        for bits in bit_widths
    ]
    return (
        hashed_visitors.select("window_end", inline(array(*slots)))
        .groupBy("window_end", "slot_bits", bitmap_word_index(col("slot")))
        .agg(
            count("*").alias("users"),
            bit_or(bitmap_bit_mask(col("slot"))).alias("word"),
        )
        .groupBy("window_end", "slot_bits")
        .agg(F.sum("users").alias("uv"), F.sum(bit_count("word")).alias("uv_bitmap"))
    )


def running_visitors(
    behavior: DataFrame, window_size: timedelta = HOUR, bits: int = SLOT_BITS
) -> DataFrame:
    """Return the first visit per window and bitmap slot, with the window's running count ``uv``."""
    visits = with_bitmap_slot(behavior, window_size, bits)
    first_visits = visits.groupBy("window_end", "slot").agg(
        F.min("seq").alias("seq"), min_by("user_id", "seq").alias("user_id")
    )
    counts = with_preceding_aggregates(
        first_visits, ["window_end"], ["seq"], like=visits, before=total(lit(1))
    )
    return counts.select(
        "seq", "window_end", "user_id", (col("before") + 1).alias("uv")
    )


def repeat_visits(
    behavior: DataFrame, window_size: timedelta = HOUR, bits: int = SLOT_BITS
) -> DataFrame:
    """Return visits whose bitmap slot was already set. The join key ``seq`` has no skew."""
    visits = with_bitmap_slot(behavior, window_size, bits)
    first_visits = visits.groupBy("window_end", "slot").agg(F.min("seq").alias("seq"))
    return visits.join(first_visits.select("seq"), "seq", "left_anti").drop("slot")


def build_hourly_sketches(behavior: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Aggregate visits per hour into an exact view count and a HyperLogLog sketch of user IDs."""
    return (
        filter_visits(behavior)
        .groupBy(period_start("ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("pv"), hll_sketch_agg("user_id", bits).alias("visitors"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of ``build_hourly_sketches`` into hourly, daily and all-time estimates."""
    hour = col("hour_start")
    day = period_start("hour_start", DAY)

    def build_period(grain: str, key: Column, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), key.alias("key"), start.alias("start"))

    all_time_key = lit(None).cast("timestamp")
    periods = array(
        build_period("hour", hour, hour),
        build_period("day", day, day),
        build_period("all", all_time_key, day),
    )
    return (
        sketches.select(inline(periods), "pv", "visitors")
        .groupBy("grain", "key")
        .agg(
            F.min("start").alias("period_start"),
            F.sum("pv").alias("pv"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
        )
        .drop("key")
    )
