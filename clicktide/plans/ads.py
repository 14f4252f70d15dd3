"""Ad click analytics, with a daily click cap that excludes click floods from the metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_utc_timestamp,
    least,
    lit,
    struct,
    to_utc_timestamp,
    when,
)

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.functions.time import (
    DAY,
    HOUR,
    SECOND,
    period_index_to_timestamp,
    period_end,
    period_index,
    shift_timestamp,
    utc_day,
)
from clicktide.operators.ranking import first_n_by_arrival, top_n
from clicktide.operators.sequences import aggregate_as_of, latest
from clicktide.operators.windows import Sliding, sliding_counts
from clicktide.storage import materialize

CLICK_WINDOW = Sliding(HOUR, 5 * SECOND)
MAX_CLICKS = 100
UTC = "UTC"
# The cap applies per user, ad and event-time period.
CAP_KEY = ("user_id", "ad_id", "event_day", "period")


def with_cap_period(
    clicks: DataFrame, period: timedelta = DAY, time_zone: str = UTC
) -> DataFrame:
    """Add the cap ``period`` index and its start date, ``event_day``, to each valid click.

    Clicks with a null user, ad or timestamp are dropped. Periods follow local time in
    ``time_zone``, so a day runs from one local midnight to the next, even when a daylight saving
    transition makes it 23 or 25 hours long.
    """
    local_period = period_index(from_utc_timestamp("ts", time_zone), period)
    valid_clicks = clicks.filter(all_not_null("user_id", "ad_id", "ts")).withColumn(
        "period", local_period
    )
    return valid_clicks.withColumn(
        "event_day", utc_day(period_index_to_timestamp(col("period"), period))
    )


def period_expiry(period: timedelta = DAY, time_zone: str = UTC) -> Column:
    """Return the end timestamp of the ``period`` added by ``with_cap_period``."""
    return to_utc_timestamp(
        period_index_to_timestamp(col("period") + 1, period), time_zone
    )


def province_clicks(clicks: DataFrame, window: Sliding = CLICK_WINDOW) -> DataFrame:
    """Count clicks per province and sliding window."""
    return sliding_counts(clicks.filter(all_not_null("ts")), ["province"], window)


def cap_clicks(
    clicks: DataFrame,
    max_clicks: int = MAX_CLICKS,
    period: timedelta = DAY,
    time_zone: str = UTC,
) -> DataFrame:
    """Keep the first ``max_clicks`` per user, ad and period, numbered by arrival in ``click_no``."""
    numbered_clicks = first_n_by_arrival(
        with_cap_period(clicks, period, time_zone), CAP_KEY, max_clicks, "click_no"
    )
    return numbered_clicks.drop("event_day", "period")


def blacklist_warnings(
    clicks: DataFrame,
    max_clicks: int = MAX_CLICKS,
    period: timedelta = DAY,
    time_zone: str = UTC,
) -> DataFrame:
    """Return one warning per user, ad and period, for the first click that exceeds the cap."""
    clicks_with_period = with_cap_period(clicks, period, time_zone)
    numbered_clicks = first_n_by_arrival(
        clicks_with_period, CAP_KEY, max_clicks + 1, "click_no"
    )
    return select_cap_warnings(numbered_clicks, max_clicks, period)


def select_cap_warnings(
    numbered_clicks: DataFrame, max_clicks: int, period: timedelta = DAY
) -> DataFrame:
    """Build cap warnings from clicks that already have a ``click_no`` column."""
    period_label = "day" if period == DAY else "period"
    message = lit(f"More than {max_clicks} clicks on this ad in one {period_label}")
    first_over_cap = numbered_clicks.filter(col("click_no") == max_clicks + 1)
    return first_over_cap.select(
        "user_id", "ad_id", "event_day", "seq", "ts", message.alias("msg")
    )


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    return with_cap_period(clicks).groupBy(*CAP_KEY).agg(count("*").alias("clicks"))


def blacklist(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Return the distinct ``user_id`` and ``event_day`` pairs that exceed the cap on any ad."""
    over_cap = count_daily_clicks(clicks).filter(col("clicks") > max_clicks)
    return over_cap.select("user_id", "event_day").distinct()


def fraud_impact(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Count the clicks kept and dropped by the cap per ad and day, using totals to avoid a sort."""
    click_count = col("clicks")
    capped_count = least(click_count, lit(max_clicks))
    return (
        count_daily_clicks(clicks)
        .groupBy("ad_id", "event_day")
        .agg(
            F.sum(click_count).alias("total_clicks"),
            count("*").alias("users"),
            F.sum(capped_count).alias("kept_clicks"),
            F.sum(click_count - capped_count).alias("dropped_clicks"),
            count_if(click_count > max_clicks).alias("flooders"),
        )
    )


def top_ads_by_province(
    clicks: DataFrame,
    window_size: timedelta = HOUR,
    top: int = 3,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Rank ads per province and tumbling window by their capped click count."""
    counts = (
        cap_clicks(clicks, max_clicks)
        .groupBy(period_end("ts", window_size).alias("window_end"), "province", "ad_id")
        .agg(count("*").alias("cnt"))
    )
    return top_n(counts, ["window_end", "province"], "cnt", "ad_id", top)


def attribute_purchases(
    behavior: DataFrame,
    clicks: DataFrame,
    lookback: timedelta = DAY,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Attribute each purchase to the buyer's last capped click within ``lookback``, if any."""
    event_time = col("ts").alias("at")
    capped_clicks = materialize(
        cap_clicks(clicks, max_clicks).select("user_id", "seq", "ad_id", event_time),
        "kept",
    )
    purchases = behavior.filter(has_behavior("buy") & all_not_null("user_id", "ts"))
    click = when(all_not_null("ad_id"), struct("ad_id", "at"))
    probes = purchases.select("seq", "user_id", "item_id", event_time)
    matched = aggregate_as_of(probes, capped_clicks, ["user_id"], click=latest(click))
    attributed_click = when(
        col("click.at") >= shift_timestamp("at", -lookback), col("click")
    )
    return matched.select(
        col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        col("at").alias("buy_ts"),
        attributed_click["ad_id"].alias("ad_id"),
        attributed_click["at"].alias("click_ts"),
    )
