"""Next-day forecast of hourly page views per category.

Per-category hourly counts are noisy, and short spikes in an item's popularity do not recur the next
day. The forecast therefore blends them with a pooled estimate that has far fewer parameters: the
category's daily level times the global hourly profile. The blend weight is also fitted to history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, try_divide, zeroifnull

from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import HOUR, period_index_to_timestamp, utc_hour_of_day
from clicktide.models.training import list_active_days, with_day
from clicktide.plans.traffic import filter_views
from clicktide.storage import materialize

HOURS_PER_DAY = 24


def count_hourly_views(behavior: DataFrame) -> DataFrame:
    return (
        with_day(filter_views(behavior).filter(all_not_null("category_id")))
        .groupBy("category_id", "day", utc_hour_of_day("ts").alias("hour"))
        .agg(count("*").alias("pv"))
    )


def forecast_day(history: DataFrame, category_weight: float) -> DataFrame:
    """Return a one-day ``forecast`` per category and ``hour`` from ``count_hourly_views`` output."""
    num_days = len(list_active_days(history)) or 1
    views_by_hour = dict(history.groupBy("hour").agg(F.sum("pv")).collect())
    global_profile = [
        views_by_hour.get(hour, 0) / (sum(views_by_hour.values()) or 1)
        for hour in range(HOURS_PER_DAY)
    ]
    category_totals = history.groupBy("category_id").agg(F.sum("pv").alias("level"))
    category_hourly = history.groupBy("category_id", "hour").agg(
        F.sum("pv").alias("own")
    )
    blend = category_weight * zeroifnull("own") + (1 - category_weight) * col(
        "level"
    ) * col("share")
    return (
        category_totals.select(
            "*", posexplode(lit(global_profile)).alias("hour", "share")
        )
        .join(category_hourly, ["category_id", "hour"], "left")
        .select("category_id", "hour", (blend / num_days).alias("forecast"))
    )


def fit_category_weight(history: DataFrame) -> float:
    """Fit the blend weight of per-category hourly counts to the last day of ``history``.

    Uses univariate least squares. With fewer than two days of history, returns 0 so that the
    forecast falls back to the global profile.
    """
    days = list_active_days(history)
    if len(days) < 2:
        return 0.0
    training = history.filter(col("day") < days[-1])
    join_keys = ["category_id", "hour"]
    pooled, per_category = (forecast_day(training, weight) for weight in (0.0, 1.0))
    forecasts = pooled.toDF(*join_keys, "shared").join(
        per_category.toDF(*join_keys, "own"), join_keys
    )
    with_actuals = forecasts.join(
        history.filter(col("day") == days[-1]), join_keys, "left"
    )
    delta = col("own") - col("shared")
    residual = zeroifnull("pv") - col("shared")
    slope = with_actuals.agg(
        try_divide(F.sum(delta * residual), F.sum(delta * delta))
    ).first()[0]
    return round(min(max(slope or 0.0, 0.0), 1.0), 3)


def backtest(behavior: DataFrame) -> DataFrame:
    """Forecast the last day from the preceding days, and return forecast and actual views."""
    counts = materialize(count_hourly_views(behavior), "views")
    holdout_day = max(list_active_days(counts), default=0)
    history = counts.filter(col("day") < holdout_day)
    forecast = forecast_day(history, fit_category_weight(history))
    actual = counts.filter(col("day") == holdout_day)
    return forecast.join(actual, ["category_id", "hour"], "left").select(
        "category_id",
        period_index_to_timestamp(
            holdout_day * HOURS_PER_DAY + col("hour") + 1, HOUR
        ).alias("window_end"),
        zeroifnull("pv").alias("pv"),
        "forecast",
    )
