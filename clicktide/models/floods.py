"""Predict whether a user will exceed an ad's daily click cap from their initial click rate."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    get,
    log1p,
    size,
    sort_array,
    unix_date,
    unix_millis,
    zip_with,
)

from clicktide.models.training import fit_classifier, get_last_day, with_day, with_score
from clicktide.operators.ranking import first_n_by_arrival
from clicktide.plans.ads import CAP_KEY, MAX_CLICKS, count_daily_clicks, with_cap_period
from clicktide.storage import materialize

NUM_INITIAL_CLICKS = 10
FEATURES = ("span", "typical_gap")


def build_initial_click_features(
    clicks: DataFrame,
    num_initial_clicks: int = NUM_INITIAL_CLICKS,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Build timing features from the initial clicks per user, ad and day, with a ``flooded`` label.

    One late click can inflate the span by hours, so the median gap is included as a robust feature.
    """
    if num_initial_clicks < 2:
        raise ValueError("a pace needs at least two clicks")
    times = col("times")
    end_times = F.slice(times, 2, num_initial_clicks - 1)
    start_times = F.slice(times, 1, num_initial_clicks - 1)
    gaps = zip_with(end_times, start_times, lambda end, start: end - start)
    initial_clicks = (
        first_n_by_arrival(
            with_cap_period(clicks), CAP_KEY, num_initial_clicks, "click_no"
        )
        .groupBy(*CAP_KEY)
        .agg(sort_array(collect_list(unix_millis("ts") / 1000)).alias("times"))
        .filter(size(times) == num_initial_clicks)
    )
    daily_totals = count_daily_clicks(clicks).filter(
        col("clicks") >= num_initial_clicks
    )
    return initial_clicks.join(daily_totals, list(CAP_KEY)).select(
        "user_id",
        "ad_id",
        "event_day",
        (col("clicks") > max_clicks).alias("flooded"),
        log1p(array_max(times) - array_min(times)).alias("span"),
        log1p(get(sort_array(gaps), (num_initial_clicks - 1) // 2)).alias(
            "typical_gap"
        ),
    )


def backtest(
    clicks: DataFrame,
    num_initial_clicks: int = NUM_INITIAL_CLICKS,
    max_clicks: int = MAX_CLICKS,
) -> tuple[PipelineModel, DataFrame]:
    """Train on all but the last day, and return the model and the last day's scores and labels."""
    is_holdout = unix_date("event_day") == get_last_day(
        with_day(with_cap_period(clicks))
    )
    examples = materialize(
        build_initial_click_features(clicks, num_initial_clicks, max_clicks), "openings"
    )
    model = fit_classifier(examples.filter(~is_holdout), FEATURES, "flooded")
    return model, with_score(model, examples.filter(is_holdout)).drop(*FEATURES)


def predict(
    model: PipelineModel,
    clicks: DataFrame,
    num_initial_clicks: int = NUM_INITIAL_CLICKS,
) -> DataFrame:
    """Score each user, ad and day with at least ``num_initial_clicks``, including partial days."""
    return with_score(
        model, build_initial_click_features(clicks, num_initial_clicks)
    ).drop("flooded", *FEATURES)
