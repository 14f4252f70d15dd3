"""Next-day purchase propensity from each user's views, favourites, cart adds and purchases."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log1p, when

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.models.training import (
    list_active_days,
    fit_classifier,
    with_day,
    with_score,
)
from clicktide.storage import materialize

FEATURES = ("pv", "fav", "cart", "buy")


def count_daily_activity(behavior: DataFrame) -> DataFrame:
    """Count each user's events per day and behaviour."""
    events = with_day(behavior.filter(all_not_null("user_id", "ts")))
    counts = (count_if(has_behavior(name)).alias(name) for name in FEATURES)
    return events.groupBy("user_id", "day").agg(*counts)


def build_examples(
    activity: DataFrame, target_day: int, num_history_days: int
) -> DataFrame:
    """Build features for users active before ``target_day``, with a ``bought`` label for that day.

    Features are daily rates, so that histories of different lengths are on the same scale.
    """
    is_history = col("day") < target_day
    rates = (
        log1p(F.sum(when(is_history, col(name))) / max(num_history_days, 1)).alias(name)
        for name in FEATURES
    )
    bought = F.max((col("day") == target_day) & (col("buy") > 0)).alias("bought")
    return (
        activity.groupBy("user_id").agg(*rates, bought).filter(all_not_null(*FEATURES))
    )


def backtest(behavior: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Train on the penultimate day's labels; return the model and last-day scores and labels."""
    activity = materialize(count_daily_activity(behavior), "activity")
    *history_days, holdout_day = list_active_days(activity) or [0]
    *feature_days, target_day = history_days or [holdout_day - 1]
    training = activity.filter(col("day") < holdout_day)
    model = fit_classifier(
        build_examples(training, target_day, len(feature_days)), FEATURES, "bought"
    )
    scored = with_score(model, build_examples(activity, holdout_day, len(history_days)))
    return model, scored.select("user_id", "bought", "score")


def predict(model: PipelineModel, behavior: DataFrame) -> DataFrame:
    """Predict each user's purchase probability for the day after the last one in ``behavior``."""
    activity = materialize(count_daily_activity(behavior), "activity")
    days = list_active_days(activity)
    examples = build_examples(activity, max(days, default=0) + 1, len(days))
    return with_score(model, examples).select("user_id", "score")
