"""Batch jobs that build tables and models from stored feeds for downstream consumers."""

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from clicktide.models import floods, propensity, recommendations
from clicktide.operators.bands import Band
from clicktide.plans import feeds, payments, traffic
from clicktide.plans.ads import MAX_CLICKS
from clicktide.plans.orders import PAY_DEADLINE
from clicktide.sinks.outputs import JobOutputs


def alert_feed(
    logins: DataFrame, clicks: DataFrame, orders: DataFrame, output: str
) -> DataFrame:
    """Write all alert types to ``alerts``, partitioned by label."""
    outputs = JobOutputs(logins.sparkSession, output, "alert-feed")
    return outputs.replace("alerts", feeds.alerts(logins, clicks, orders), ["label"])


def settlement_ledger(
    orders: DataFrame,
    receipts: DataFrame,
    output: str,
    *,
    within: timedelta = PAY_DEADLINE,
    band: Band = payments.WAIT_BAND,
) -> DataFrame:
    """Write each order's lifecycle, from creation to receipt, to ``ledger``."""
    outputs = JobOutputs(orders.sparkSession, output, "settlement-ledger")
    return outputs.replace(
        "ledger", payments.settlement_ledger(orders, receipts, within, band)
    )


def visitor_rollup(behavior: DataFrame, output: str) -> DataFrame:
    """Write hourly visitor ``sketches`` and roll them up into ``estimates`` for all periods."""
    outputs = JobOutputs(behavior.sparkSession, output, "visitor-rollup")
    sketches_df = outputs.replace("sketches", traffic.build_hourly_sketches(behavior))
    return outputs.replace("estimates", traffic.roll_up_sketches(sketches_df))


def recommend_items(behavior: DataFrame, output: str, *, top: int = 10) -> DataFrame:
    """Train on all but the last day and write each user's top unseen items to ``recommendations``."""
    outputs = JobOutputs(behavior.sparkSession, output, "recommend-items")
    top_items_df = recommendations.recommend(
        recommendations.select_training_events(behavior), top
    )
    return outputs.replace("recommendations", top_items_df)


def score_buyers(behavior: DataFrame, output: str) -> DataFrame:
    """Train and save a purchase propensity ``model`` and its ``scores`` for the held-out last day."""
    outputs = JobOutputs(behavior.sparkSession, output, "score-buyers")
    return _save_model_and_scores(outputs, *propensity.backtest(behavior))


def score_floods(
    clicks: DataFrame,
    output: str,
    *,
    opening: int = floods.NUM_INITIAL_CLICKS,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Train and save a click flood ``model`` and its ``scores`` for the held-out last day."""
    outputs = JobOutputs(clicks.sparkSession, output, "score-floods")
    return _save_model_and_scores(
        outputs, *floods.backtest(clicks, opening, max_clicks)
    )


def predict_buyers(behavior: DataFrame, output: str, *, model: str) -> DataFrame:
    """Write next-day purchase ``scores`` using the ``model`` directory saved by ``score-buyers``."""
    outputs = JobOutputs(behavior.sparkSession, output, "predict-buyers")
    return outputs.replace(
        "scores", propensity.predict(PipelineModel.load(model), behavior)
    )


def predict_floods(
    clicks: DataFrame,
    output: str,
    *,
    model: str,
    opening: int = floods.NUM_INITIAL_CLICKS,
) -> DataFrame:
    """Write flood ``scores`` for new clicks using the ``model`` directory saved by ``score-floods``."""
    outputs = JobOutputs(clicks.sparkSession, output, "predict-floods")
    return outputs.replace(
        "scores", floods.predict(PipelineModel.load(model), clicks, opening)
    )


def _save_model_and_scores(
    outputs: JobOutputs, model: PipelineModel, scores_df: DataFrame
) -> DataFrame:
    model.write().overwrite().save(outputs.folder("model").uri)
    return outputs.replace("scores", scores_df)
