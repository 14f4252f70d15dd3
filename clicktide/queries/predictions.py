"""Queries that train a model. Predictive models are evaluated on a held-out last day."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import reports
from clicktide.models import anomalies, forecast, segments
from clicktide.sources.tables import AD_CLICK_LOG, BEHAVIOR_LOG, LOGIN_LOG
from clicktide.storage import create_scratch_folder


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items to each user."""
    behavior = BEHAVIOR_LOG.read(spark, data_dir)
    return reports.recommend_items(
        behavior, create_scratch_folder(spark, "recommendations")
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known user's next-day purchase probability."""
    return reports.score_buyers(
        BEHAVIOR_LOG.read(spark, data_dir), create_scratch_folder(spark, "buyers")
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by favourite, add-to-cart and purchase activity."""
    return segments.segment_visitors(BEHAVIOR_LOG.read(spark, data_dir))


def category_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day's hourly page views per category."""
    return forecast.backtest(BEHAVIOR_LOG.read(spark, data_dir))


def click_flood_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, after ten clicks, the probability that a user will exceed an ad's daily click cap."""
    return reports.score_floods(
        AD_CLICK_LOG.read(spark, data_dir), create_scratch_folder(spark, "floods")
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each login's IP address, hour and outcome are for its account."""
    return anomalies.login_anomaly_scores(LOGIN_LOG.read(spark, data_dir))
