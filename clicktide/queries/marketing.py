"""Queries on marketing channels."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans import marketing
from clicktide.queries import sql
from clicktide.sources.tables import APP_EVENTS
from clicktide.storage import create_scratch_folder
from clicktide.streaming.marketing import ChannelCounts, TotalCounts


def _window_counts_sql(channel_expr: str) -> str:
    return f"""
        SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, {channel_expr} AS channel,
               count(*) AS cnt
        FROM {sql.explode_windows(sql.rows("app_events", "behavior <> 'UNINSTALL'"), 3600, 5)}
        GROUP BY ALL"""


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-uninstall app events per channel in one-hour windows sliding every five seconds."""
    return marketing.channel_counts(APP_EVENTS.read(spark, data_dir))


def channel_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windowed app event counts per channel with a streaming query."""
    events = APP_EVENTS.stream(spark, data_dir)
    return ChannelCounts(events, create_scratch_folder(spark, "channels")).run_to_end()


CHANNEL_COUNTS_SQL = _window_counts_sql("channel")
CHANNEL_COUNTS_STREAM_SQL = CHANNEL_COUNTS_SQL


def total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all non-uninstall app events in one-hour windows sliding every five seconds."""
    return marketing.total_counts(APP_EVENTS.read(spark, data_dir))


def total_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windowed app event counts across all channels with a streaming query."""
    events = APP_EVENTS.stream(spark, data_dir)
    return TotalCounts(events, create_scratch_folder(spark, "totals")).run_to_end()


TOTAL_COUNTS_SQL = _window_counts_sql("'total'")
TOTAL_COUNTS_STREAM_SQL = TOTAL_COUNTS_SQL


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who installed, purchased and still have the app, by first-touch channel."""
    return marketing.channel_conversion(APP_EVENTS.read(spark, data_dir))


CHANNEL_CONVERSION_SQL = f"""
    SELECT channels[1] AS channel, count(*) AS users,
           count(*) FILTER (list_contains(steps, 'INSTALL')) AS installers,
           count(*) FILTER (list_contains(steps, 'PURCHASE')) AS purchasers,
           count(*) FILTER ([s FOR s IN steps IF s IN ('INSTALL', 'UNINSTALL')][-1] = 'INSTALL')
               AS still_installed
    FROM (SELECT list(channel ORDER BY ts, seq) AS channels,
                 list(behavior ORDER BY ts, seq) AS steps
          FROM {sql.rows("app_events", "true", "user_id")} GROUP BY user_id)
    GROUP BY channel"""
