"""Queries on trending items."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files
from clicktide.plans import ads, items
from clicktide.queries import sql
from clicktide.queries.feeds import WHOLE_TOPIC_EVENTS_SQL, whole_topic
from clicktide.sources.formats import BEHAVIOR
from clicktide.sources.tables import AD_CLICK_LOG, BEHAVIOR_LOG
from clicktide.sources.text import read_restored_lines
from clicktide.storage import create_scratch_folder
from clicktide.streaming.items import HotItems

_VIEWS = sql.rows("behavior_log", "behavior = 'pv'", "item_id")


def _window_counts_sql(views: str, group_keys: str = "item_id") -> str:
    return sql.count_per_window(sql.explode_windows(views, 3600, 300), group_keys)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in one-hour windows sliding every five minutes."""
    return items.item_view_counts(BEHAVIOR_LOG.read(spark, data_dir))


ITEM_VIEW_COUNTS_SQL = f"SELECT * FROM {_window_counts_sql(_VIEWS)}"


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by views in one-hour windows sliding every five minutes."""
    return items.hot_items(BEHAVIOR_LOG.read(spark, data_dir))


HOT_ITEMS_SQL = sql.top(_window_counts_sql(_VIEWS), 3, "item_id")


def hot_items_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three items per window from behaviour text files and write the reports."""
    lines = read_restored_lines(spark, data_dir, BEHAVIOR)
    return files.hot_items(lines, create_scratch_folder(spark, "hot-items"))


HOT_ITEMS_FROM_FILES_SQL = sql.top(
    _window_counts_sql(sql.valid_lines("behavior", "behavior = 'pv'")), 3, "item_id"
)


def hot_items_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three items per window by streaming the behaviour topic."""
    return HotItems(
        spark, whole_topic(data_dir), create_scratch_folder(spark, "hot-items")
    ).run_to_end()


HOT_ITEMS_TOPIC_STREAM_SQL = sql.top(
    _window_counts_sql(
        f"(SELECT * FROM ({WHOLE_TOPIC_EVENTS_SQL}) WHERE behavior = 'pv')"
    ),
    3,
    "item_id",
)


def leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's top three items as a text report."""
    return items.item_reports(hot_items(spark, data_dir))


LEADERBOARD_TEXT_SQL = f"""
    SELECT window_end,
           strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || string_agg(
               chr(10) || 'No' || rank || ': item=' || item_id || ' views=' || cnt, '' ORDER BY rank
           ) AS report
    FROM ({HOT_ITEMS_SQL}) GROUP BY window_end"""


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by views per window and category."""
    return items.hot_items_by_category(BEHAVIOR_LOG.read(spark, data_dir))


HOT_ITEMS_BY_CATEGORY_SQL = sql.top(
    _window_counts_sql(
        f"(SELECT * FROM {_VIEWS} WHERE category_id IS NOT NULL)",
        "category_id, item_id",
    ),
    3,
    "item_id",
    groups="window_end, category_id",
)


def hot_items_without_flooders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items, excluding views by users blacklisted that day for click flooding."""
    blacklist = ads.blacklist(AD_CLICK_LOG.read(spark, data_dir))
    return items.hot_items_excluding_blacklist(
        BEHAVIOR_LOG.read(spark, data_dir), blacklist
    )


_MARKED_VIEWS = f"""(
    SELECT *, EXISTS (
        SELECT 1 FROM (
            SELECT user_id, ts::DATE AS event_day, ad_id
            FROM {sql.rows("ad_click_log", "true", "ad_id")} GROUP BY ALL HAVING count(*) > 100
        ) AS flood WHERE flood.user_id = view.user_id AND event_day = view.ts::DATE) AS barred
    FROM {_VIEWS} AS view)"""

HOT_ITEMS_WITHOUT_FLOODERS_SQL = sql.top(
    f"""(SELECT window_end, item_id, count(*) FILTER (NOT barred) AS cnt,
                count(*) FILTER (barred) AS dropped
         FROM {sql.explode_windows(_MARKED_VIEWS, 3600, 300)} GROUP BY ALL HAVING cnt > 0)""",
    3,
    "item_id",
)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive windows in the top three."""
    return items.leaderboard_streaks(hot_items(spark, data_dir))


HOT_ITEM_STREAKS_SQL = f"""
    WITH marked AS (
        SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
                  IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS opens
        FROM ({HOT_ITEMS_SQL}))
    SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
           count(*) AS window_count, min(rank) AS best_rank, max(cnt) AS peak_cnt
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
          FROM marked)
    GROUP BY item_id, streak"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items per hour with the largest hour-over-hour increase in views."""
    return items.rising_items(BEHAVIOR_LOG.read(spark, data_dir))


RISING_ITEMS_SQL = sql.top(
    f"""(WITH hourly AS (
             SELECT {sql.period_end()} AS window_end, item_id, count(*) AS cnt
             FROM {_VIEWS} GROUP BY ALL)
         SELECT this.*, coalesce(prior.cnt, 0) AS previous_cnt, this.cnt - previous_cnt AS gain
         FROM hourly AS this LEFT JOIN hourly AS prior
           ON prior.item_id = this.item_id AND prior.window_end = this.window_end - INTERVAL 1 HOUR
         WHERE gain > 0)""",
    3,
    "item_id",
    score="gain",
)


def mean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean event time of each item's views."""
    return items.mean_event_time(
        items.filter_item_views(BEHAVIOR_LOG.read(spark, data_dir)), ["item_id"]
    )


MEAN_EVENT_TIME_SQL = f"""
    SELECT item_id, count(*) AS views, avg(floor(epoch(ts))::BIGINT) AS mean_epoch_s
    FROM {_VIEWS} GROUP BY item_id"""
