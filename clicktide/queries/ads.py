"""Queries on ad clicks."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files
from clicktide.plans import ads
from clicktide.queries import sql
from clicktide.sources.formats import AD_CLICK
from clicktide.sources.tables import AD_CLICK_LOG, BEHAVIOR_LOG
from clicktide.sources.text import stream_restored_lines, read_restored_lines
from clicktide.storage import create_scratch_folder
from clicktide.streaming.ads import (
    AdReach,
    CappedProvinceClicks,
    ClickBlacklist,
    ProvinceClicks,
)
from clicktide.streaming.text import TextParsingJob

SHOP_ZONE = "Asia/Kolkata"

_NUMBERED = f"""(
    SELECT *,
           row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY seq)::INT AS click_no
    FROM {sql.rows("ad_click_log", "true", "user_id", "ad_id")})"""


def _province_counts_sql(clicks: str) -> str:
    return f"SELECT * FROM {sql.count_per_window(sql.explode_windows(clicks, 3600, 5), 'province')}"


def province_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province in one-hour windows that slide every five seconds."""
    return ads.province_clicks(AD_CLICK_LOG.read(spark, data_dir))


PROVINCE_CLICKS_SQL = _province_counts_sql(sql.rows("ad_click_log", "true"))


def province_clicks_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province from text files and write the result to a table."""
    lines = read_restored_lines(spark, data_dir, AD_CLICK)
    return files.province_clicks(lines, create_scratch_folder(spark, "provinces"))


def province_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province with a streaming job that reads raw text files."""
    feeds = {AD_CLICK: stream_restored_lines(spark, data_dir, AD_CLICK)}
    return TextParsingJob(
        ProvinceClicks, feeds, create_scratch_folder(spark, "provinces")
    ).run_to_end()


PROVINCE_CLICKS_FROM_FILES_SQL = _province_counts_sql(sql.valid_lines("ad_click"))
PROVINCE_CLICKS_STREAM_SQL = PROVINCE_CLICKS_FROM_FILES_SQL


def cap_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first 100 clicks per user, ad and day."""
    return ads.cap_clicks(AD_CLICK_LOG.read(spark, data_dir))


CAP_CLICKS_SQL = f"SELECT * FROM {_NUMBERED} WHERE click_no <= 100"


def province_clicks_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province, excluding clicks over the daily cap."""
    return ads.province_clicks(cap_clicks(spark, data_dir))


def province_clicks_capped_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capped ad clicks per province with a streaming job that also warns of click floods."""
    clicks = AD_CLICK_LOG.stream_by_arrival(spark, data_dir)
    return CappedProvinceClicks(
        clicks, create_scratch_folder(spark, "provinces")
    ).run_to_end()


PROVINCE_CLICKS_CAPPED_SQL = _province_counts_sql(f"({CAP_CLICKS_SQL})")
PROVINCE_CLICKS_CAPPED_STREAM_SQL = PROVINCE_CLICKS_CAPPED_SQL


def blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day with more than 100 clicks."""
    return ads.blacklist_warnings(AD_CLICK_LOG.read(spark, data_dir))


BLACKLIST_WARNINGS_SQL = f"""
    SELECT user_id, ad_id, ts::DATE AS event_day, seq, ts,
           'More than 100 clicks on this ad in one day' AS msg
    FROM {_NUMBERED} WHERE click_no = 101"""


def click_blacklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist users over the click cap until the shop's local midnight, with a streaming job."""
    clicks = AD_CLICK_LOG.stream_by_arrival(spark, data_dir)
    return ClickBlacklist(
        clicks, create_scratch_folder(spark, "blacklist"), zone=SHOP_ZONE
    ).run_to_end()


CLICK_BLACKLIST_STREAM_SQL = f"""
    SELECT user_id, ad_id, local_day, seq, ts,
           timezone('UTC', timezone('{SHOP_ZONE}', local_day + INTERVAL 1 DAY)) AS expires_at,
           count(*) OVER entry - 100 AS dropped_clicks
    FROM (SELECT *, timezone('{SHOP_ZONE}', timezone('UTC', ts))::DATE AS local_day
          FROM {sql.rows("ad_click_log", "true", "user_id", "ad_id")})
    WINDOW entry AS (PARTITION BY user_id, ad_id, local_day)
    QUALIFY row_number() OVER (entry ORDER BY seq) = 101"""


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks kept and dropped by the daily cap, per ad and day."""
    return ads.fraud_impact(AD_CLICK_LOG.read(spark, data_dir))


AD_FRAUD_IMPACT_SQL = f"""
    SELECT ad_id, ts::DATE AS event_day, count(*) AS total_clicks, count(DISTINCT user_id) AS users,
           count(*) FILTER (click_no <= 100) AS kept_clicks,
           count(*) FILTER (click_no > 100) AS dropped_clicks,
           count(*) FILTER (click_no = 101) AS flooders
    FROM {_NUMBERED} GROUP BY ALL"""


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per province and hour, after applying the daily cap."""
    return ads.top_ads_by_province(AD_CLICK_LOG.read(spark, data_dir))


TOP_ADS_BY_PROVINCE_SQL = sql.top(
    sql.count_per_window(
        f"(SELECT *, {sql.period_end()} AS window_end FROM ({CAP_CLICKS_SQL}))",
        "province, ad_id",
    ),
    3,
    "ad_id",
    groups="window_end, province",
)


def ad_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last capped ad click in the preceding 24 hours."""
    behavior = BEHAVIOR_LOG.read(spark, data_dir)
    return ads.attribute_purchases(behavior, AD_CLICK_LOG.read(spark, data_dir))


AD_CLICK_ATTRIBUTION_SQL = f"""
    SELECT b.seq AS buy_seq, b.user_id, item_id, b.ts AS buy_ts, ad_id, c.ts AS click_ts
    FROM {sql.rows("behavior_log", "behavior = 'buy'", "user_id")} AS b
    LEFT JOIN ({CAP_CLICKS_SQL}) AS c
      ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - INTERVAL 24 HOUR AND b.ts
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1"""


def ad_reach_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and approximate distinct users per ad and day with a streaming job."""
    clicks = AD_CLICK_LOG.stream(spark, data_dir)
    return AdReach(clicks, create_scratch_folder(spark, "reach")).run_to_end()
