"""Queries on page requests."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files
from clicktide.plans import pages
from clicktide.queries import sql
from clicktide.sources.formats import ACCESS
from clicktide.sources.tables import ACCESS_LOG
from clicktide.sources.text import read_restored_lines
from clicktide.storage import create_scratch_folder
from clicktide.streaming.pages import HotUrls

_REQUESTS = sql.rows("access_log", sql.IS_PAGE_REQUEST)
_JUDGED = f"""(
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 1 SECOND AS watermark_ts
    FROM {sql.rows("access_log", "true")} QUALIFY {sql.IS_PAGE_REQUEST})"""


def _window_counts_sql(requests: str) -> str:
    return sql.count_per_window(sql.explode_windows(requests, 600, 5), "url")


def _read_watermarked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.with_request_watermark(ACCESS_LOG.read(spark, data_dir))


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per page in ten-minute windows sliding every five seconds."""
    return pages.url_view_counts(ACCESS_LOG.read(spark, data_dir))


URL_VIEW_COUNTS_SQL = f"SELECT * FROM {_window_counts_sql(_REQUESTS)}"


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages by requests in ten-minute windows sliding every five seconds."""
    return pages.hot_urls(ACCESS_LOG.read(spark, data_dir))


HOT_URLS_SQL = sql.top(_window_counts_sql(_REQUESTS), 5, "url")


def hot_urls_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five pages per window from access log files and write the reports."""
    lines = read_restored_lines(spark, data_dir, ACCESS)
    return files.hot_urls(lines, create_scratch_folder(spark, "hot-urls"))


HOT_URLS_FROM_FILES_SQL = sql.top(
    _window_counts_sql(sql.valid_lines("access", sql.IS_PAGE_REQUEST)), 5, "url"
)


def counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and late revisions per page and window, with one minute of allowed lateness."""
    return pages.accepted_counts(_read_watermarked_requests(spark, data_dir))


COUNTS_WITH_LATENESS_SQL = f"""
    SELECT window_end, url, count(*) AS cnt,
           count(*) FILTER (window_end <= watermark_ts) AS revisions
    FROM {sql.explode_windows(_JUDGED, 600, 5)}
    WHERE watermark_ts IS NULL OR window_end + INTERVAL 1 MINUTE > watermark_ts GROUP BY ALL"""


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page requests that arrived after all their windows had expired."""
    return pages.late_requests(_read_watermarked_requests(spark, data_dir))


LATE_EVENTS_SQL = f"""
    SELECT seq, ip, user_id, url, ts,
           time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 10 MINUTE AS last_window_end, watermark_ts
    FROM {_JUDGED} WHERE last_window_end + INTERVAL 1 MINUTE <= watermark_ts"""


def hot_urls_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top five pages per window, including requests up to one minute late."""
    return pages.hot_urls_revised(_read_watermarked_requests(spark, data_dir))


HOT_URLS_REVISED_SQL = sql.top(
    f"(SELECT window_end, url, cnt FROM ({COUNTS_WITH_LATENESS_SQL}))", 5, "url"
)


def hot_urls_revised_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five pages per window with a streaming query, updating on late requests."""
    requests = ACCESS_LOG.stream_by_arrival(spark, data_dir)
    return HotUrls(requests, create_scratch_folder(spark, "urls")).run_to_end()


HOT_URLS_REVISED_STREAM_SQL = HOT_URLS_REVISED_SQL


def hot_urls_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each window's top five pages for a dashboard to replay."""
    return pages.leaderboard_versions(_read_watermarked_requests(spark, data_dir))


def heavy_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (pages with at least 1% of a day's requests) with a fixed-size sketch."""
    return pages.heavy_hitter_urls(ACCESS_LOG.read(spark, data_dir))


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the visitor navigation graph."""
    return pages.url_importance(ACCESS_LOG.read(spark, data_dir))
