"""Page view, unique visitor and session queries."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files, loads, reports
from clicktide.plans import journeys, traffic
from clicktide.queries import sql
from clicktide.sources.formats import BEHAVIOR
from clicktide.sources.tables import BEHAVIOR_LOG
from clicktide.sources.text import read_restored_lines
from clicktide.storage import create_scratch_folder
from clicktide.streaming.sessions import VisitorSessions
from clicktide.streaming.traffic import HourlyTraffic, PageViewsAtClose, RunningVisitors

_HOUR = f"{sql.period_end()} AS window_end"
_VIEWS = sql.rows("behavior_log", "behavior = 'pv'")
_VISITS = sql.rows("behavior_log", "behavior = 'pv'", "user_id")
_VIEW_LINES = sql.valid_lines("behavior", "behavior = 'pv'")
_SLOTTED = f"""(
    SELECT *, {_HOUR},
           list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
                       lambda slot, code: (slot * 61 + code) % (1 << 29)) AS slot
    FROM {_VISITS})"""


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return traffic.page_views(BEHAVIOR_LOG.read(spark, data_dir))


PAGE_VIEWS_SQL = f"SELECT {_HOUR}, count(*) AS pv FROM {_VIEWS} GROUP BY ALL"


def page_views_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour from behavior text files and write them to a table."""
    lines = read_restored_lines(spark, data_dir, BEHAVIOR)
    return files.page_views(lines, create_scratch_folder(spark, "page-views"))


PAGE_VIEWS_FROM_FILES_SQL = (
    f"SELECT {_HOUR}, count(*) AS pv FROM {_VIEW_LINES} GROUP BY ALL"
)


def page_views_at_close_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour at window close, along with the late views that were missed."""
    behavior = BEHAVIOR_LOG.stream_by_arrival(spark, data_dir)
    return PageViewsAtClose(
        behavior, create_scratch_folder(spark, "page-views")
    ).run_to_end()


PAGE_VIEWS_AT_CLOSE_STREAM_SQL = f"""
    SELECT window_end, count(*) FILTER (clock < window_end) AS pv,
           count(*) FILTER (clock >= window_end) AS missed
    FROM (SELECT behavior, {_HOUR}, max(ts) OVER (ORDER BY seq) AS clock
          FROM {sql.rows("behavior_log", "true")})
    WHERE behavior = 'pv' GROUP BY window_end"""


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per hour."""
    return traffic.unique_visitors(BEHAVIOR_LOG.read(spark, data_dir))


UNIQUE_VISITORS_SQL = (
    f"SELECT {_HOUR}, count(DISTINCT user_id) AS uv FROM {_VISITS} GROUP BY ALL"
)


def unique_visitors_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per hour from behavior text files and write them to a table."""
    lines = read_restored_lines(spark, data_dir, BEHAVIOR)
    return files.unique_visitors(lines, create_scratch_folder(spark, "visitors"))


UNIQUE_VISITORS_FROM_FILES_SQL = f"""
    SELECT {_HOUR}, count(DISTINCT user_id) AS uv FROM {_VIEW_LINES} GROUP BY ALL"""


def traffic_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count page views and exact unique visitors per hour from a stream."""
    behavior = BEHAVIOR_LOG.stream(spark, data_dir)
    return HourlyTraffic(behavior, create_scratch_folder(spark, "traffic")).run_to_end()


TRAFFIC_HOURLY_STREAM_SQL = f"""
    SELECT {_HOUR}, count(*) AS pv, count(DISTINCT user_id) AS uv FROM {_VIEWS} GROUP BY ALL"""


def upsert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly view and visitor counts in two incremental loads and return the table."""
    first_load, second_load = loads.split_by_arrival(BEHAVIOR_LOG.read(spark, data_dir))
    output_dir = create_scratch_folder(spark, "traffic")
    loads.merge_hourly_traffic(first_load, output_dir, load=1)
    return loads.merge_hourly_traffic(second_load, output_dir, load=2)


UPSERT_WINDOW_COUNTS_SQL = f"""
    SELECT {_HOUR}, count(*) AS pv, count(DISTINCT user_id) AS uv,
           nullif(count(DISTINCT user_id) FILTER (load = 1), 0) AS previous_uv,
           max(load) AS last_load
    FROM (SELECT *, if(2 * seq::HUGEINT <= (SELECT min(seq)::HUGEINT + max(seq) FROM behavior_log),
                       1, 2) AS load FROM {_VISITS})
    GROUP BY window_end"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors in one-hour windows sliding every five minutes."""
    return traffic.sliding_unique_visitors(BEHAVIOR_LOG.read(spark, data_dir))


SLIDING_UNIQUE_VISITORS_SQL = f"""
    SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM {sql.explode_windows(_VISITS, 3600, 300)} GROUP BY ALL"""


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact hourly visitor count with estimates from three bitmap sizes."""
    return traffic.unique_visitors_bitmap(BEHAVIOR_LOG.read(spark, data_dir))


UNIQUE_VISITORS_BITMAP_SQL = f"""
    SELECT window_end, slot_bits, count(DISTINCT user_id) AS uv,
           count(DISTINCT slot % (1 << slot_bits)) AS uv_bitmap
    FROM (SELECT *, unnest([12, 20, 29]) AS slot_bits FROM {_SLOTTED}) GROUP BY ALL"""


def unique_visitors_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall unique visitors from stored hourly sketches."""
    behavior = BEHAVIOR_LOG.read(spark, data_dir)
    return reports.visitor_rollup(behavior, create_scratch_folder(spark, "sketches"))


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running hourly visitor count at each page view that increments it."""
    return traffic.running_visitors(BEHAVIOR_LOG.read(spark, data_dir))


RUNNING_VISITORS_SQL = f"""
    SELECT seq, window_end, user_id, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS uv
    FROM (SELECT * FROM {_SLOTTED} QUALIFY seq = min(seq) OVER (PARTITION BY window_end, slot))"""


def repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views whose visitor hash slot was already seen in the same hour."""
    return traffic.repeat_visits(BEHAVIOR_LOG.read(spark, data_dir))


REPEAT_VISITS_SQL = f"""
    SELECT seq, window_end, user_id, ts FROM {_SLOTTED}
    QUALIFY seq > min(seq) OVER (PARTITION BY window_end, slot)"""


def running_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per hour from a stream, using bounded state."""
    behavior = BEHAVIOR_LOG.stream(spark, data_dir)
    return RunningVisitors(
        behavior, create_scratch_folder(spark, "visitors")
    ).run_to_end()


RUNNING_VISITORS_STREAM_SQL = f"""
    SELECT window_end, count(DISTINCT slot) AS uv, count(*) - uv AS repeat_visits
    FROM {_SLOTTED} GROUP BY window_end"""


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize each user's events with a 30-minute inactivity gap."""
    behavior = BEHAVIOR_LOG.stream(spark, data_dir)
    return VisitorSessions(
        behavior, create_scratch_folder(spark, "sessions")
    ).run_to_end()


VISITOR_SESSIONS_STREAM_SQL = f"""
    WITH marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
        FROM {sql.rows("behavior_log", "true", "user_id")})
    SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit
          FROM marked)
    GROUP BY user_id, visit"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitor retention by first-seen date cohort."""
    return journeys.visitor_retention(BEHAVIOR_LOG.read(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
    WITH cohorts AS (SELECT user_id, min(ts)::DATE AS cohort_day FROM {_VISITS} GROUP BY user_id),
         sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
    SELECT cohort_day, ts::DATE AS event_day, count(DISTINCT user_id) AS visitors, cohort_size,
           visitors / cohort_size AS retention
    FROM {_VISITS} JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
    GROUP BY cohort_day, event_day, cohort_size"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the view, cart and purchase funnel for each item."""
    return journeys.purchase_funnel(BEHAVIOR_LOG.read(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
    WITH steps AS (
        SELECT user_id, item_id, behavior, [epoch_us(ts), seq] AS moment
        FROM {sql.rows("behavior_log", "true", "user_id", "item_id")})
    SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carted,
           count(DISTINCT b.user_id) AS bought
    FROM (FROM steps WHERE behavior = 'pv') AS v
    LEFT JOIN (FROM steps WHERE behavior = 'cart') AS c
      ON c.user_id = v.user_id AND c.item_id = v.item_id AND c.moment > v.moment
    LEFT JOIN (FROM steps WHERE behavior = 'buy') AS b
      ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.moment > c.moment
    GROUP BY v.item_id"""
