"""Queries for feed ingestion, validation, landing and profiling."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import ingest, reports
from clicktide.plans import feeds
from clicktide.queries import sql
from clicktide.queries.ads import BLACKLIST_WARNINGS_SQL
from clicktide.queries.logins import LOGIN_FAIL_PAIRS_SQL
from clicktide.queries.orders import ORDER_PAY_TIMEOUT_SQL
from clicktide.sources import formats, tables
from clicktide.sources.text import landed_lines, read_restored_lines
from clicktide.sources.topic import DEFAULT_GROUP, EARLIEST, Subscription
from clicktide.storage import create_scratch_folder
from clicktide.streaming.topics import TopicLanding, TopicTail
from clicktide.streaming.traffic import DistinctEvents

RECORD_TABLES = (
    tables.BEHAVIOR_LOG,
    tables.ACCESS_LOG,
    tables.APP_EVENTS,
    tables.AD_CLICK_LOG,
    tables.LOGIN_LOG,
    tables.ORDER_LOG,
    tables.RECEIPT_LOG,
)


def whole_topic(data_dir: str) -> Subscription:
    """Subscribe a new consumer group to the stored behaviour topic from the earliest offset."""
    return Subscription(stored=tables.BEHAVIOR_TOPIC.path_in(data_dir), start=EARLIEST)


def _ingest(spark: SparkSession, data_dir: str, feed: formats.LineFormat) -> DataFrame:
    lines = landed_lines(spark, data_dir, feed)
    return ingest.ingest(lines, create_scratch_folder(spark, "ingest"), feed=feed)


def _line_status_sql(feed: str, *columns: str) -> str:
    fields = ", ".join(
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in (*columns, "ts")
    )
    return f"SELECT seq, status, {fields} FROM {sql.PARSED_LINES[feed]}"


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load behaviour lines into a typed table with a parse status per line."""
    return _ingest(spark, data_dir, formats.BEHAVIOR)


INGEST_BEHAVIOR_SQL = _line_status_sql(
    "behavior", "user_id", "item_id", "category_id", "behavior"
)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load access log lines into a typed table with a parse status per line."""
    return _ingest(spark, data_dir, formats.ACCESS)


INGEST_ACCESS_LOG_SQL = _line_status_sql(
    "access", "ip", "user_id", "http_method", "url"
)


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ad click lines into a typed table with a parse status per line."""
    return _ingest(spark, data_dir, formats.AD_CLICK)


INGEST_AD_CLICKS_SQL = _line_status_sql(
    "ad_click", "user_id", "ad_id", "province", "city"
)


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load login lines into a typed table with a parse status per line."""
    return _ingest(spark, data_dir, formats.LOGIN)


INGEST_LOGINS_SQL = _line_status_sql("login", "user_id", "ip", "event_type")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines into a typed table with a parse status per line."""
    return _ingest(spark, data_dir, formats.ORDER)


INGEST_ORDERS_SQL = _line_status_sql("order", "order_id", "event_type", "tx_id")


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load receipt lines into a typed table with a parse status per line."""
    return _ingest(spark, data_dir, formats.RECEIPT)


INGEST_RECEIPTS_SQL = _line_status_sql("receipt", "tx_id", "pay_channel")


def strict_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file, accepting only those with no malformed lines."""
    lines = tables.LANDED_LINES.read(spark, data_dir)
    return ingest.validate_files(lines, create_scratch_folder(spark, "validation"))


_GOOD_SEQS = " UNION ALL ".join(
    f"SELECT seq FROM {sql.valid_lines(f)}" for f in sql.PARSED_LINES
)

STRICT_FILE_VALIDATION_SQL = f"""
    SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (bad) AS bad_lines,
           min(line_no) FILTER (bad) AS first_bad_line, NOT bool_or(bad) AS accepted
    FROM (SELECT *, seq NOT IN ({_GOOD_SEQS}) AS bad FROM landed_lines) GROUP BY feed, file_name"""


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish behaviour lines as keyless records to a directory that stands in for a broker."""
    lines = read_restored_lines(spark, data_dir, formats.BEHAVIOR)
    return ingest.publish_lines(lines, create_scratch_folder(spark, "topics"))


PUBLISH_BEHAVIOR_LINES_SQL = """
    SELECT 'hotitem' AS topic, NULL::VARCHAR AS record_key, line AS payload
    FROM landed_lines WHERE feed = 'behavior'"""


def topic_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each topic record exactly once and return per-shard record and offset statistics."""
    return TopicLanding(
        spark, whole_topic(data_dir), create_scratch_folder(spark, "landing")
    ).run_to_end()


TOPIC_LANDING_STREAM_SQL = """
    SELECT shard, count(DISTINCT record_offset) AS record_count,
           count(*) - record_count AS redelivered,
           min(record_offset) AS first_offset, max(record_offset) AS last_offset,
           last_offset - first_offset + 1 - record_count AS missing_offsets,
           count(DISTINCT record_offset) FILTER (payload IS NULL) AS null_payloads
    FROM behavior_topic GROUP BY shard"""


def topic_live_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored behaviour topic from the default consumer group's committed offsets."""
    subscription = Subscription(
        stored=tables.BEHAVIOR_TOPIC.path_in(data_dir),
        commits=tables.OFFSET_COMMITS.path_in(data_dir),
    )
    return TopicTail(
        spark, subscription, create_scratch_folder(spark, "tail")
    ).run_to_end()


def _decoded_events_sql(records: str) -> str:
    return f"""
        WITH landed_lines AS (
            SELECT DISTINCT 'behavior' AS feed, payload AS line,
                   struct_pack(shard, record_offset,
                               appended_at := make_timestamp(epoch_us(appended_at))) AS seq
            FROM {records})
        SELECT seq.*, user_id, item_id, category_id, behavior, ts
        FROM {sql.valid_lines("behavior")}"""


_POSITIONS = """(
    SELECT group_id, shard, next_offset FROM offset_commits
    WHERE group_id IS NOT NULL AND shard IS NOT NULL AND next_offset IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY group_id, shard))"""

WHOLE_TOPIC_EVENTS_SQL = _decoded_events_sql("behavior_topic")
TOPIC_LIVE_TAIL_SQL = _decoded_events_sql(
    f"""(FROM behavior_topic JOIN {_POSITIONS} USING (shard)
         WHERE group_id = '{DEFAULT_GROUP}' AND record_offset >= next_offset)"""
)


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and shard of the behaviour topic."""
    sources = (tables.BEHAVIOR_TOPIC, tables.OFFSET_COMMITS)
    return feeds.consumer_lag(*(table.read(spark, data_dir) for table in sources))


CONSUMER_GROUP_LAG_SQL = f"""
    SELECT group_id, shard, next_offset, max(record_offset) AS last_offset,
           count(DISTINCT record_offset) FILTER (record_offset >= next_offset) AS pending_records,
           make_timestamp(min(epoch_us(appended_at)) FILTER (record_offset >= next_offset))
               AS oldest_pending_at,
           coalesce((max(epoch_us(appended_at)) - epoch_us(oldest_pending_at)) // 1000, 0) AS lag_ms
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM {_POSITIONS})) AS group_id
          FROM behavior_topic)
    LEFT JOIN {_POSITIONS} USING (group_id, shard) GROUP BY group_id, shard, next_offset"""


def dedupe_behavior_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent events in the behaviour stream."""
    behavior = tables.BEHAVIOR_LOG.stream(spark, data_dir)
    return DistinctEvents(
        behavior, create_scratch_folder(spark, "distinct")
    ).run_to_end()


DEDUPE_BEHAVIOR_STREAM_SQL = f"""
    SELECT DISTINCT user_id, item_id, category_id, behavior, ts
    FROM {sql.rows("behavior_log", "true", "user_id", "item_id")}"""


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness per feed to help choose watermark delays."""
    return feeds.lateness_profile(
        {table.name: table.read(spark, data_dir) for table in RECORD_TABLES}
    )


FEED_LATENESS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS feed, count(*) AS row_count, count(*) - count(ts) AS untimed,
               count(*) FILTER (lag > 0) AS over_0s, count(*) FILTER (lag > 1e6) AS over_1s,
               count(*) FILTER (lag > 6e6) AS over_6s, count(*) FILTER (lag > 60e6) AS over_60s,
               greatest(max(lag), 0) // 1000 AS max_lag_ms
        FROM (SELECT ts, max(epoch_us(ts)) OVER (ORDER BY seq) - epoch_us(ts) AS lag
              FROM {table.name})"""
    for table in RECORD_TABLES
)


def labelled_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union login, click flood and order timeout alerts into one table, labelled by type."""
    sources = (tables.LOGIN_LOG, tables.AD_CLICK_LOG, tables.ORDER_LOG)
    logs = (table.read(spark, data_dir) for table in sources)
    return reports.alert_feed(*logs, create_scratch_folder(spark, "alerts"))


LABELLED_ALERT_FEED_SQL = f"""
    SELECT 'login_fail' AS label, last_seq AS seq, user_id AS subject_id, last_fail_ts AS ts
    FROM ({LOGIN_FAIL_PAIRS_SQL})
    UNION ALL SELECT 'click_flood', seq, user_id, ts FROM ({BLACKLIST_WARNINGS_SQL})
    UNION ALL SELECT 'order_timeout', seq, order_id, create_ts
    FROM ({ORDER_PAY_TIMEOUT_SQL}) WHERE status = 'timeout'"""
