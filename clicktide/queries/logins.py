"""Queries on logins."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files
from clicktide.plans import ads, logins
from clicktide.queries import sql
from clicktide.sources.formats import LOGIN
from clicktide.sources.tables import AD_CLICK_LOG, LOGIN_LOG, LOGIN_REVIEWS
from clicktide.sources.text import landed_lines
from clicktide.storage import create_scratch_folder
from clicktide.streaming.logins import (
    LoginFailArrivals,
    LoginFailBursts,
    LoginFailPairs,
    LoginSpray,
)

_ATTEMPTS = sql.rows("login_log", "true", "user_id")
_WARNING = "last_seq AS seq, user_id, first_fail_ts, last_fail_ts"
_MESSAGE = "'Two failed logins in a row within 2 s' AS msg"


def _pairs(attempts: str, order: str, comparison: str) -> str:
    return f"""(
        SELECT user_id, lag(seq) OVER w AS first_seq, seq AS last_seq,
               lag(ts) OVER w AS first_fail_ts, ts AS last_fail_ts
        FROM {attempts} WINDOW w AS (PARTITION BY user_id ORDER BY {order})
        QUALIFY event_type = 'fail' AND lag(event_type) OVER w = 'fail'
            AND last_fail_ts {comparison} first_fail_ts + INTERVAL 2 SECOND)"""


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive failed logins less than two seconds apart in event time."""
    return logins.fail_pairs(LOGIN_LOG.read(spark, data_dir))


LOGIN_FAIL_PAIRS_SQL = f"SELECT * FROM {_pairs(_ATTEMPTS, 'ts, seq', '<')}"


def login_fail_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed login pairs in a stream with a six-second watermark delay."""
    attempts = LOGIN_LOG.stream_by_arrival(spark, data_dir)
    return LoginFailPairs(attempts, create_scratch_folder(spark, "logins")).run_to_end()


_TIMELY = (
    f"(FROM {_ATTEMPTS} QUALIFY ts > max(ts) OVER (ORDER BY seq) - INTERVAL 6 SECOND)"
)

LOGIN_FAIL_PAIRS_STREAM_SQL = f"""
    SELECT {_WARNING}, {_MESSAGE} FROM {_pairs(_TIMELY, "ts, seq", "<")}"""


def login_fail_pairs_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed logins that arrived directly after a failure at most two seconds older."""
    return logins.fail_pairs_by_arrival(LOGIN_LOG.read(spark, data_dir))


LOGIN_FAIL_PAIRS_ARRIVAL_SQL = f"SELECT * FROM {_pairs(_ATTEMPTS, 'seq', '<=')}"


def login_fail_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed login pairs in a stream, warning as soon as the second failure arrives."""
    attempts = LOGIN_LOG.stream_by_arrival(spark, data_dir)
    return LoginFailArrivals(
        attempts, create_scratch_folder(spark, "logins")
    ).run_to_end()


LOGIN_FAIL_ARRIVAL_STREAM_SQL = (
    f"SELECT {_WARNING} FROM ({LOGIN_FAIL_PAIRS_ARRIVAL_SQL})"
)


def login_fail_arrival_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failed login pairs in arrival order from landed lines and write the warnings."""
    lines = landed_lines(spark, data_dir, LOGIN)
    return files.login_failures(lines, create_scratch_folder(spark, "logins"))


LOGIN_FAIL_ARRIVAL_FROM_FILES_SQL = f"""
    SELECT {_WARNING}, {_MESSAGE} FROM {_pairs(sql.valid_lines("login"), "seq", "<=")}"""


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed logins that start a two-second window of two or more attempts, all failed."""
    return logins.fail_bursts(LOGIN_LOG.read(spark, data_dir))


def login_fail_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming failure burst warnings that remain after all late rows have arrived."""
    attempts = LOGIN_LOG.stream(spark, data_dir)
    return LoginFailBursts(
        attempts, create_scratch_folder(spark, "bursts")
    ).run_to_end()


LOGIN_FAIL_BURSTS_SQL = f"""
    SELECT a.seq, a.user_id, a.ts AS first_fail_ts, max(b.ts) AS last_fail_ts, count(*) AS failures
    FROM {_ATTEMPTS} AS a JOIN {_ATTEMPTS} AS b
      ON b.user_id = a.user_id AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 2 SECOND
    GROUP BY ALL HAVING failures >= 2 AND failures = count(*) FILTER (b.event_type = 'fail')"""
LOGIN_FAIL_BURSTS_STREAM_SQL = LOGIN_FAIL_BURSTS_SQL


def login_spray_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying in a stream: IPs failing on five or more accounts in ten minutes."""
    attempts = LOGIN_LOG.stream(spark, data_dir)
    return LoginSpray(attempts, create_scratch_folder(spark, "spray")).run_to_end()


LOGIN_SPRAY_STREAM_SQL = f"""
    SELECT window_end, ip, count(DISTINCT user_id) AS accounts, count(*) AS failures
    FROM {sql.explode_windows(sql.rows("login_log", "event_type = 'fail'", "user_id", "ip"), 600, 300)}
    GROUP BY ALL HAVING accounts >= 5"""


def login_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins from a new IP address that directly follow consecutive failures."""
    return logins.takeover_suspects(LOGIN_LOG.read(spark, data_dir))


LOGIN_TAKEOVER_SUSPECTS_SQL = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS place,
               row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY ts, seq) AS nth
        FROM {_ATTEMPTS}),
    measured AS (
        SELECT *, coalesce(max(place) FILTER (event_type IS DISTINCT FROM 'fail') OVER (
            PARTITION BY user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) + 1 AS run_start FROM placed)
    SELECT s.seq, s.user_id, s.ip, s.ts, s.place - s.run_start AS failures, f.ts AS first_fail_ts
    FROM measured AS s JOIN placed AS f ON f.user_id = s.user_id AND f.place = s.run_start
    WHERE s.event_type = 'success' AND s.ip IS NOT NULL AND s.nth = 1 AND failures >= 2"""


def login_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the failure pair and takeover rules on reviewed logins."""
    return logins.rule_quality(
        LOGIN_LOG.read(spark, data_dir), LOGIN_REVIEWS.read(spark, data_dir)
    )


LOGIN_RULE_QUALITY_SQL = f"""
    WITH rules(rule_name, looks_at) AS (
        VALUES ('fail_pair', 'fail'), ('fail_pair_arrival', 'fail'), ('takeover', 'success')),
    raised(rule_name, seq, flagged) AS (
        SELECT 'fail_pair', last_seq, true FROM ({LOGIN_FAIL_PAIRS_SQL})
        UNION ALL SELECT 'fail_pair_arrival', last_seq, true FROM ({LOGIN_FAIL_PAIRS_ARRIVAL_SQL})
        UNION ALL SELECT 'takeover', seq, true FROM ({LOGIN_TAKEOVER_SUSPECTS_SQL})),
    verdicts(seq, verdict) AS (
        SELECT login_seq, arg_max(verdict, seq) FROM login_reviews
        WHERE verdict IN ('attack', 'owner') GROUP BY login_seq)
    SELECT rule_name, count(flagged) AS alerts,
           count(flagged) FILTER (verdict = 'attack') AS true_alerts,
           count(flagged) FILTER (verdict = 'owner') AS false_alerts,
           count(*) FILTER (verdict = 'attack') - true_alerts AS missed,
           true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
           true_alerts / nullif(true_alerts + missed, 0) AS attack_recall
    FROM rules LEFT JOIN {_ATTEMPTS} ON event_type = looks_at
    LEFT JOIN raised USING (rule_name, seq) LEFT JOIN verdicts USING (seq) GROUP BY rule_name"""


def login_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared login IPs."""
    return logins.account_rings(LOGIN_LOG.read(spark, data_dir))


def flooder_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops over shared login IPs from each account to the nearest click flooder."""
    blacklist = ads.blacklist(AD_CLICK_LOG.read(spark, data_dir))
    return logins.link_distances(LOGIN_LOG.read(spark, data_dir), blacklist)
