"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files, reports
from clicktide.plans import payments
from clicktide.queries import sql
from clicktide.queries.orders import ORDER_STATUS_SQL
from clicktide.sources.formats import ORDER, RECEIPT
from clicktide.sources.tables import ORDER_LOG, RECEIPT_LOG
from clicktide.sources.text import landed_lines, stream_restored_lines
from clicktide.storage import create_scratch_folder
from clicktide.streaming.payments import ReceiptMatches, Reconciliation
from clicktide.streaming.text import TextParsingJob

_PAYMENTS = sql.rows("order_log", "tx_id <> ''")
_RECEIPTS = sql.rows("receipt_log", "tx_id <> ''")
_FIRSTS = f"""
    p AS (FROM {_PAYMENTS} QUALIFY seq = min(seq) OVER (PARTITION BY tx_id)),
    r AS (FROM {_RECEIPTS} QUALIFY seq = min(seq) OVER (PARTITION BY tx_id))"""
_IN_JOIN_BAND = "r.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 3 SECOND"
_IN_WAIT_BAND = "r.ts BETWEEN p.ts - INTERVAL 3 SECOND AND p.ts + INTERVAL 5 SECOND"


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ORDER_LOG.read(spark, data_dir), RECEIPT_LOG.read(spark, data_dir)


def _read_streams(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ORDER_LOG.stream(spark, data_dir), RECEIPT_LOG.stream(spark, data_dir)


def _interval_match_sql(payment_events: str, receipts: str) -> str:
    return f"""
        SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, order_id, p.ts AS pay_ts,
               pay_channel, r.ts AS receipt_ts
        FROM {payment_events} AS p JOIN {receipts} AS r ON r.tx_id = p.tx_id AND {_IN_JOIN_BAND}"""


def interval_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its receipts from five seconds before to three seconds after it."""
    return payments.interval_match(*_read_tables(spark, data_dir))


def interval_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts with a stream-stream interval join."""
    return ReceiptMatches(
        *_read_streams(spark, data_dir), create_scratch_folder(spark, "matches")
    ).run_to_end()


INTERVAL_MATCH_SQL = _interval_match_sql(_PAYMENTS, _RECEIPTS)
INTERVAL_MATCH_STREAM_SQL = INTERVAL_MATCH_SQL


def interval_match_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join payments and receipts from landed lines and write the matches to a table."""
    lines = (landed_lines(spark, data_dir, feed) for feed in (ORDER, RECEIPT))
    return files.match_receipts(*lines, create_scratch_folder(spark, "matches"))


INTERVAL_MATCH_FROM_FILES_SQL = _interval_match_sql(
    sql.valid_lines("order"), sql.valid_lines("receipt")
)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments and receipts one to one, keeping unmatched rows from both sides."""
    return payments.reconcile(*_read_tables(spark, data_dir))


def reconcile_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the payment and receipt streams, returning matches and timed-out unmatched rows."""
    return Reconciliation(
        *_read_streams(spark, data_dir), create_scratch_folder(spark, "pairs")
    ).run_to_end()


def reconcile_payments_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw text streams of payments and receipts, using each transaction's earliest line."""
    streams_by_feed = {
        feed: stream_restored_lines(spark, data_dir, feed) for feed in (ORDER, RECEIPT)
    }
    return TextParsingJob(
        Reconciliation, streams_by_feed, create_scratch_folder(spark, "pairs")
    ).run_to_end()


_RECONCILED = f"""
    matched AS (
        SELECT p.tx_id, 'matched' AS status, order_id, p.ts AS pay_ts, pay_channel,
               r.ts AS receipt_ts
        FROM p JOIN r ON r.tx_id = p.tx_id AND {_IN_WAIT_BAND})
    SELECT * FROM matched
    UNION ALL SELECT tx_id, 'unmatched_payment', order_id, ts, NULL, NULL
    FROM p ANTI JOIN matched USING (tx_id)
    UNION ALL SELECT tx_id, 'unmatched_receipt', NULL, NULL, pay_channel, ts
    FROM r ANTI JOIN matched USING (tx_id)"""
RECONCILE_SQL = f"WITH {_FIRSTS}, {_RECONCILED}"
RECONCILE_PAYMENTS_STREAM_SQL = RECONCILE_SQL
RECONCILE_PAYMENTS_TEXT_STREAM_SQL = f"""
    WITH p AS (FROM {sql.valid_lines("order", "tx_id <> ''")}
               QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, order_id) = 1),
    r AS (FROM {sql.valid_lines("receipt", "tx_id <> ''")}
          QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY ts, pay_channel NULLS FIRST) = 1),
    {_RECONCILED}"""


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no receipt in the match interval, flagging whether any receipt exists."""
    return payments.unmatched_payments(*_read_tables(spark, data_dir))


UNMATCHED_PAYMENTS_SQL = f"""
    SELECT seq, order_id, tx_id, ts AS pay_ts,
           tx_id IN (SELECT tx_id FROM {_RECEIPTS}) AS has_receipt
    FROM {_PAYMENTS} AS p ANTI JOIN {_RECEIPTS} AS r ON r.tx_id = p.tx_id AND {_IN_WAIT_BAND}"""


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no payment in the match interval, flagging whether any payment exists."""
    return payments.unmatched_receipts(*_read_tables(spark, data_dir))


UNMATCHED_RECEIPTS_SQL = f"""
    SELECT seq, tx_id, pay_channel, ts AS receipt_ts,
           tx_id IN (SELECT tx_id FROM {_PAYMENTS}) AS has_payment
    FROM {_RECEIPTS} AS r ANTI JOIN {_PAYMENTS} AS p ON r.tx_id = p.tx_id AND {_IN_WAIT_BAND}"""


def receipt_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts per channel and day that fall within each match interval."""
    return payments.band_report(*_read_tables(spark, data_dir))


RECEIPT_BAND_REPORT_SQL = f"""
    WITH {_FIRSTS}
    SELECT pay_channel, r.ts::DATE AS event_day, count(*) AS receipts, count(p.ts) AS with_payment,
           count(*) FILTER ({_IN_JOIN_BAND}) AS in_join_band,
           count(*) FILTER ({_IN_WAIT_BAND}) AS in_wait_band
    FROM r LEFT JOIN p USING (tx_id) GROUP BY ALL"""


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid by multiple transactions and transactions applied to multiple orders."""
    return payments.double_payments(ORDER_LOG.read(spark, data_dir))


DOUBLE_PAYMENTS_SQL = f"""
    SELECT order_id, tx_id, count(*) OVER (PARTITION BY order_id) AS order_tx_count,
           count(*) OVER (PARTITION BY tx_id) AS tx_order_count, min(ts) AS first_pay_ts
    FROM {sql.table("order_log")} WHERE event_type = 'pay' AND order_id IS NOT NULL AND tx_id <> ''
    GROUP BY order_id, tx_id QUALIFY order_tx_count > 1 OR tx_order_count > 1"""


def order_settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a settlement ledger with one row per order, covering creation, payment and receipt."""
    return reports.settlement_ledger(
        *_read_tables(spark, data_dir), create_scratch_folder(spark, "ledger")
    )


ORDER_SETTLEMENT_LEDGER_SQL = f"""
    WITH p AS (
        FROM {sql.rows("order_log", "event_type = 'pay'")}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1)
    SELECT order_id, create_ts, pay_ts, nullif(p.tx_id, '') AS tx_id, status,
           min(r.ts) AS receipt_ts,
           CASE WHEN pay_ts IS NULL THEN 'not_due' WHEN receipt_ts IS NULL THEN 'missing'
                WHEN bool_or({_IN_WAIT_BAND}) THEN 'timely' ELSE 'off_time' END AS settlement
    FROM ({ORDER_STATUS_SQL}) LEFT JOIN p USING (order_id)
    LEFT JOIN {_RECEIPTS} AS r ON r.tx_id = p.tx_id
    GROUP BY order_id, create_ts, pay_ts, p.tx_id, status"""
