"""Queries on order payment status and timeouts."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files, loads
from clicktide.plans import orders
from clicktide.queries import sql
from clicktide.sources.formats import ORDER
from clicktide.sources.tables import ORDER_LOG
from clicktide.sources.text import landed_lines
from clicktide.storage import create_scratch_folder
from clicktide.streaming.orders import OrderStatus, OrderTimeouts

_STEPS = sql.rows("order_log", "event_type IN ('create', 'pay')", "order_id")


def _pay_timeouts_sql(events: str) -> str:
    return f"""
        SELECT c.seq, c.order_id, c.ts AS create_ts, min(p.ts) AS pay_ts,
               if(pay_ts IS NULL, 'timeout', 'paid') AS status
        FROM (FROM {events} WHERE event_type = 'create') AS c
        LEFT JOIN (FROM {events} WHERE event_type = 'pay') AS p
          ON p.order_id = c.order_id AND [epoch_us(p.ts), p.seq] > [epoch_us(c.ts), c.seq]
         AND p.ts < c.ts + INTERVAL 15 MINUTE
        GROUP BY c.seq, c.order_id, c.ts"""


def _order_status_sql(events: str) -> str:
    return f"""
        SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
               min(ts) FILTER (event_type = 'pay') AS pay_ts,
               CASE WHEN create_ts IS NULL THEN 'create_not_found'
                    WHEN pay_ts IS NULL THEN 'timeout'
                    WHEN pay_ts < create_ts + INTERVAL 15 MINUTE THEN 'paid'
                    ELSE 'paid_late' END AS status
        FROM {events} GROUP BY order_id"""


def order_pay_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create event by whether a payment followed within 15 minutes."""
    return orders.pay_timeouts(ORDER_LOG.read(spark, data_dir))


def order_pay_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create event as paid or timed out (to be cancelled) with a streaming query."""
    events = ORDER_LOG.stream(spark, data_dir)
    return OrderTimeouts(events, create_scratch_folder(spark, "timeouts")).run_to_end()


ORDER_PAY_TIMEOUT_SQL = _pay_timeouts_sql(_STEPS)
ORDER_PAY_TIMEOUT_STREAM_SQL = ORDER_PAY_TIMEOUT_SQL


def order_pay_timeout_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed order lines and write paid and timed-out create events to separate outputs."""
    lines = landed_lines(spark, data_dir, ORDER)
    return files.order_timeouts(lines, create_scratch_folder(spark, "timeouts"))


ORDER_PAY_TIMEOUT_FROM_FILES_SQL = _pay_timeouts_sql(sql.valid_lines("order"))


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as paid, paid late, timed out or paid without a create event."""
    return orders.order_status(ORDER_LOG.read(spark, data_dir))


def order_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's latest status with a streaming query."""
    events = ORDER_LOG.stream(spark, data_dir)
    return OrderStatus(events, create_scratch_folder(spark, "statuses")).run_to_end()


ORDER_STATUS_SQL = _order_status_sql(_STEPS)
ORDER_STATUS_STREAM_SQL = ORDER_STATUS_SQL


def order_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order feed into the status table in two incremental loads and return the result."""
    first_load, second_load = loads.split_by_arrival(ORDER_LOG.read(spark, data_dir))
    output_dir = create_scratch_folder(spark, "statuses")
    loads.merge_order_status(first_load, output_dir, load=1)
    return loads.merge_order_status(second_load, output_dir, load=2)


_FIRST_LOAD = f"""(
    FROM {_STEPS} WHERE 2 * seq::HUGEINT <= (SELECT min(seq)::HUGEINT + max(seq) FROM order_log))"""

ORDER_STATUS_MERGE_SQL = f"""
    SELECT merged.*, stored.status AS previous_status
    FROM ({ORDER_STATUS_SQL}) AS merged
    LEFT JOIN ({_order_status_sql(_FIRST_LOAD)}) AS stored USING (order_id)"""


def order_payment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order status counts and mean payment delay by hour of creation."""
    return orders.payment_summary(ORDER_LOG.read(spark, data_dir))


ORDER_PAYMENT_HOURLY_SQL = f"""
    SELECT {sql.period_end(ts="create_ts")} AS window_end, count(*) AS created,
           count(*) FILTER (status = 'paid') AS paid,
           count(*) FILTER (status = 'paid_late') AS paid_late,
           count(*) FILTER (status = 'timeout') AS timed_out,
           avg(greatest(epoch(pay_ts - create_ts), 0)) FILTER (pay_ts IS NOT NULL) AS mean_delay_s
    FROM ({ORDER_STATUS_SQL}) WHERE create_ts IS NOT NULL GROUP BY ALL"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return orders.open_backlog(ORDER_LOG.read(spark, data_dir))


OPEN_ORDER_BACKLOG_SQL = f"""
    SELECT at_time, count(*) AS open_orders
    FROM (SELECT *, date_trunc('minute', create_ts) + to_minutes(unnest(range(16))) AS at_time
          FROM ({ORDER_STATUS_SQL}))
    WHERE at_time >= create_ts AND at_time < least(pay_ts, create_ts + INTERVAL 15 MINUTE)
    GROUP BY at_time"""


def payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of payment delay per day."""
    return orders.delay_quantiles(ORDER_LOG.read(spark, data_dir))
