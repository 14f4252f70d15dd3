"""Streaming order status jobs. A timeout is emitted once any order's event passes the deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from clicktide.functions.time import (
    HOUR,
    period_index,
    get_neighboring_periods,
    shift_timestamp,
)
from clicktide.plans.orders import (
    CREATE_NOT_FOUND,
    PAID,
    PAY_DEADLINE,
    TIMEOUT,
    filter_order_events,
    aggregate_order_times,
    pay_timeouts,
    with_status,
)
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import list_partition_values
from clicktide.storage import cached
from clicktide.streaming.deadlines import DeadlineJob


class OrderStatus(DeadlineJob):
    """Track each order's status in ``paid`` or ``other``, updating it as later events arrive.

    State holds two timestamps per order. It never expires, since a payment may arrive at any time.
    """

    caches_batch = True

    def __init__(
        self, orders: DataFrame, output: str, *, within: timedelta = PAY_DEADLINE
    ) -> None:
        status = col("status")
        due_ts = when(status == TIMEOUT, shift_timestamp("create_ts", within))
        statuses = with_status(
            aggregate_order_times(orders, F.max("ts").alias("ts")), within
        ).withColumns(
            {
                "due_ts": due_ts.when(status == CREATE_NOT_FOUND, col("pay_ts")),
                "since_ts": least("create_ts", "pay_ts"),
            }
        )
        super().__init__(
            JobOutputs(orders.sparkSession, output, "order-status-stream", within),
            statuses,
            schema="order_id long, create_ts timestamp, pay_ts timestamp, status string",
            key="order_id",
            routes={PAID: status == PAID, "other": status != PAID},
        )


class OrderTimeouts(DeadlineJob):
    """Classify each order creation event as ``paid`` or ``timeout``.

    Events are stored in ``history``, partitioned by hour. Each batch re-evaluates the creation
    events near its event times, so an on-time payment corrects a timeout however late it arrives.
    """

    needs_seq = True

    def __init__(
        self, orders: DataFrame, output: str, *, within: timedelta = PAY_DEADLINE
    ) -> None:
        super().__init__(
            JobOutputs(orders.sparkSession, output, "order-timeouts-stream", within),
            orders,
            schema="seq long, order_id long, create_ts timestamp, pay_ts timestamp, status string",
            key="seq",
            routes={status: col("status") == status for status in (PAID, TIMEOUT)},
        )
        self.within = within
        self.history = self.outputs.history_table(
            "history",
            "seq long, order_id long, event_type string, ts timestamp",
            period_index("ts", HOUR),
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        return filter_order_events(orders).drop("tx_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_hours = list_partition_values(batch, self.history.partition)
        affected_hours = get_neighboring_periods(batch_hours, HOUR, before=self.within)
        lookup_hours = get_neighboring_periods(affected_hours, HOUR, after=self.within)
        stored = self.history.before(
            batch_id, lookup_hours, among=batch.select("order_id")
        )
        due_ts = when(
            col("status") == TIMEOUT, shift_timestamp("create_ts", self.within)
        )
        statuses = (
            pay_timeouts(batch.unionByName(stored.select(*batch.columns)), self.within)
            .filter(period_index("create_ts", HOUR).isin(affected_hours))
            .withColumns({"due_ts": due_ts, "since_ts": col("create_ts")})
        )
        with cached(statuses):
            self.settle(statuses, batch, batch_id)
        self.history.append(batch, batch_id)
