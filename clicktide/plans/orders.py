"""Order payment status, timeouts and payment delay metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    percentile_approx,
    when,
)

from clicktide.functions.predicates import has_event_type, all_not_null
from clicktide.functions.time import (
    HOUR,
    MICROSECOND,
    MINUTE,
    period_end,
    period_index,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from clicktide.operators.sequences import latest, with_preceding_aggregates
from clicktide.operators.windows import WeightedSpan, expand_runs, sum_spans_to_runs

PAY_DEADLINE = 15 * MINUTE

PAID = "paid"
PAID_LATE = "paid_late"
TIMEOUT = "timeout"
CREATE_NOT_FOUND = "create_not_found"


def filter_order_events(orders: DataFrame) -> DataFrame:
    """Keep ``create`` and ``pay`` events with a non-null order ID and timestamp."""
    return orders.filter(
        all_not_null("order_id", "ts") & col("event_type").isin("create", "pay")
    )


def event_time_if_type(event_type: str) -> Column:
    return when(has_event_type(event_type), col("ts"))


def aggregate_order_times(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's earliest ``create_ts`` and ``pay_ts``, for batch or streaming input."""
    min_times = (
        F.min(event_time_if_type(event_type)).alias(f"{event_type}_ts")
        for event_type in ("create", "pay")
    )
    return filter_order_events(orders).groupBy("order_id").agg(*min_times, *extra_aggs)


def classify_order_status(
    create_ts: Column, pay_ts: Column, within: timedelta
) -> Column:
    """Return the order status. Payment before creation is on time; at the deadline it is late."""
    return (
        when(create_ts.isNull(), CREATE_NOT_FOUND)
        .when(pay_ts.isNull(), TIMEOUT)
        .when(pay_ts < shift_timestamp(create_ts, within), PAID)
        .otherwise(PAID_LATE)
    )


def with_status(order_times: DataFrame, within: timedelta) -> DataFrame:
    return order_times.withColumn(
        "status", classify_order_status(col("create_ts"), col("pay_ts"), within)
    )


def order_status(orders: DataFrame, within: timedelta = PAY_DEADLINE) -> DataFrame:
    """Assign each order one of the four statuses, regardless of which event came first."""
    return with_status(aggregate_order_times(orders), within)


def pay_timeouts(orders: DataFrame, within: timedelta = PAY_DEADLINE) -> DataFrame:
    """Mark each ``create`` event paid if the order's next payment is less than ``within`` later."""
    events = with_preceding_aggregates(
        filter_order_events(orders),
        ["order_id"],
        ["ts", "seq"],
        reverse=True,
        next_pay=latest(event_time_if_type("pay")),
    )
    paid_on_time = col("next_pay") < shift_timestamp("ts", within)
    return events.filter(has_event_type("create")).select(
        "seq",
        "order_id",
        col("ts").alias("create_ts"),
        when(paid_on_time, col("next_pay")).alias("pay_ts"),
        when(paid_on_time, PAID).otherwise(TIMEOUT).alias("status"),
    )


def payment_delay() -> Column:
    """Return the seconds from creation to payment: 0 if the payment came first, null if unpaid."""
    delay = seconds_between("create_ts", "pay_ts")
    return when(delay < 0, 0.0).otherwise(delay)


def payment_summary(
    orders: DataFrame, window_size: timedelta = HOUR, within: timedelta = PAY_DEADLINE
) -> DataFrame:
    """Count orders by status and average their payment delay, per tumbling creation window."""
    status = col("status")
    return (
        order_status(orders, within)
        .filter(all_not_null("create_ts"))
        .groupBy(period_end("create_ts", window_size).alias("window_end"))
        .agg(
            count("*").alias("created"),
            count_if(status == PAID).alias("paid"),
            count_if(status == PAID_LATE).alias("paid_late"),
            count_if(status == TIMEOUT).alias("timed_out"),
            avg(payment_delay()).alias("mean_delay_s"),
        )
    )


def delay_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily p50, p90 and p99 payment delay, with relative rank error ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        payment_delay(), [p / 100 for p in percentiles], accuracy
    )
    return (
        aggregate_order_times(orders)
        .filter(all_not_null("create_ts", "pay_ts"))
        .groupBy(utc_day("create_ts").alias("event_day"))
        .agg(
            count("*").alias("order_count"),
            *(estimates[index].alias(f"p{p}_s") for index, p in enumerate(percentiles)),
        )
    )


def open_backlog(
    orders: DataFrame, interval: timedelta = MINUTE, within: timedelta = PAY_DEADLINE
) -> DataFrame:
    """Count open orders (created but neither paid nor timed out), sampled every ``interval``."""

    def last_sample_before(ts: Column | str) -> Column:
        return period_index(shift_timestamp(ts, -MICROSECOND), interval)

    close_ts = least("pay_ts", shift_timestamp("create_ts", within))
    open_span = WeightedSpan(
        last_sample_before("create_ts") + 1, last_sample_before(close_ts), lit(1)
    )
    created_orders = aggregate_order_times(orders).filter(all_not_null("create_ts"))
    runs = sum_spans_to_runs(created_orders, [], {"open_orders": open_span})
    return expand_runs(runs, interval).withColumnRenamed("window_end", "at_time")
