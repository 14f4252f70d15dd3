"""Incremental jobs that merge one load of events at a time without rereading earlier loads.

Load IDs must increase. Merges are idempotent: replaying a load is a no-op, and a new load that
arrives out of order is rejected.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, least, lit, when

from clicktide.functions.time import DAY, HOUR, period_index
from clicktide.plans.orders import PAY_DEADLINE, order_status, classify_order_status
from clicktide.plans.traffic import filter_visits, window_end
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import BATCH, LAST_BATCH, list_partition_values
from clicktide.storage import cached


def split_by_arrival(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored feed into two loads at the midpoint of its ``seq`` range."""
    min_seq, max_seq = events_df.agg(F.min("seq"), F.max("seq")).first()
    is_first_half = col("seq") <= ((min_seq or 0) + (max_seq or 0)) // 2
    return events_df.filter(is_first_half), events_df.filter(~is_first_half)


def merge_hourly_traffic(behavior: DataFrame, output: str, *, load: int) -> DataFrame:
    """Upsert a load into hourly page view and exact visitor counts, rewriting only affected hours.

    ``visitors`` tracks the users already counted in each hour, so only new ones increment ``uv``.
    ``previous_uv`` is the count before the latest load, or null for an hour that load inserted.
    """
    outputs = JobOutputs(behavior.sparkSession, output, "merge-traffic")
    visitor_keys = ["window_end", "user_id"]
    day_partition = period_index("window_end", DAY)
    visitors_table = outputs.history_table(
        "visitors", "window_end timestamp, user_id long", day_partition
    )
    counts_table = outputs.upsert_table(
        "counts",
        "window_end timestamp, pv long, uv long, previous_uv long",
        ["window_end"],
        period_index("window_end", HOUR),
    )

    def combine_counts(old: Column, new: Column) -> dict[str, Column]:
        return {"pv": old.pv + new.pv, "uv": old.uv + new.uv, "previous_uv": old.uv}

    def merge_load() -> None:
        visits_df = filter_visits(behavior).select(window_end(HOUR), "user_id")
        seen_visitors_df = visitors_table.before(
            load, list_partition_values(visits_df, day_partition)
        )
        is_new = isnull(BATCH)
        user_views_df = visits_df.groupBy(*visitor_keys).agg(count("*").alias("views"))
        with cached(
            user_views_df.join(seen_visitors_df, visitor_keys, "left")
        ) as visitors_df:
            visitors_table.append(visitors_df.filter(is_new), load)
            increments_df = visitors_df.groupBy("window_end").agg(
                F.sum("views").alias("pv"),
                count_if(is_new).alias("uv"),
                lit(None).cast("long").alias("previous_uv"),
            )
            counts_table.merge(increments_df, load, combine_counts)

    latest_load_id = _merge_load_idempotently(outputs, load, merge_load)
    counts_df = _with_previous_value(
        counts_table.read_with_batches(), "uv", latest_load_id
    )
    return counts_df.select(
        *counts_table.columns, col(LAST_BATCH).cast("int").alias("last_load")
    )


def merge_order_status(
    orders: DataFrame, output: str, *, load: int, within: timedelta = PAY_DEADLINE
) -> DataFrame:
    """Merge a load into the order status table, correcting orders with late-arriving events.

    The ``orders`` table is append-only: each load adds a new row for every order it contains.
    ``previous_status`` is the status before the latest load.
    """
    outputs = JobOutputs(orders.sparkSession, output, "merge-orders", within)
    status_table = outputs.change_table(
        "orders",
        "order_id long, create_ts timestamp, pay_ts timestamp,"
        f" status string, previous_status string, {LAST_BATCH} long",
        ["order_id"],
    )

    def merge_load() -> None:
        with cached(order_status(orders, within)) as updates_df:
            existing_df = status_table.current(before=load, among=updates_df)
            earliest_ts = {
                name: least(existing_df[name], updates_df[name])
                for name in ("create_ts", "pay_ts")
            }
            merged_df = updates_df.join(existing_df, "order_id", "left").select(
                "order_id",
                *earliest_ts.values(),
                classify_order_status(**earliest_ts, within=within),
                existing_df.status,
                lit(load).cast("long"),
                lit(False),
            )
            status_table.append(merged_df.toDF(*status_table.columns), load)

    latest_load_id = _merge_load_idempotently(outputs, load, merge_load)
    return _with_previous_value(status_table.current(), "status", latest_load_id).drop(
        LAST_BATCH
    )


def _merge_load_idempotently(
    outputs: JobOutputs, load: int, merge_fn: Callable[[], None]
) -> int:
    """Merge a load unless it is already committed in ``loads``, and return the latest load ID."""
    commit_dir = outputs.folder("loads")
    committed_ids = {int(name) for name in commit_dir.children()}
    latest_load_id = max(committed_ids | {load})
    if load not in committed_ids:
        if load < latest_load_id:
            raise ValueError(
                f"load {load} cannot be merged after load {latest_load_id}"
            )
        merge_fn()
        (commit_dir / str(load)).write_note("done")
    return latest_load_id


def _with_previous_value(df: DataFrame, column: str, latest_load_id: int) -> DataFrame:
    """Set ``previous_<column>`` to the column's value before the latest load.

    Rows that the latest load did not update use their current value.
    """
    previous_col = f"previous_{column}"
    previous_value = when(col(LAST_BATCH) < latest_load_id, col(column)).otherwise(
        col(previous_col)
    )
    return df.withColumn(previous_col, previous_value)
