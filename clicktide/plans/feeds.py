"""Cross-feed monitoring: event lateness, file validation, consumer lag and combined alerts."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from clicktide.functions.time import SECOND, micros
from clicktide.operators.lateness import with_max_event_time
from clicktide.operators.skew import lookup_join
from clicktide.plans import ads, logins, orders
from clicktide.sinks.outputs import with_label
from clicktide.sources.formats import FORMATS
from clicktide.sources.topic import get_committed_offsets
from clicktide.storage import materialize


def lateness_profile(
    feeds: Mapping[str, DataFrame], thresholds: Sequence[int] = (0, 1, 6, 60)
) -> DataFrame:
    """Count, per feed, the rows that lag behind earlier arrivals by more than each threshold.

    ``thresholds`` are in seconds. An empty feed is reported with zeros.
    """
    events = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("feed"), "seq", "ts") for name, df in feeds.items()),
    )
    lag_micros = unix_micros("clock") - unix_micros("ts")
    max_lag_micros = greatest(F.max(lag_micros), lit(0))
    profile = (
        with_max_event_time(events, ["feed"])
        .groupBy("feed")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("ts")).alias("untimed"),
            *(
                count_if(lag_micros > micros(s * SECOND)).alias(f"over_{s}s")
                for s in thresholds
            ),
            call_function("div", max_lag_micros, lit(1000)).alias("max_lag_ms"),
        )
    )
    feed_names = events.sparkSession.range(1).select(
        explode(lit(list(feeds))).alias("feed")
    )
    return feed_names.join(profile, "feed", "left").fillna(0)


def file_verdicts(raw_lines: DataFrame) -> DataFrame:
    """Validate each file, accepting it only if all lines are valid. Unknown feeds always fail."""
    checks = (
        when(col("feed") == feed, feed_format.is_good())
        for feed, feed_format in FORMATS.items()
    )
    return (
        raw_lines.withColumn("bad", ~coalesce(*checks, lit(False)))
        .groupBy("feed", "file_name")
        .agg(
            count("*").alias("line_count"),
            count_if("bad").alias("bad_lines"),
            F.min(when(col("bad"), col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("accepted", col("bad_lines") == 0)
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the pending record count and time lag per consumer group and shard.

    A group with no committed offset on a shard would start from the end, so it has no lag there.
    A topic's shard count is fixed regardless of data volume, so the shard list is safe to collect.
    """
    committed_offsets = materialize(get_committed_offsets(commits), "positions")
    distinct_records = records.select(
        "shard", "record_offset", "appended_at"
    ).distinct()
    pending = (
        lookup_join(distinct_records, committed_offsets, ["shard"])
        .filter(col("record_offset") >= col("next_offset"))
        .groupBy("group_id", "shard")
        .agg(
            count("*").alias("records"), F.min("appended_at").alias("oldest_pending_at")
        )
    )
    latest_append_micros = F.max(unix_micros("appended_at")).alias("newest")
    end_offsets = records.groupBy("shard").agg(
        F.max("record_offset").alias("last_offset"), latest_append_micros
    )
    end_offsets_json = json.dumps([row.asDict() for row in end_offsets.collect()])
    shards = inline(from_json(lit(end_offsets_json), ArrayType(end_offsets.schema)))
    lag_ms = call_function(
        "div", col("newest") - unix_micros("oldest_pending_at"), lit(1000)
    )
    return (
        committed_offsets.select("group_id")
        .distinct()
        .select("group_id", shards)
        .join(committed_offsets, ["group_id", "shard"], "left")
        .join(pending, ["group_id", "shard"], "left")
        .select(
            "group_id",
            "shard",
            "next_offset",
            "last_offset",
            zeroifnull("records").alias("pending_records"),
            "oldest_pending_at",
            zeroifnull(lag_ms).alias("lag_ms"),
        )
    )


def alerts(
    login_log: DataFrame, click_log: DataFrame, order_log: DataFrame
) -> DataFrame:
    """Union login failure, click flood and order timeout alerts, each with its triggering event."""
    timeouts = orders.pay_timeouts(order_log).filter(col("status") == orders.TIMEOUT)
    alerts_by_label = {
        "login_fail": logins.fail_pairs(login_log).select(
            "last_seq", "user_id", "last_fail_ts"
        ),
        "click_flood": ads.blacklist_warnings(click_log).select("seq", "user_id", "ts"),
        "order_timeout": timeouts.select("seq", "order_id", "create_ts"),
    }
    return reduce(
        DataFrame.union,
        (
            with_label(df.toDF("seq", "subject_id", "ts"), label)
            for label, df in alerts_by_label.items()
        ),
    )
