"""Suspicious login detection. Any attempt whose type is not ``fail`` ends a failure streak."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from clicktide.functions.predicates import has_event_type, all_not_null
from clicktide.functions.time import (
    MINUTE,
    SECOND,
    micros,
    period_index,
    shift_timestamp,
)
from clicktide.operators.graph import connected_components, find_nearest_sources
from clicktide.operators.sequences import latest, total, with_preceding_aggregates
from clicktide.operators.skew import salted_join

MAX_FAILURE_GAP = 2 * SECOND


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Keep attempts with a non-null user ID and timestamp, and add a ``failed`` flag."""
    return logins.filter(all_not_null("user_id", "ts")).withColumn(
        "failed", has_event_type("fail")
    )


def consecutive_failures(logins: DataFrame, order: Sequence[str]) -> DataFrame:
    """Pair each failure with the user's previous attempt in ``order``, if that also failed."""
    previous = latest(struct("failed", "seq", "ts"))
    attempts = with_preceding_aggregates(
        filter_valid_attempts(logins), ["user_id"], order, previous=previous
    )
    return attempts.filter(col("failed") & col("previous.failed")).select(
        "user_id",
        col("previous.seq").alias("first_seq"),
        col("seq").alias("last_seq"),
        col("previous.ts").alias("first_fail_ts"),
        col("ts").alias("last_fail_ts"),
    )


def fail_pairs(logins: DataFrame, within: timedelta = MAX_FAILURE_GAP) -> DataFrame:
    """Find consecutive failures in event-time order that are less than ``within`` apart."""
    pairs = consecutive_failures(logins, ["ts", "seq"])
    return pairs.filter(col("last_fail_ts") < shift_timestamp("first_fail_ts", within))


def fail_pairs_by_arrival(
    logins: DataFrame, within: timedelta = MAX_FAILURE_GAP
) -> DataFrame:
    """Find consecutive failures in arrival order where the second is at most ``within`` later.

    This avoids waiting for late data, but an out-of-order failure matches no matter how old it is.
    """
    pairs = consecutive_failures(logins, ["seq"])
    return pairs.filter(col("last_fail_ts") <= shift_timestamp("first_fail_ts", within))


def pairs_to_warnings(pairs: DataFrame, within: timedelta) -> DataFrame:
    """Convert failure pairs to warnings, keyed by the ``seq`` of the second failure."""
    message = lit(f"Two failed logins in a row within {within.total_seconds():g} s")
    seq = col("last_seq").alias("seq")
    return pairs.select(
        seq, "user_id", "first_fail_ts", "last_fail_ts", message.alias("msg")
    )


def fail_bursts(
    logins: DataFrame, min_failures: int = 2, within: timedelta = MAX_FAILURE_GAP
) -> DataFrame:
    """Find failures that start a ``within`` interval of ``min_failures`` or more attempts, all failed.

    Attempts are pre-aggregated per timestamp. The look-ahead window is then partitioned into short
    time blocks, each with a copy of the rows just past its end, so that an account under attack
    spreads over many small partitions instead of a single skewed one.
    """
    attempts = filter_valid_attempts(logins)
    attempts_per_ts = attempts.groupBy("user_id", "ts").agg(
        count("*").alias("tries"), F.min("failed").alias("all_failed")
    )
    block_size = max(10 * MINUTE, 10 * within)
    primary_block = period_index("ts", block_size)
    overlapping_blocks = sequence(
        period_index(shift_timestamp("ts", -within), block_size), primary_block
    )
    lookahead_window = (
        Window.partitionBy("user_id", "block")
        .orderBy(unix_micros("ts"))
        .rangeBetween(0, micros(within))
    )
    burst_starts = (
        attempts_per_ts.withColumn("block", explode(overlapping_blocks))
        .select(
            "user_id",
            "ts",
            F.max("ts").over(lookahead_window).alias("last_fail_ts"),
            F.sum("tries").over(lookahead_window).alias("failures"),
            (
                F.min("all_failed").over(lookahead_window)
                & (col("block") == primary_block)
            ).alias("unbroken"),
        )
        .filter(col("unbroken") & (col("failures") >= min_failures))
    )
    failures = attempts.filter("failed").select("seq", "user_id", "ts")
    return salted_join(failures, burst_starts, ["user_id", "ts"]).select(
        "seq", "user_id", col("ts").alias("first_fail_ts"), "last_fail_ts", "failures"
    )


def takeover_suspects(logins: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find logins that end a failure streak and are the user's first success from that IP."""
    attempts = filter_valid_attempts(logins)
    failed = col("failed")
    succeeded = has_event_type("success") & all_not_null("ip")
    # A failure streak has the same ``run`` ID as the attempt that ends it.
    streaks = (
        with_preceding_aggregates(
            attempts, ["user_id"], ["ts", "seq"], run=total((~failed).cast("int"))
        )
        .groupBy("user_id", "run")
        .agg(
            F.max(when(~failed, col("seq"))).alias("seq"),
            count_if(failed).alias("failures"),
            F.min(when(failed, col("ts"))).alias("first_fail_ts"),
        )
        .filter((col("failures") >= min_failures) & all_not_null("seq"))
        .drop("user_id", "run")
    )
    first_logins = (
        attempts.filter(succeeded)
        .groupBy("user_id", "ip")
        .agg(_earliest_attempt().alias("debut"))
    )
    return first_logins.select("debut.seq", "user_id", "ip", "debut.ts").join(
        streaks, "seq"
    )


def rule_quality(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Measure the precision and recall of each login rule against the security team's verdicts.

    An attempt is labelled by its latest ``attack`` or ``owner`` review. ``missed`` counts a rule's
    false negatives: unflagged attacks among attempts of the event type that the rule applies to.
    """
    rules = {
        "fail_pair": ("fail", fail_pairs(logins).select("last_seq")),
        "fail_pair_arrival": ("fail", fail_pairs_by_arrival(logins).select("last_seq")),
        "takeover": ("success", takeover_suspects(logins).select("seq")),
    }
    alerts = (
        seqs.toDF("seq").withColumn("rule", lit(name))
        for name, (_, seqs) in rules.items()
    )
    flags = (
        reduce(DataFrame.union, alerts)
        .groupBy("seq")
        .agg(collect_set("rule").alias("rules"))
    )
    verdicts = (
        reviews.filter(col("verdict").isin("attack", "owner"))
        .groupBy(col("login_seq").alias("reviewed"))
        .agg(max_by(col("verdict") == "attack", "seq").alias("attack"))
        .withColumnRenamed("reviewed", "seq")
    )

    def count_outcomes(name: str, event_type: str) -> Column:
        flagged = coalesce(array_contains("rules", name), lit(False))
        is_attack = col("attack")
        return struct(
            lit(name).alias("rule_name"),
            count_if(flagged).alias("alerts"),
            count_if(flagged & is_attack).alias("true_alerts"),
            count_if(flagged & ~is_attack).alias("false_alerts"),
            count_if(~flagged & is_attack & has_event_type(event_type)).alias("missed"),
        )

    labelled = (
        filter_valid_attempts(logins)
        .join(flags, "seq", "left")
        .join(verdicts, "seq", "left")
    )
    rule_counts = array(
        *(count_outcomes(name, event_type) for name, (event_type, _) in rules.items())
    )
    true_positives = col("true_alerts")
    return (
        labelled.agg(rule_counts.alias("tallies"))
        .select(inline("tallies"))
        .withColumn(
            "alert_precision",
            try_divide(true_positives, true_positives + col("false_alerts")),
        )
        .withColumn(
            "attack_recall", try_divide(true_positives, true_positives + col("missed"))
        )
    )


def account_rings(logins: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared login IPs."""
    return connected_components(_get_ip_memberships(logins)).toDF(
        "user_id", "ring_id", "ring_size"
    )


def link_distances(logins: DataFrame, flooders: DataFrame) -> DataFrame:
    """Count the shared-IP hops from each account to the nearest user in ``flooders``."""
    sources = flooders.select(col("user_id").alias("member")).distinct()
    return find_nearest_sources(_get_ip_memberships(logins), sources).toDF(
        "user_id", "hops", "nearest_flooder"
    )


def _earliest_attempt() -> Column:
    return F.min(struct("ts", "seq"))


def _get_ip_memberships(logins: DataFrame) -> DataFrame:
    """Return the distinct user and IP pairs of successful logins as ``(member, group)`` rows."""
    successes = logins.filter(
        has_event_type("success") & all_not_null("user_id") & (col("ip") != "")
    )
    return successes.select(
        col("user_id").alias("member"), col("ip").alias("group")
    ).distinct()
