"""Per-account login anomaly scoring.

An account's baseline IP addresses and hours come from successful logins only, so repeated attack
attempts cannot poison the baseline. Each login is scored against the account's *other* logins
(leave-one-out), smoothed towards the global distribution, so a new account is not anomalous by
default.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, log2, when, zeroifnull

from clicktide.functions.predicates import has_event_type
from clicktide.functions.time import utc_hour_of_day
from clicktide.operators.skew import HotKeys, salted_join
from clicktide.plans.logins import filter_valid_attempts

NUM_DAY_PARTS = 8
# Weight of the global prior in each account's profile, as a pseudo-count of logins.
PRIOR_LOGINS = 4.0


def login_anomaly_scores(logins: DataFrame) -> DataFrame:
    """Compute each attempt's surprisal in bits for its IP address, hour and outcome, and in total."""
    attempts = filter_valid_attempts(logins).withColumns(
        {
            "success": has_event_type("success").cast("long"),
            "day_part": (utc_hour_of_day("ts") * NUM_DAY_PARTS / 24).cast("int"),
        }
    )
    success = col("success")
    failed = col("failed")
    day_part = col("day_part")
    login_aggs = [
        F.count("*").alias("tries"),
        count_if(failed).alias("failures"),
        count_if(success == 1).alias("successes"),
        array(
            *(
                count_if((success == 1) & (day_part == part))
                for part in range(NUM_DAY_PARTS)
            )
        ).alias("by_part"),
    ]
    global_stats = attempts.agg(*login_aggs).first()
    day_part_priors = [
        (count + 1) / (global_stats.successes + NUM_DAY_PARTS)
        for count in global_stats.by_part
    ]
    failure_prior = (global_stats.failures + 1) / (global_stats.tries + 2)

    def smooth_rate(count: Column, total: Column, prior: Column) -> Column:
        return (count + PRIOR_LOGINS * prior) / (total + PRIOR_LOGINS)

    other_successes = col("successes") - success
    other_failures = col("failures") - failed.cast("long")
    failure_rate = smooth_rate(other_failures, col("tries") - 1, lit(failure_prior))
    probabilities = {
        "address_bits": (zeroifnull(col("from_here") - success) + 1)
        / (other_successes + 1),
        "hour_bits": smooth_rate(
            col("by_part")[day_part] - success,
            other_successes,
            lit(day_part_priors)[day_part],
        ),
        "outcome_bits": when(failed, failure_rate).otherwise(1 - failure_rate),
    }

    aggs_by_keys = {
        ("user_id", "ip"): [F.sum(success).alias("from_here")],
        ("user_id",): login_aggs,
    }
    enriched = attempts
    for keys, aggs in aggs_by_keys.items():
        profile = attempts.groupBy(*keys).agg(*aggs)
        enriched = salted_join(
            enriched, profile, keys, "left", HotKeys.find(attempts, keys)
        )
    surprisal_cols = (
        log2(1 / probability).alias(name) for name, probability in probabilities.items()
    )
    scored = enriched.select(
        "seq", "user_id", "ip", "event_type", "ts", *surprisal_cols
    )
    return scored.withColumn("score", sum(map(col, probabilities)))
