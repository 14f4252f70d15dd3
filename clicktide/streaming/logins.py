"""Streaming jobs that detect suspicious login failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct

from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_interval_string,
    period_index,
    get_neighboring_periods,
    shift_timestamp,
)
from clicktide.operators.lateness import with_max_event_time
from clicktide.operators.windows import Sliding
from clicktide.plans.logins import (
    MAX_FAILURE_GAP,
    pairs_to_warnings,
    filter_valid_attempts,
    fail_bursts,
    fail_pairs,
    fail_pairs_by_arrival,
)
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import LAST_BATCH, ProvisionalTable, list_partition_values
from clicktide.storage import cached, materialize
from clicktide.streaming.arrival import ArrivalOrderJob
from clicktide.streaming.deadlines import DeadlineJob
from clicktide.streaming.job import StreamJob
from clicktide.streaming.state import (
    RETENTION,
    BatchState,
    EventTimeClock,
    StreamDeduplicator,
)

LATE_ARRIVAL_DELAY = 6 * SECOND
SPRAY_WINDOW = Sliding(10 * MINUTE, 5 * MINUTE)

_ATTEMPT_SCHEMA = "seq long, user_id long, event_type string, ts timestamp"
_WARNING_SCHEMA = (
    "seq long, user_id long, first_fail_ts timestamp, last_fail_ts timestamp"
)


def _select_attempts(logins: DataFrame) -> DataFrame:
    return filter_valid_attempts(logins).select("seq", "user_id", "event_type", "ts")


class LoginFailPairs(ArrivalOrderJob):
    """Write ``warnings`` for consecutive failures less than ``within`` apart in event time.

    The watermark trails the maximum event time by ``delay``. Attempts at or behind it are dropped,
    so a pair is final once the watermark reaches its second failure. Only the last few seconds of
    attempts are kept in state.
    """

    prepare = staticmethod(_select_attempts)

    def __init__(
        self,
        logins: DataFrame,
        output: str,
        *,
        within: timedelta = MAX_FAILURE_GAP,
        delay: timedelta = LATE_ARRIVAL_DELAY,
    ) -> None:
        outputs = JobOutputs(
            logins.sparkSession, output, "login-pairs-stream", within, delay
        )
        super().__init__(outputs, logins)
        self.within, self.delay = within, delay
        self.clock = EventTimeClock(outputs)
        self.recent = BatchState(outputs, "recent", _ATTEMPT_SCHEMA)
        self.warnings = outputs.append_table(
            "warnings", f"{_WARNING_SCHEMA}, msg string"
        )
        self.unsettled = ProvisionalTable(self.warnings)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before, after = self.clock.advance(batch, batch_id)
        with_clock = with_max_event_time(batch, start=before.newest)
        on_time = with_clock.filter(~self._settled("ts", col("clock"))).drop("clock")
        with cached(on_time.unionByName(self.recent.into(batch_id))) as attempts:
            pairs = self._unreported(attempts, before.newest)
            self.warnings.append(
                pairs.filter(self._settled("last_fail_ts", after.newest)), batch_id
            )
            can_still_pair = ~self._settled(
                shift_timestamp("ts", self.within), after.newest
            )
            self.recent.hand_on(attempts.filter(can_still_pair), batch_id)

    def finish(self) -> None:
        next_batch_id = self.clock.next_batch()
        max_event_time = self.clock.before(next_batch_id).newest
        self.unsettled.replace(
            self._unreported(self.recent.into(next_batch_id), max_event_time),
            next_batch_id,
        )

    def result(self) -> DataFrame:
        return self.warnings.read().union(self.unsettled.read(self.clock.next_batch()))

    def _settled(self, ts: Column | str, max_event_time: Column) -> Column:
        """Return whether ``ts`` is at or behind the watermark, where new rows are dropped."""
        return coalesce(shift_timestamp(ts, self.delay) <= max_event_time, lit(False))

    def _unreported(self, attempts: DataFrame, previous_max_time: Column) -> DataFrame:
        pairs = fail_pairs(attempts, self.within).filter(
            ~self._settled("last_fail_ts", previous_max_time)
        )
        return pairs_to_warnings(pairs, self.within)


class LoginFailArrivals(ArrivalOrderJob):
    """Write ``warnings`` for rapid consecutive failures in arrival order.

    A warning is emitted in the batch that completes the pair. ``last-failures`` holds the accounts
    whose latest attempt failed. Each batch looks up and updates only the accounts it contains.
    """

    prepare = staticmethod(_select_attempts)

    def __init__(
        self, logins: DataFrame, output: str, *, within: timedelta = MAX_FAILURE_GAP
    ) -> None:
        outputs = JobOutputs(
            logins.sparkSession, output, "login-arrivals-stream", within
        )
        super().__init__(outputs, logins)
        self.within = within
        self.last_failures = outputs.change_table(
            "last-failures", _ATTEMPT_SCHEMA, ["user_id"]
        )
        self.warnings = outputs.append_table("warnings", _WARNING_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        stored_failures = materialize(
            self.last_failures.current(batch_id, among=batch), "failures"
        )
        pairs = fail_pairs_by_arrival(batch.union(stored_failures), self.within)
        self.warnings.append(pairs_to_warnings(pairs, self.within), batch_id)

        latest_row = max_by(struct(*batch.columns), "seq").alias("last")
        latest_attempts = filter_valid_attempts(
            batch.groupBy("user_id").agg(latest_row).select("last.*")
        )
        stored_users = stored_failures.select("user_id", lit(True).alias("listed"))
        changes = latest_attempts.join(stored_users, "user_id", "left").filter(
            "failed or listed"
        )
        self.last_failures.append(
            changes.withColumn("retracted", ~col("failed")), batch_id
        )

    def result(self) -> DataFrame:
        return self.warnings.read()


class LoginFailBursts(DeadlineJob):
    """Maintain ``warnings`` for failures that start a burst, correcting them as late rows arrive.

    A warning is due once event time is ``delay`` past the end of its ``within`` interval. Attempts
    are stored in ``history``, partitioned by hour, and each batch recomputes bursts for its
    accounts around its event times. A late row can therefore create, extend or retract a burst no
    matter how late it is.
    """

    needs_seq = True
    prepare = staticmethod(_select_attempts)

    def __init__(
        self,
        logins: DataFrame,
        output: str,
        *,
        min_failures: int = 2,
        within: timedelta = MAX_FAILURE_GAP,
        delay: timedelta = LATE_ARRIVAL_DELAY,
    ) -> None:
        super().__init__(
            JobOutputs(
                logins.sparkSession,
                output,
                "login-bursts-stream",
                min_failures,
                within,
                delay,
            ),
            logins,
            schema=f"{_WARNING_SCHEMA}, failures long",
            key="seq",
            routes={"warnings": all_not_null("failures")},
        )
        self.min_failures = min_failures
        self.within = within
        self.delay = delay
        self.history = self.outputs.history_table(
            "history", _ATTEMPT_SCHEMA, period_index("ts", HOUR)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_hours = list_partition_values(batch, self.history.partition)
        affected_hours = get_neighboring_periods(batch_hours, HOUR, before=self.within)
        lookup_hours = get_neighboring_periods(affected_hours, HOUR, after=self.within)
        stored = self.history.before(
            batch_id, lookup_hours, among=batch.select("user_id")
        )
        stored = materialize(stored.select(*batch.columns), "attempts")

        def detect_bursts(attempts: DataFrame) -> DataFrame:
            return fail_bursts(attempts, self.min_failures, self.within)

        # Bursts unaffected by the batch match on both sides, even if the lookup truncates them.
        join_keys = ["seq", "user_id", "first_fail_ts"]
        previous_bursts = detect_bursts(stored).select(
            *join_keys, col("failures").alias("before")
        )
        compared = detect_bursts(batch.union(stored)).join(
            previous_bursts, join_keys, "full"
        )
        due_ts = shift_timestamp("first_fail_ts", self.within + self.delay)
        changed = compared.filter("failures is distinct from before").withColumns(
            {"due_ts": due_ts, "since_ts": col("first_fail_ts")}
        )
        self.settle(materialize(changed, "bursts"), batch, batch_id)
        self.history.append(batch, batch_id)


class LoginSpray(StreamJob):
    """Maintain ``alerts`` for IPs that fail on ``min_accounts`` or more accounts in a window.

    State is keyed by window, IP and account, so an IP that tries many accounts is not a hot key.
    """

    def __init__(
        self,
        logins: DataFrame,
        output: str,
        *,
        window: Sliding = SPRAY_WINDOW,
        min_accounts: int = 5,
        retention: timedelta = RETENTION,
    ) -> None:
        outputs = JobOutputs(
            logins.sparkSession, output, "login-spray-stream", window, min_accounts
        )
        windows = F.window(
            "ts", to_interval_string(window.size), to_interval_string(window.slide)
        )
        failures = filter_valid_attempts(logins).filter(
            col("failed") & all_not_null("ip")
        )
        failures = failures.select(windows["end"].alias("window_end"), "ip", "user_id")
        self.sightings = StreamDeduplicator(
            outputs, failures, failures.columns, "window_end", retention
        )
        super().__init__(outputs, self.sightings.stream)
        self.min_accounts = min_accounts
        schema = "window_end timestamp, ip string, accounts long, failures long"
        key_columns = ["window_end", "ip"]
        hour = period_index("window_end", HOUR)
        day = period_index("window_end", DAY)
        self.tallies = outputs.upsert_table("tallies", schema, key_columns, hour)
        self.alerts = outputs.upsert_table("alerts", schema, key_columns, day)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        account_failures = self.sightings.judge(batch, batch_id)
        increments = account_failures.groupBy("window_end", "ip").agg(
            count_if("is_new").alias("accounts"), F.sum("sightings").alias("failures")
        )
        self.tallies.add(increments, batch_id, "accounts", "failures")
        totals = self.tallies.read_with_batches(
            list_partition_values(account_failures, self.tallies.partition)
        )
        should_alert = (col(LAST_BATCH) == batch_id) & (
            col("accounts") >= self.min_accounts
        )
        self.alerts.upsert(totals.filter(should_alert), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
