"""Streaming sessionization of the behaviour feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from clicktide.functions.time import (
    DAY,
    period_index,
    get_neighboring_periods,
    shift_timestamp,
)
from clicktide.plans.journeys import (
    SESSION_IDLE_TIMEOUT,
    build_partial_sessions,
    merge_sessions,
)
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import resolve_changelog, list_partition_values
from clicktide.storage import cached
from clicktide.streaming.job import StreamJob

SESSION_KEY = ("user_id", "session_start", "session_end")
# Sessions are partitioned by end date. Those longer than a day (mostly crawlers) get a dedicated
# partition, so all others can be found within a day of the events that would extend them.
LONG_SESSION_PARTITION = 2**40


class VisitorSessions(StreamJob):
    """Maintain each user's sessions in ``sessions`` as a changelog.

    Each batch's events are merged with the stored sessions within the idle timeout, and the old
    versions are marked ``retracted``. A late event can therefore merge two sessions at any time,
    whereas ``session_window`` does so only until its watermark has passed.
    """

    def __init__(
        self,
        behavior: DataFrame,
        output: str,
        *,
        idle: timedelta = SESSION_IDLE_TIMEOUT,
    ) -> None:
        outputs = JobOutputs(behavior.sparkSession, output, "sessions-stream", idle)
        super().__init__(outputs, behavior.select("user_id", "behavior", "ts"))
        self.idle = idle
        is_long = col("session_end") > shift_timestamp("session_start", DAY)
        self.sessions = outputs.history_table(
            "sessions",
            "user_id long, session_start timestamp, session_end timestamp,"
            " event_count long, views long, buys long, retracted boolean",
            when(is_long, LONG_SESSION_PARTITION).otherwise(
                period_index("session_end", DAY)
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(build_partial_sessions(batch, self.idle)) as partial_sessions,
            cached(self._within_reach(partial_sessions, batch_id)) as stored,
        ):
            merged = merge_sessions(partial_sessions.unionByName(stored), self.idle)
            retractions = stored.withColumn("retracted", lit(True))
            changes = merged.withColumn("retracted", lit(False)).union(retractions)
            self.sessions.append(changes, batch_id)

    def result(self) -> DataFrame:
        return resolve_changelog(self.sessions.read_with_batches(), SESSION_KEY)

    def _within_reach(self, partial_sessions: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored sessions that end at most ``idle`` before their user's new events."""
        min_session_end = shift_timestamp(F.min("session_start"), -self.idle)
        partitions = []
        if self.sessions.parts():
            day_bounds = (
                period_index(column, DAY) for column in ("session_start", "session_end")
            )
            active_days = list_partition_values(
                partial_sessions, explode(sequence(*day_bounds))
            )
            partitions = [
                LONG_SESSION_PARTITION,
                *get_neighboring_periods(active_days, DAY, self.idle, self.idle + DAY),
            ]
        user_cutoffs = partial_sessions.groupBy("user_id").agg(
            min_session_end.alias("reach")
        )
        changes = self.sessions.before(batch_id, partitions).join(
            user_cutoffs, "user_id"
        )
        recent_changes = changes.filter(col("session_end") >= col("reach")).drop(
            "reach"
        )
        return resolve_changelog(recent_changes, SESSION_KEY)
