"""State that streaming jobs persist between micro-batches.

Recent keys are tracked with built-in streaming aggregations. These run in the JVM and pre-aggregate
a hot key's rows before the shuffle, unlike ``dropDuplicates`` or a Python state function.
Order-dependent state (the event-time clock and pending rows) is passed from one batch to the next.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from clicktide.functions.time import DAY, to_interval_string, period_index
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import list_partition_values, empty_dataframe
from clicktide.storage import materialize

RETENTION = DAY

# State alternates between two slots, so a replayed batch can still read the state it started from.
STATE_SLOTS = 2


class StreamDeduplicator:
    """Flag the first occurrence of each key in a stream, however late it arrives.

    Spark's state store holds the keys whose ``time_column`` is within ``retention`` of the maximum
    event time. Each key is also written once to ``seen``, partitioned by day, and the few that
    arrive after the retention period are looked up there. Retention therefore trades state size
    against lookups and never affects the result.
    """

    def __init__(
        self,
        outputs: JobOutputs,
        rows: DataFrame,
        keys: Sequence[str],
        time_column: str,
        retention: timedelta,
    ) -> None:
        self.keys = list(keys)
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in rows.select(*keys).dtypes
        )
        self.seen = outputs.history_table(
            "seen", schema, period_index(time_column, DAY)
        )

        # A key is new while all its rows have the same batch timestamp. Spark checkpoints that
        # timestamp, so a replayed batch flags the same keys as new.
        watermarked = rows.withWatermark(time_column, to_interval_string(retention))
        with_batch_time = watermarked.withColumn("_batch_time", current_timestamp())
        is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
        key_flags = with_batch_time.groupBy(*keys).agg(is_new)
        self.stream = rows.unionByName(key_flags, allowMissingColumns=True)

    def judge(self, batch: DataFrame, batch_id: int, *extra_aggs: Column) -> DataFrame:
        """Deduplicate a batch of ``stream``, adding a ``sightings`` count and ``is_new`` flag."""
        row_count = count_if(isnull("is_new")).alias("sightings")
        aggregated = batch.groupBy(*self.keys).agg(
            row_count, F.max("is_new").alias("is_new"), *extra_aggs
        )
        deduplicated = materialize(aggregated, "sightings")

        expired = deduplicated.filter(isnull("is_new"))
        if days := list_partition_values(expired, self.seen.partition):
            # Join on a struct, since struct equality is null-safe and key columns may be null.
            join_key = struct(*self.keys)
            seen_keys = self.seen.before(batch_id, days).select(join_key.alias("known"))
            resolved = expired.join(seen_keys, join_key == col("known"), "left")
            resolved = resolved.withColumn("is_new", isnull("known")).drop("known")
            deduplicated = deduplicated.filter(isnotnull("is_new")).union(
                materialize(resolved, "expired")
            )
        self.seen.append(deduplicated.filter("is_new"), batch_id)
        return deduplicated


class BatchState:
    """Rows persisted from one batch to the next. Every batch must write its state."""

    def __init__(self, outputs: JobOutputs, name: str, schema: str) -> None:
        self.folder = outputs.folder("state") / name
        self.nothing = empty_dataframe(outputs.spark, schema)

    def into(self, batch_id: int) -> DataFrame:
        """Read the state written by the batch before ``batch_id``."""
        if batch_id == 0:
            return self.nothing
        reader = self.nothing.sparkSession.read.schema(self.nothing.schema)
        return reader.parquet(self._slot(batch_id - 1))

    def hand_on(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.nothing.columns).write.parquet(
            self._slot(batch_id), mode="overwrite"
        )

    def _slot(self, batch_id: int) -> str:
        return (self.folder / str(batch_id % STATE_SLOTS)).uri


class EventTimeClock:
    """Track the maximum event time seen so far for each of the given timestamp columns."""

    def __init__(self, outputs: JobOutputs, columns: Sequence[str] = ("ts",)) -> None:
        self.folder = outputs.folder("state") / "clock"
        self.columns = list(columns)

    def before(self, batch_id: int) -> ClockSnapshot:
        if batch_id == 0:
            return ClockSnapshot([None] * len(self.columns))
        return ClockSnapshot(self._note(str((batch_id - 1) % STATE_SLOTS))["micros"])

    def advance(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[ClockSnapshot, ClockSnapshot]:
        """Advance the clock with a batch and return the snapshots before and after it."""
        before = self.before(batch_id)
        max_time_aggs = (
            greatest(unix_micros(F.max(column)), lit(previous_micros).cast("long"))
            for column, previous_micros in zip(self.columns, before.micros)
        )
        after = ClockSnapshot(list(batch.agg(*max_time_aggs).first()))
        state_json = json.dumps({"batch": batch_id, "micros": after.micros})
        (self.folder / str(batch_id % STATE_SLOTS)).write_note(state_json)
        return before, after

    def next_batch(self) -> int:
        return max(
            (self._note(slot)["batch"] + 1 for slot in self.folder.children()),
            default=0,
        )

    def _note(self, slot: str) -> dict:
        return json.loads((self.folder / slot).read_note())


class ClockSnapshot:
    """A clock's event times, exposed as columns that are null until a time is available."""

    def __init__(self, micros: list[int | None]) -> None:
        self.micros = micros

    @property
    def newest(self) -> Column:
        """The maximum event time across all feeds."""
        return self._time(
            max((value for value in self.micros if value is not None), default=None)
        )

    @property
    def reached(self) -> Column:
        """The event time of the slowest feed, or null until every feed has one."""
        return self._time(None if None in self.micros else min(self.micros))

    @staticmethod
    def _time(epoch_micros: int | None) -> Column:
        return timestamp_micros(lit(epoch_micros).cast("long"))
