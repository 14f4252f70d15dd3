"""Streaming page view and unique visitor metrics over the behavior event stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, col, count, count_if

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.functions.slots import SLOT_BITS, bitmap_bit_mask, bitmap_word_index
from clicktide.functions.time import DAY, HOUR, period_index, shift_timestamp
from clicktide.operators.lateness import with_max_event_time
from clicktide.plans.traffic import with_bitmap_slot, filter_views, window_end
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import LAST_BATCH, ProvisionalTable, list_partition_values
from clicktide.storage import cached, materialize
from clicktide.streaming.arrival import ArrivalOrderJob
from clicktide.streaming.job import StreamJob
from clicktide.streaming.state import (
    RETENTION,
    BatchState,
    EventTimeClock,
    StreamDeduplicator,
)


class DistinctEvents(StreamJob):
    """Append deduplicated events to ``events``, however often or late they are redelivered."""

    def __init__(
        self, behavior: DataFrame, output: str, *, retention: timedelta = RETENTION
    ) -> None:
        outputs = JobOutputs(behavior.sparkSession, output, "dedupe-stream")
        self.events = outputs.append_table(
            "events",
            "user_id long, item_id long, category_id int, behavior string, ts timestamp",
        )
        valid_df = behavior.filter(all_not_null("user_id", "item_id", "ts")).select(
            *self.events.columns
        )
        self.sightings = StreamDeduplicator(
            outputs, valid_df, valid_df.columns, "ts", retention
        )
        super().__init__(outputs, self.sightings.stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(
            self.sightings.judge(batch, batch_id).filter("is_new"), batch_id
        )

    def result(self) -> DataFrame:
        return self.events.read()


class HourlyTraffic(StreamJob):
    """Maintain page view and exact unique visitor counts per tumbling window in ``counts``."""

    def __init__(
        self,
        behavior: DataFrame,
        output: str,
        *,
        size: timedelta = HOUR,
        retention: timedelta = RETENTION,
    ) -> None:
        outputs = JobOutputs(behavior.sparkSession, output, "traffic-stream", size)
        views = filter_views(behavior).select(window_end(size), "user_id")
        self.sightings = StreamDeduplicator(
            outputs, views, views.columns, "window_end", retention
        )
        super().__init__(outputs, self.sightings.stream)
        self.counts = outputs.upsert_table(
            "counts",
            "window_end timestamp, pv long, uv long",
            ["window_end"],
            period_index("window_end", DAY),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        visitors = self.sightings.judge(batch, batch_id)
        increments = visitors.groupBy("window_end").agg(
            F.sum("sightings").alias("pv"),
            count_if(col("is_new") & all_not_null("user_id")).alias("uv"),
        )
        self.counts.add(increments, batch_id, "pv", "uv")

    def result(self) -> DataFrame:
        return self.counts.read()


class RunningVisitors(StreamJob):
    """Upsert running visitor counts per window to ``counts``; route repeats to ``duplicates``.

    The only state is ``bitmap``, a sparse bitmap of ``2 ** bits`` slots per window, regardless of
    the number of users. Only non-zero 64-bit words are stored, and a batch loads only the windows
    it has views for. Each word also records the bits set by its last batch, so replaying a batch
    identifies the same new visitors.
    """

    needs_seq = True

    def __init__(
        self,
        behavior: DataFrame,
        output: str,
        *,
        size: timedelta = HOUR,
        bits: int = SLOT_BITS,
    ) -> None:
        outputs = JobOutputs(
            behavior.sparkSession, output, "running-visitors-stream", size, bits
        )
        self.size, self.bits = size, bits
        super().__init__(outputs, behavior)
        self.bitmap = outputs.upsert_table(
            "bitmap",
            "window_end timestamp, word long, bits long, fresh long",
            ["window_end", "word"],
            period_index("window_end", max(size, HOUR)),
        )
        self.duplicates = outputs.append_table(
            "duplicates", "seq long, window_end timestamp, user_id long, ts timestamp"
        )
        self.counts = outputs.upsert_table(
            "counts",
            "window_end timestamp, uv long, repeat_visits long",
            ["window_end"],
            period_index("window_end", DAY),
        )

    def prepare(self, behavior: DataFrame) -> DataFrame:
        return with_bitmap_slot(behavior, self.size, self.bits)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        position_cols = bitmap_word_index(col("slot")).alias("word"), bitmap_bit_mask(
            col("slot")
        ).alias("bit")
        slots = batch.groupBy("window_end", *position_cols).agg(
            F.min("seq"), count("*")
        )
        slots = materialize(
            slots.toDF("window_end", "word", "bit", "seq", "views"), "slots"
        )
        words = slots.groupBy(*self.bitmap.keys).agg(bit_or("bit").alias("bits"))
        self.bitmap.merge(
            words.withColumn("fresh", col("bits")), batch_id, self._set_bits
        )

        stored_words = self.bitmap.read_with_batches(
            list_partition_values(slots, self.bitmap.partition)
        )
        is_new = col("fresh").bitwiseAND(col("bit")) != 0
        updated_words = stored_words.filter(col(LAST_BATCH) == batch_id)
        with cached(slots.join(updated_words, self.bitmap.keys)) as slots_with_state:
            increments = slots_with_state.groupBy("window_end").agg(
                count_if(is_new).alias("uv"),
                (F.sum("views") - count_if(is_new)).alias("repeat_visits"),
            )
            self.counts.add(increments, batch_id, "uv", "repeat_visits")
            first_visits = slots_with_state.filter(is_new).select("seq")
            self.duplicates.append(
                batch.join(first_visits, "seq", "left_anti"), batch_id
            )

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _set_bits(old: Column, new: Column) -> dict[str, Column]:
        newly_set_bits = new.bits.bitwiseAND(bitwise_not(old.bits))
        return {"bits": old.bits.bitwiseOR(new.bits), "fresh": newly_set_bits}


class PageViewsAtClose(ArrivalOrderJob):
    """Emit each window's ``pv`` once, when the window closes, and count late views as ``missed``.

    A window closes on the first event whose timestamp is at or after the window end plus ``delay``.
    """

    def __init__(
        self,
        behavior: DataFrame,
        output: str,
        *,
        size: timedelta = HOUR,
        delay: timedelta = timedelta(0),
    ) -> None:
        outputs = JobOutputs(
            behavior.sparkSession, output, "page-views-stream", size, delay
        )
        super().__init__(outputs, behavior)
        self.size, self.delay = size, delay
        self.clock = EventTimeClock(outputs)
        self.open = BatchState(outputs, "open", "window_end timestamp, pv long")
        self.closed = outputs.append_table("pv", "window_end timestamp, pv long")
        self.missed = outputs.append_table(
            "missed", "window_end timestamp, missed long"
        )
        self.unclosed = ProvisionalTable(self.closed)

    def prepare(self, behavior: DataFrame) -> DataFrame:
        valid_df = behavior.filter(all_not_null("ts"))
        return valid_df.select("seq", "ts", has_behavior("pv").alias("is_view"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clock_before, clock_after = self.clock.advance(batch, batch_id)
        closes_at = shift_timestamp("window_end", self.delay)
        late_count = count_if(col("clock") >= closes_at)
        batch_counts = (
            with_max_event_time(batch, start=clock_before.newest)
            .filter("is_view")
            .select(window_end(self.size), "clock")
            .groupBy("window_end")
            .agg((count("*") - late_count).alias("pv"), late_count.alias("missed"))
        )
        with cached(batch_counts):
            on_time_counts = (
                batch_counts.filter(col("pv") > 0)
                .drop("missed")
                .union(self.open.into(batch_id))
            )
            totals = on_time_counts.groupBy("window_end").agg(F.sum("pv").alias("pv"))
            self.missed.append(batch_counts.filter(col("missed") > 0), batch_id)
            self.closed.append(totals.filter(closes_at <= clock_after.newest), batch_id)
            self.open.hand_on(totals.filter(closes_at > clock_after.newest), batch_id)

    def finish(self) -> None:
        next_batch = self.clock.next_batch()
        self.unclosed.replace(self.open.into(next_batch), next_batch)

    def result(self) -> DataFrame:
        late_counts = (
            self.missed.read()
            .groupBy("window_end")
            .agg(F.sum("missed").alias("missed"))
        )
        view_counts = self.closed.read().union(
            self.unclosed.read(self.clock.next_batch())
        )
        return view_counts.join(late_counts, "window_end", "full").fillna(0)
