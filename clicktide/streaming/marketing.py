"""Streaming jobs that count marketing events per window."""

from pyspark.sql import DataFrame

from clicktide.functions.time import DAY, period_index
from clicktide.operators.windows import Sliding
from clicktide.plans.marketing import (
    CHANNEL_WINDOW,
    with_total_channel,
    channel_counts,
    filter_countable_events,
)
from clicktide.sinks.outputs import JobOutputs
from clicktide.streaming.job import StreamJob


class ChannelCounts(StreamJob):
    """Maintain event counts per channel and window in ``counts``.

    Each batch's window counts are added to the table, so open windows can always be queried, a
    late event increments its windows whenever it arrives, and the job needs no other state.
    """

    name = "channel-counts-stream"

    def __init__(
        self, events: DataFrame, output: str, *, window: Sliding = CHANNEL_WINDOW
    ) -> None:
        outputs = JobOutputs(events.sparkSession, output, self.name, window)
        super().__init__(
            outputs, filter_countable_events(events).select("behavior", "channel", "ts")
        )
        self.window = window
        self.counts = outputs.upsert_table(
            "counts",
            "window_start timestamp, window_end timestamp, channel string, cnt long",
            ["window_end", "channel"],
            period_index("window_end", DAY),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(channel_counts(batch, self.window), batch_id, "cnt")

    def result(self) -> DataFrame:
        return self.counts.read()


class TotalCounts(ChannelCounts):
    """Maintain event counts per window, across all channels, in ``counts``."""

    name = "total-counts-stream"

    def __init__(
        self, events: DataFrame, output: str, *, window: Sliding = CHANNEL_WINDOW
    ) -> None:
        super().__init__(with_total_channel(events), output, window=window)
