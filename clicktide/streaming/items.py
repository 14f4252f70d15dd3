"""Streaming job that ranks trending items from the behaviour topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators.windows import Sliding
from clicktide.plans.items import (
    ITEM_WINDOW,
    TOP_ITEMS,
    item_reports,
    filter_item_views,
)
from clicktide.sinks.outputs import JobOutputs
from clicktide.sources.topic import Subscription
from clicktide.streaming.boards import LiveLeaderboard
from clicktide.streaming.state import RETENTION
from clicktide.streaming.topics import BehaviorTopicJob


class HotItems(BehaviorTopicJob):
    """Maintain the most viewed items per window in ``rankings`` and as text in ``reports``.

    Late views update their windows no matter how late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        output: str,
        *,
        window: Sliding = ITEM_WINDOW,
        top: int = TOP_ITEMS,
        retention: timedelta = RETENTION,
    ) -> None:
        outputs = JobOutputs(
            spark, output, "hot-items-stream", subscription.group, window, top
        )
        super().__init__(subscription, outputs, retention)
        self.board = LiveLeaderboard(outputs, "item_id long", window, top, item_reports)

    def process_events(self, events: DataFrame, batch_id: int) -> None:
        first_window = self.board.window.first("ts").alias("first")
        self.board.add(
            filter_item_views(events).select("ts", "item_id", first_window), batch_id
        )

    def result(self) -> DataFrame:
        return self.board.rankings.read()
