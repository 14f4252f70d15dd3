"""Streaming consumers for topics with at-least-once delivery."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, least, lit

from clicktide.sinks.outputs import JobOutputs
from clicktide.sources.formats import BEHAVIOR
from clicktide.sources.tables import BEHAVIOR_TOPIC
from clicktide.sources.topic import Subscription
from clicktide.streaming.job import StreamJob
from clicktide.streaming.state import RETENTION, StreamDeduplicator

# Redelivered records are exact duplicates; the append time is in the key so that state can expire.
RECORD_KEY = ("shard", "record_offset", "appended_at")


class TopicJob(StreamJob):
    """Base job that deduplicates a subscription's records. Only record keys are kept in state."""

    def __init__(
        self, subscription: Subscription, outputs: JobOutputs, retention: timedelta
    ) -> None:
        records = subscription.open(outputs.spark, outputs.folder("state"))
        self.sightings = StreamDeduplicator(
            outputs, records, RECORD_KEY, "appended_at", retention
        )
        super().__init__(outputs, self.sightings.stream)

    def records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct records with a ``sightings`` count and ``is_new`` flag."""
        return self.sightings.judge(batch, batch_id, F.max("payload").alias("payload"))


class BehaviorTopicJob(TopicJob):
    """Base job that parses behaviour records and writes malformed payloads to ``quarantine``."""

    def __init__(
        self, subscription: Subscription, outputs: JobOutputs, retention: timedelta
    ) -> None:
        super().__init__(subscription, outputs, retention)
        self.quarantine = outputs.append_table(
            "quarantine", f"{BEHAVIOR_TOPIC.schema}, reason string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_records = self.records(batch, batch_id).filter("is_new")
        self.quarantine.append(BEHAVIOR.rejected(new_records, "payload"), batch_id)
        self.process_events(BEHAVIOR.accepted(new_records, "payload"), batch_id)

    @abstractmethod
    def process_events(self, events: DataFrame, batch_id: int) -> None:
        """Process a batch's new, well-formed events and write the results."""


class TopicTail(BehaviorTopicJob):
    """Decode behaviour records into ``events``, resuming from the consumer group's offsets."""

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        output: str,
        *,
        retention: timedelta = RETENTION,
    ) -> None:
        outputs = JobOutputs(spark, output, "topic-tail", subscription.group)
        super().__init__(subscription, outputs, retention)
        self.events = outputs.append_table(
            "events",
            "shard long, record_offset long, appended_at timestamp,"
            " user_id long, item_id long, category_id int, behavior string, ts timestamp",
        )

    def process_events(self, events: DataFrame, batch_id: int) -> None:
        self.events.append(events, batch_id)

    def result(self) -> DataFrame:
        return self.events.read()


class TopicLanding(TopicJob):
    """Land deduplicated raw records in ``records`` and track offset statistics in ``shards``."""

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        output: str,
        *,
        retention: timedelta = RETENTION,
    ) -> None:
        outputs = JobOutputs(spark, output, "topic-landing", subscription.group)
        super().__init__(subscription, outputs, retention)
        self.landed = outputs.append_table("records", BEHAVIOR_TOPIC.schema)
        self.shards = outputs.upsert_table(
            "shards",
            "shard long, record_count long, redelivered long,"
            " first_offset long, last_offset long, null_payloads long",
            ["shard"],
            lit(0),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = self.records(batch, batch_id)
        is_new = col("is_new")
        self.landed.append(records.filter(is_new), batch_id)
        shard_stats = records.groupBy("shard").agg(
            count_if(is_new).alias("record_count"),
            (F.sum("sightings") - count_if(is_new)).alias("redelivered"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            count_if(is_new & isnull("payload")).alias("null_payloads"),
        )
        self.shards.merge(shard_stats, batch_id, self._combine)

    def result(self) -> DataFrame:
        *leading_columns, last_column = self.shards.columns
        missing_count = (
            col("last_offset") - col("first_offset") + 1 - col("record_count")
        )
        return self.shards.read().select(
            *leading_columns, missing_count.alias("missing_offsets"), last_column
        )

    @staticmethod
    def _combine(old: Column, new: Column) -> dict[str, Column]:
        count_columns = ("record_count", "redelivered", "null_payloads")
        return {
            **{name: old[name] + new[name] for name in count_columns},
            "first_offset": least(old.first_offset, new.first_offset),
            "last_offset": greatest(old.last_offset, new.last_offset),
        }
