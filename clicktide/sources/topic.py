"""Topic records as a stream of ``record_offset``, ``shard``, ``appended_at`` and ``payload``."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, max_by, try_element_at

from clicktide.functions.predicates import all_not_null
from clicktide.sources.tables import BEHAVIOR_TOPIC, OFFSET_COMMITS
from clicktide.storage import StoragePath

DEFAULT_TOPIC = "hotitem"
DEFAULT_GROUP = "consumer-group"
EARLIEST = "earliest"
LATEST = "latest"

# Sentinel values that Spark's Kafka source accepts for a shard's earliest and latest offsets.
_KAFKA_OFFSET_SENTINELS = {EARLIEST: -2, LATEST: -1}


@dataclass(frozen=True, kw_only=True)
class Subscription:
    """Configuration for reading a topic from Kafka ``brokers`` or ``stored`` Parquet records.

    A restarted job resumes from its checkpoint. On the first run, each shard starts at its entry
    in ``offsets``, falling back to the offset committed by ``group`` in the ``commits`` table, and
    then to ``start``: ``latest`` skips existing records and ``earliest`` reads them all. Kafka needs
    a starting offset for every shard, so using offsets with brokers requires the ``shards`` count.
    """

    brokers: str | None = None
    stored: str | None = None
    topic: str = DEFAULT_TOPIC
    group: str = DEFAULT_GROUP
    offsets: dict | None = None
    commits: str | None = None
    start: str = LATEST
    shards: int | None = None
    records_per_batch: int | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if bool(self.brokers) == bool(self.stored):
            raise ValueError("give either brokers or a path of stored records")
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(f"start must be {EARLIEST} or {LATEST}, not {self.start}")
        if self.brokers and (self.offsets or self.commits) and not self.shards:
            raise ValueError(
                "starting a broker's topic from offsets needs its number of shards"
            )

    def group_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the starting offset of each shard that has an explicit or committed offset."""
        committed_offsets = []
        if self.commits:
            offsets_df = get_committed_offsets(
                OFFSET_COMMITS.read_path(spark, self.commits)
            )
            committed_offsets = (
                offsets_df.filter(col("group_id") == self.group)
                .drop("group_id")
                .collect()
            )
        return dict(committed_offsets) | (self.offsets or {})

    def consumer_options(self, spark: SparkSession) -> dict[str, str]:
        # Each job gets its own consumer group; jobs sharing a group would each get only some records.
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "groupIdPrefix": self.group,
            "startingOffsets": self.start,
        }
        if known_offsets := self.group_offsets(spark):
            all_offsets = {
                shard: known_offsets.get(shard, _KAFKA_OFFSET_SENTINELS[self.start])
                for shard in range(self.shards)
            }
            options["startingOffsets"] = json.dumps({self.topic: all_offsets})
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def open(self, spark: SparkSession, state_folder: StoragePath) -> DataFrame:
        """Stream the records. ``state_folder`` is used to persist the group's starting offsets."""
        if self.brokers:
            reader = spark.readStream.format("kafka").options(
                **self.consumer_options(spark)
            )
            return decode_kafka(reader.load())
        records = BEHAVIOR_TOPIC.stream_path(spark, self.stored, self.files_per_batch)
        offsets = self._first_offsets(spark, state_folder / "first-offsets")
        if not offsets:
            return records
        offset_map = from_json(lit(json.dumps(offsets)), "map<string, bigint>")
        start_offset = try_element_at(offset_map, col("shard").cast("string"))
        return records.filter(
            start_offset.isNull() | (col("record_offset") >= start_offset)
        )

    def _first_offsets(
        self, spark: SparkSession, offsets_file: StoragePath
    ) -> dict[str, int]:
        """Return each shard's starting offset, persisted on the first run and reused afterwards."""
        if not offsets_file.exists():
            end_offsets = []
            if self.start == LATEST:
                stored_records = BEHAVIOR_TOPIC.read_path(spark, self.stored)
                end_offsets = (
                    stored_records.groupBy("shard")
                    .agg(F.max("record_offset") + 1)
                    .collect()
                )
            offsets_file.write_note(
                json.dumps(dict(end_offsets) | self.group_offsets(spark))
            )
        return json.loads(offsets_file.read_note())


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per ``group_id`` and ``shard``, even if rewound."""
    valid_commits = commits.filter(all_not_null("group_id", "shard", "next_offset"))
    latest_offset = max_by("next_offset", "seq").alias("next_offset")
    return valid_commits.groupBy("group_id", "shard").agg(latest_offset)


def decode_kafka(messages: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source and decode the value as UTF-8."""
    return messages.select(
        col("offset").alias("record_offset"),
        col("partition").cast("long").alias("shard"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )
