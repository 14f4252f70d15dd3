"""Test Kafka options, decoding and starting offsets using synthetic records and no broker."""

import pytest
from pyspark.sql.functions import lit

from clicktide.functions.time import HOUR
from clicktide.sinks.topic import producer_options
from clicktide.sources.tables import BEHAVIOR_TOPIC, OFFSET_COMMITS
from clicktide.sources.topic import Subscription, decode_kafka
from clicktide.streaming.items import HotItems
from clicktide.streaming.topics import TopicLanding, TopicTail
from tests.support import FileStreamSource, at, collect_sorted_rows


def make_record(offset, payload, shard=0):
    return (offset, shard, at(offset), payload)


def test_builds_kafka_consumer_and_producer_options(spark):
    subscription = Subscription(
        brokers="broker.example:9092", group="boards", records_per_batch=50
    )
    assert subscription.consumer_options(spark) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "hotitem",
        "groupIdPrefix": "boards",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50",
    }
    assert producer_options("broker.example:9092")["kafka.acks"] == "all"


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"brokers": "b", "stored": "s"},
        {"stored": "s", "start": "yesterday"},
        {"brokers": "b", "offsets": {0: 1}},
    ],
)
def test_invalid_subscriptions_are_rejected(settings):
    with pytest.raises(ValueError):
        Subscription(**settings)


def test_kafka_rows_decode_to_stored_schema(spark):
    kafka_df = spark.range(1).select(
        lit("1,2,3,pv,é".encode()).alias("value"),
        lit(4).alias("partition"),
        lit(9).cast("long").alias("offset"),
        lit(at(9)).alias("timestamp"),
    )
    assert collect_sorted_rows(decode_kafka(kafka_df)) == [
        make_record(9, "1,2,3,pv,é", shard=4)
    ]


def test_new_consumer_group_starts_at_latest_offset_then_resumes(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_TOPIC)

    def consume_user_ids():
        events_df = TopicTail(
            spark, Subscription(stored=str(source.path)), output
        ).run_to_end()
        return collect_sorted_rows(events_df, "user_id")

    source.deliver([make_record(5, "1,1,1,pv,1")])
    assert consume_user_ids() == []
    source.deliver(
        [
            make_record(5, "1,1,1,pv,1"),
            make_record(6, "2,1,1,pv,1"),
            make_record(0, "3,1,1,pv,1", 1),
        ]
    )
    assert consume_user_ids() == [(2,), (3,)]


def test_late_views_update_reports_and_malformed_payloads_are_quarantined_once(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_TOPIC)
    source.deliver(
        [
            make_record(0, "1,8,1,pv,0"),
            make_record(1, None),
            make_record(2, "1,8,1,pv,90000"),
        ]
    )
    source.deliver(
        [
            make_record(1, None),
            make_record(3, "1,9,1,pv,1"),
            make_record(4, "1,9,1,pv,1"),
        ]
    )
    job = HotItems(
        spark, Subscription(stored=str(source.path), start="earliest"), output
    )
    job.run_to_end()
    first_report = collect_sorted_rows(job.board.reports.read())[0][1]
    assert (
        first_report
        == "1970-01-01 00:05:00.0\nNo1: item=9 views=2\nNo2: item=8 views=1"
    )
    assert collect_sorted_rows(job.quarantine.read(), "record_offset", "reason") == [
        (1, "too_few_fields")
    ]


def test_consumer_group_starts_at_known_offsets_and_defaults_to_latest(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_TOPIC)
    commits = FileStreamSource(spark, tmp_path, OFFSET_COMMITS)
    source.deliver(
        [
            make_record(offset, "1,1,1,pv,1", shard)
            for offset in range(3)
            for shard in range(3)
        ]
    )
    committed_offsets = [("g", 0, 3), ("g", 0, 1), ("g", 1, 0), ("G", 2, 0)]
    commits.deliver_events(*[(*commit, None) for commit in committed_offsets])
    group_settings = {"group": "g", "commits": str(commits.path), "offsets": {1: 2}}
    events_df = TopicTail(
        spark, Subscription(stored=str(source.path), **group_settings), output
    ).run_to_end()
    assert collect_sorted_rows(events_df, "shard", "record_offset") == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]
    options = Subscription(
        brokers="broker.example:9092", shards=3, **group_settings
    ).consumer_options(spark)
    assert options["startingOffsets"] == '{"hotitem": {"0": 1, "1": 2, "2": -1}}'


def test_shard_lagging_beyond_retention_is_ingested_exactly_once(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_TOPIC)
    for offsets in ([0, 90_000], [90_001], [0, 1]):
        source.deliver(
            [make_record(offset, "x", shard=int(offset > 1)) for offset in offsets]
        )
    subscription = Subscription(
        stored=str(source.path), start="earliest", files_per_batch=1
    )
    shard_stats_df = TopicLanding(
        spark, subscription, output, retention=HOUR
    ).run_to_end()
    assert collect_sorted_rows(
        shard_stats_df, "shard", "record_count", "redelivered"
    ) == [(0, 2, 1), (1, 2, 0)]
