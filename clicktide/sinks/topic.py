"""Publish keyless records to Kafka or to a directory that simulates a topic."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from clicktide.sinks.outputs import JobOutputs

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def to_keyless_records(lines: DataFrame, topic: str) -> DataFrame:
    """Convert each ``line`` to a record with a null key and the unmodified line as its payload."""
    return lines.select(
        lit(topic).alias("topic"),
        lit(None).cast("string").alias("record_key"),
        col("line").alias("payload"),
    )


def producer_options(bootstrap_servers: str) -> dict[str, str]:
    """Return options for an idempotent producer that requires acks from all in-sync replicas."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def send_records(records: DataFrame, bootstrap_servers: str) -> int:
    """Write records to Kafka in parallel and return the number sent.

    Delivery is at-least-once: a retried task resends its partition.
    """
    observation = Observation()
    messages = records.withColumnsRenamed({"record_key": "key", "payload": "value"})
    observed_df = messages.observe(observation, count("*").alias("records"))
    observed_df.write.format("kafka").options(
        **producer_options(bootstrap_servers)
    ).save()
    return observation.get["records"]


def store_records(records: DataFrame, outputs: JobOutputs, topic: str) -> DataFrame:
    """Write records with shard, offset and timestamp metadata so topic jobs can consume them."""
    records_with_metadata = records.select(
        "*",
        spark_partition_id().cast("long").alias("shard"),
        monotonically_increasing_id()
        .bitwiseAND(_ROW_INDEX_MASK)
        .alias("record_offset"),
        current_timestamp().alias("appended_at"),
    )
    return outputs.replace(topic, records_with_metadata)
