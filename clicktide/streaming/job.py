"""Streaming job lifecycle: starting, resuming and finishing."""

from abc import ABC, abstractmethod
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.time import to_interval_string
from clicktide.session import SHUFFLE_PARTITIONS, configured, get_shuffle_partitions
from clicktide.sinks.outputs import JobOutputs
from clicktide.storage import cached, short_lived_tables

# Store keyed state off-heap in RocksDB, unless the session overrides these settings.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Evicting expired state can wait until the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """Base class for jobs that process a streaming DataFrame with ``foreachBatch``.

    The checkpoint is stored in the output folder, so the two stay in sync. Recreating the job on
    the same folder resumes it. Spark may replay the last batch, so all writes in ``process`` must
    be idempotent.
    """

    # A batch that updates the state store must be computed only once, so jobs that read such a batch
    # multiple times cache it. Plain files are cheaper to re-read.
    caches_batch = False
    # Whether rows require a ``seq`` column, and whether batches must also be in ``seq`` order.
    needs_seq = False
    by_arrival = False

    def __init__(self, outputs: JobOutputs, *feeds: DataFrame) -> None:
        self.outputs = outputs
        self.stream = self.prepare(*feeds)

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the input for ``process``. Must also accept static DataFrames if ``needs_seq``."""
        [df] = feeds
        return df

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output."""

    def finish(self) -> None:
        """Flush pending results after the stream has caught up and stopped.

        They are written to provisional outputs, which ``result`` includes. If more input arrives
        later, those outputs are invalidated and the job continues as if the input had never ended.
        """

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        spark = self.stream.sparkSession
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": to_interval_string(every)}
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        with configured(
            spark, {**settings, SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
        ):
            return (
                self.stream.writeStream.outputMode("update")
                .foreachBatch(self.handle)
                .option("checkpointLocation", self.outputs.folder("checkpoint").uri)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input without flushing results that later input may change."""
        self.start().awaitTermination()

    def run_to_end(self) -> DataFrame:
        """Process all available input, flush pending results, and return the main output."""
        self.catch_up()
        self.finish()
        return self.result()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and clean up its scratch tables."""
        # Spark disables AQE for stateful streams. Re-enable it, since the writes are batch queries.
        with (
            configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}),
            short_lived_tables(),
            cached(batch) if self.caches_batch else nullcontext(),
        ):
            if self.caches_batch:
                # Populate the cache first, or two stages of one write would each compute the batch.
                batch.count()
            self.process(batch, batch_id)
