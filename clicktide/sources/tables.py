"""Parquet source tables with explicit schemas.

``seq`` is the collector's sequence number: unique, non-null and increasing in arrival order.
``ts`` is the event time. All other columns of a record table are nullable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import get_shuffle_partitions

BYTES_PER_TASK = 64 * 2**20


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory, dropping discovered partition columns not in the schema."""
        return spark.read.schema(self.schema).parquet(path).select(*self.columns)

    def stream_path(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a single file, or a directory recursively with the oldest files first.

        Micro-batches are limited to ``files_per_batch`` if set, otherwise by ``get_batch_bytes``.
        """
        if files_per_batch:
            return self._stream(spark, path, maxFilesPerTrigger=files_per_batch)
        return self._stream(spark, path, maxBytesPerTrigger=get_batch_bytes(spark))

    def stream_path_by_arrival(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream a directory for a job that depends on arrival order.

        Files may be out of order and their ``seq`` ranges may overlap, so each trigger reads all
        available files and the job splits the rows into batches by ``seq``.
        """
        return self._stream(spark, path)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.read_path(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream this table from ``data_dir`` for a job that accepts rows in any order."""
        return self.stream_path(spark, self.path_in(data_dir))

    def stream_by_arrival(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream this table from ``data_dir`` for a job that depends on arrival order."""
        return self.stream_path_by_arrival(spark, self.path_in(data_dir))

    def _stream(self, spark: SparkSession, path: str, **rate_limits: int) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **rate_limits
        )
        return reader.parquet(to_literal_glob(path))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes: ``BYTES_PER_TASK`` per shuffle partition."""
    return BYTES_PER_TASK * get_shuffle_partitions(spark)


def to_literal_glob(path: str) -> str:
    """Convert a path to an equivalent glob, since the file stream source rejects a plain file."""
    return f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path


BEHAVIOR_LOG = Table(
    "behavior_log",
    "seq long, user_id long, item_id long, category_id int, behavior string, ts timestamp",
)
ACCESS_LOG = Table(
    "access_log",
    "seq long, ip string, user_id string, http_method string, url string, ts timestamp",
)
APP_EVENTS = Table(
    "app_events",
    "seq long, user_id string, behavior string, channel string, ts timestamp",
)
AD_CLICK_LOG = Table(
    "ad_click_log",
    "seq long, user_id long, ad_id long, province string, city string, ts timestamp",
)
LOGIN_LOG = Table(
    "login_log", "seq long, user_id long, ip string, event_type string, ts timestamp"
)
ORDER_LOG = Table(
    "order_log",
    "seq long, order_id long, event_type string, tx_id string, ts timestamp",
)
RECEIPT_LOG = Table(
    "receipt_log", "seq long, tx_id string, pay_channel string, ts timestamp"
)
LANDED_LINES = Table(
    "landed_lines", "seq long, feed string, file_name string, line_no long, line string"
)
BEHAVIOR_TOPIC = Table(
    "behavior_topic",
    "record_offset long, shard long, appended_at timestamp, payload string",
)
LOGIN_REVIEWS = Table(
    "login_reviews", "seq long, login_seq long, verdict string, ts timestamp"
)
OFFSET_COMMITS = Table(
    "offset_commits",
    "seq long, group_id string, shard long, next_offset long, committed_at timestamp",
)
