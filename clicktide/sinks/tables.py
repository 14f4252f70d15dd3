"""Parquet tables with idempotent writes keyed by batch ID.

Idempotency relies only on retries reusing the batch ID, as when Spark replays a failed micro-batch
or a scheduler reruns a load. Each table must have a single writer and increasing batch IDs.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from clicktide.operators.skew import lookup_join
from clicktide.session import configured
from clicktide.storage import StoragePath, cached

BATCH = "batch"
PART = "part"
LAST_BATCH = "last_batch"

BATCHES_PER_SNAPSHOT = 16

_STAGED = "staged"
_PUBLISHED = "published"
# Listing a few days of hourly partitions on the driver is faster than a parallel listing job.
_LIST_DIRECTLY = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}
# Even small partitions each write a file, so keep AQE from coalescing them into one task.
_WRITE_IN_PARALLEL = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

MergeFunction = Callable[[Column, Column], Mapping[str, Column]]


class ParquetTable:
    """A Parquet directory with an explicit schema. Reads as empty until the first write."""

    def __init__(self, location: StoragePath, schema: str) -> None:
        self.location = location
        self.spark = location.spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def _scan(
        self, schema: str, partitions: Iterable[int] | None = None, by: str = PART
    ) -> DataFrame:
        """Read the whole table, or list and read only the given partitions."""
        if partitions is None:
            paths = [self.location.uri] if self.location.exists() else []
        else:
            dir_names = {f"{by}={value}" for value in partitions}.intersection(
                self.location.children()
            )
            paths = [(self.location / name).uri for name in sorted(dir_names)]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location.uri)
        with configured(self.spark, _LIST_DIRECTLY):
            return reader.parquet(*paths)

    def _replace_partitions(self, df: DataFrame, *partition_cols: str) -> None:
        """Overwrite the partitions present in ``df``, rebalancing large ones across tasks."""
        with configured(df.sparkSession, _WRITE_IN_PARALLEL):
            writer = df.hint("rebalance", PART).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(
                self.location.uri, mode="overwrite", partitionBy=list(partition_cols)
            )


class AppendTable(ParquetTable):
    """An append-only table partitioned by batch, for immutable rows such as warnings or rejects."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = self.location / f"{BATCH}={batch_id}"
        df.select(*self.columns).write.parquet(batch_dir.uri, mode="overwrite")

    def read(self) -> DataFrame:
        return self.read_with_batches().drop(BATCH)

    def read_with_batches(self) -> DataFrame:
        return self._scan(f"{self.schema}, {BATCH} long")


class ChangelogTable(AppendTable):
    """A merge-on-read keyed table, stored as an append-only changelog with a ``retracted`` flag.

    Each batch writes only the keys it changes and never modifies existing files. The changelog is
    periodically compacted into a snapshot in a sibling directory, so a read scans one snapshot and
    a few batches regardless of the table's age.

    Set ``unique`` if every batch has at most one row per key, excluding retractions. The table can
    then be read without a shuffle while it holds a single batch, such as after a backfill.
    """

    def __init__(
        self,
        location: StoragePath,
        schema: str,
        keys: Sequence[str],
        unique: bool = False,
    ) -> None:
        super().__init__(location, f"{schema}, retracted boolean")
        self.keys, self.unique = list(keys), unique
        self._snapshots = StoragePath(self.spark, f"{location.uri}.snapshots")
        self._latest = self._snapshots / "_latest"

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df, batch_id)
        version, last_compacted = self._snapshot()
        # The current batch may still be retried, so only compact earlier batches.
        if (
            sum(batch < batch_id for batch in self._batches(last_compacted))
            >= BATCHES_PER_SNAPSHOT
        ):
            snapshot_df = self.current(before=batch_id).withColumn(
                "retracted", lit(False)
            )
            snapshot_df.write.parquet(self._slot(version + 1), mode="overwrite")
            self._latest.write_note(json.dumps([version + 1, batch_id - 1]))

    def changes(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot and subsequent changes, optionally ``before`` the newest batch."""
        version, last_compacted = self._snapshot()
        batch_ids = [
            batch
            for batch in self._batches(last_compacted)
            if before is None or batch < before
        ]
        recent_df = self._scan(f"{self.schema}, {BATCH} long", batch_ids, by=BATCH)
        if last_compacted is None:
            return recent_df
        snapshot_df = self.spark.read.schema(self.schema).parquet(self._slot(version))
        return recent_df.union(snapshot_df.withColumn(BATCH, lit(last_compacted)))

    def current(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key, optionally limited to the keys in ``among``."""
        changes = self.changes(before)
        if among is not None and self.location.exists():
            lookup_keys = among.select(*self.keys).distinct()
            changes = lookup_join(changes, lookup_keys, self.keys, "left_semi")
        unique = (
            self.unique and len(self._batches(None)) == 1 and not self._latest.exists()
        )
        return resolve_changelog(changes, self.keys, unique).select(*self.columns[:-1])

    def _batches(self, after: int | None) -> list[int]:
        return [
            n for n in _numbered(self.location, BATCH) if after is None or n > after
        ]

    def _snapshot(self) -> tuple[int, int | None]:
        """Return the latest snapshot's version and the last batch ID it includes."""
        return (
            tuple(json.loads(self._latest.read_note()))
            if self._latest.exists()
            else (0, None)
        )

    def _slot(self, version: int) -> str:
        return (self._snapshots / str(version % 2)).uri


class ProvisionalTable(ParquetTable):
    """Pending rows that would be appended to a table if its input ended now.

    They are stored in a sibling directory so that the main table's files stay immutable, and are
    invalidated as soon as another batch arrives.
    """

    def __init__(self, table: ParquetTable, schema: str | None = None) -> None:
        location = StoragePath(table.spark, f"{table.location.uri}.provisional")
        super().__init__(location, schema or table.schema)

    def replace(self, df: DataFrame, next_batch_id: int) -> None:
        rows = df.select(*self.columns, lit(next_batch_id).cast("long").alias(BATCH))
        rows.write.parquet(self.location.uri, mode="overwrite")

    def read(self, next_batch_id: int) -> DataFrame:
        rows = self._scan(f"{self.schema}, {BATCH} long")
        return rows.filter(col(BATCH) == next_batch_id).drop(BATCH)


class HistoryTable(ParquetTable):
    """An append-only table partitioned by time, so a batch reads only the partitions it needs."""

    def __init__(
        self, location: StoragePath, schema: str, partition_expr: Column
    ) -> None:
        super().__init__(location, schema)
        self.partition = partition_expr

    def append(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            *self.columns, self.partition.alias(PART), lit(batch_id).alias(BATCH)
        )
        self._replace_partitions(rows, PART, BATCH)

    def read_with_batches(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self._scan(f"{self.schema}, {PART} long, {BATCH} long", partitions).drop(
            PART
        )

    def before(
        self, batch_id: int, partitions: Iterable[int], among: DataFrame | None = None
    ) -> DataFrame:
        """Read rows from earlier batches, ignoring output from a failed attempt at ``batch_id``.

        If ``among`` is given, semi-join against it using all of its columns as join keys.
        """
        partitions = set(partitions).intersection(self.parts())
        rows = self.read_with_batches(partitions).filter(col(BATCH) < batch_id)
        if among is None or not partitions:
            return rows
        return lookup_join(rows, among.distinct(), among.columns, "left_semi").select(
            *rows.columns
        )

    def parts(self) -> list[int]:
        return _numbered(self.location, PART)


class UpsertTable(ParquetTable):
    """A keyed table readable as plain Parquet. Merges rewrite only the affected partitions.

    Each row records the ``last_batch`` that changed it, so replaying that batch is a no-op.
    Merged partitions are staged in a sibling directory before they overwrite the originals, so the
    next merge can recover from a partially completed overwrite.

    ``partition_expr`` is an integer expression of the keys. Changes must have one row per key.
    """

    def __init__(
        self,
        location: StoragePath,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column,
    ) -> None:
        super().__init__(location, schema)
        self.keys = list(keys)
        self.partition = partition_expr.cast("long")
        self._stored_schema = f"{schema}, {LAST_BATCH} long, {PART} long"
        self._stage = StoragePath(self.spark, f"{location.uri}.staged")
        self._stage_state = self._stage / "_state"

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self.read_with_batches(partitions).drop(LAST_BATCH)

    def read_with_batches(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self._scan(self._stored_schema, partitions).drop(PART)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and overwrite rows with existing keys."""
        self.merge(changes, batch_id, lambda old, new: {})

    def add(self, increments: DataFrame, batch_id: int, *columns: str) -> None:
        """Upsert rows, summing the stored and incoming values of the given columns."""
        self.merge(
            increments, batch_id, lambda old, new: {c: old[c] + new[c] for c in columns}
        )

    def merge(self, changes: DataFrame, batch_id: int, merge_fn: MergeFunction) -> None:
        """Insert rows with new keys and update rows with existing keys.

        ``merge_fn`` takes the old and new rows as structs and returns update expressions by column
        name. Columns it omits take their value from the new row.
        """
        self.publish_staged()
        last_batch_col = lit(batch_id).cast("long").alias(LAST_BATCH)
        changes = changes.select(
            *self.columns, last_batch_col, self.partition.alias(PART)
        )
        if not self.location.exists():
            self._replace_partitions(changes, PART)
            return
        with cached(changes):
            affected_partitions = list_partition_values(changes, col(PART))
            if not affected_partitions:
                return
            stored = self._scan(self._stored_schema, affected_partitions)
            merged = self._merged(stored, changes, batch_id, merge_fn)
            merged.write.parquet(self._stage.uri, mode="overwrite")
        self._stage_state.write_note(_STAGED)
        self.publish_staged()

    def publish_staged(self) -> None:
        """Commit a fully staged merge, if one is pending, by overwriting its target partitions."""
        if self._stage_state.exists() and self._stage_state.read_note() == _STAGED:
            staged = self.spark.read.schema(self._stored_schema).parquet(
                self._stage.uri
            )
            self._replace_partitions(staged, PART)
            self._stage_state.write_note(_PUBLISHED)

    def _merged(
        self,
        stored: DataFrame,
        changes: DataFrame,
        batch_id: int,
        merge_fn: MergeFunction,
    ) -> DataFrame:
        def to_key_value(df: DataFrame, name: str) -> DataFrame:
            # Struct equality treats null fields as equal, which makes the join key null-safe.
            return df.select(struct(*self.keys).alias("key"), struct("*").alias(name))

        old, new = col("old"), col("new")
        update_exprs = merge_fn(old, new)
        is_unchanged = new.isNull() | (old[LAST_BATCH] >= batch_id)
        columns = [
            when(is_unchanged, old[name])
            .when(old.isNull(), new[name])
            .otherwise(update_exprs.get(name, new[name]))
            .alias(name)
            for name in changes.columns
        ]
        return (
            to_key_value(stored, "old")
            .join(to_key_value(changes, "new"), "key", "full")
            .select(*columns)
        )


def resolve_changelog(
    changes: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the latest row for each key, dropping keys whose latest change is a retraction.

    Within a batch, a row takes precedence over a retraction. Merge-on-read suits results with one
    row per order or session, where rewriting partitions after every micro-batch is too expensive.

    Set ``unique`` to skip deduplication if ``changes`` is a single batch with at most one row per
    key, excluding retractions.
    """
    data_cols = [name for name in changes.columns if name != BATCH]
    if unique:
        resolved = changes.select(*data_cols)
    else:
        latest_row = max_by(struct(*data_cols), struct(BATCH, ~col("retracted")))
        resolved = changes.groupBy(*keys).agg(latest_row.alias("row")).select("row.*")
    return resolved.filter(~col("retracted")).drop("retracted")


def list_partition_values(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect only the distinct partition values (hours, days or buckets) to the driver."""
    return [row[0] for row in df.select(partition_expr).distinct().collect()]


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins."""
    fields = StructType.fromDDL(schema)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).filter(lit(False))


def _numbered(table_dir: StoragePath, partition_col: str) -> list[int]:
    prefix = f"{partition_col}="
    return [
        int(name.removeprefix(prefix))
        for name in table_dir.children()
        if name.startswith(prefix)
    ]
