"""Shared storage: paths on any Hadoop file system, and scratch tables that truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import configured, is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "short_lived", default=None
)


@dataclass(frozen=True)
class StoragePath:
    """A file or folder, accessed through the Hadoop file system that Spark uses for its URI."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def write_note(self, text: str) -> None:
        """Overwrite this file with a short string, such as a marker or small metadata."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def new_temporary_folder(self, name: str) -> StoragePath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{name}-{uuid.uuid4().hex}"
        fs, path = folder._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted on application exit.

    On a cluster, the checkpoint directory must be set to shared storage. Only local sessions fall
    back to the system temp directory when it is unset.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.gettempdir()
    return StoragePath(spark, root).new_temporary_folder(f"clicktide-{name}").uri


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. The table is deleted when the application exits, or when the enclosing
    :func:`short_lived_tables` block ends.
    """
    if scratch := _active_scratch.get():
        return scratch.store(df, name)
    return _write_and_read(df, create_scratch_folder(df.sparkSession, name), {})


class ScratchSpace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    Use :func:`materialize` instead for results that must outlive the block.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, StoragePath] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(
        self,
        df: DataFrame,
        name: str = "table",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a table with the given Parquet options and read it back."""
        folder = StoragePath(
            df.sparkSession, create_scratch_folder(df.sparkSession, name)
        )
        table = _write_and_read(df, folder.uri, options or {})
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            fs, path = self._folders.pop(table)._resolve()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete every table materialized inside the block when the block exits."""
    with ScratchSpace() as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def _write_and_read(df: DataFrame, path: str, options: Mapping[str, str]) -> DataFrame:
    # The upstream shuffle files are no longer needed once the table is written.
    with configured(df.sparkSession, {_DROP_SHUFFLE_FILES: "true"}):
        df.write.options(**options).mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block that writes it to multiple outputs."""
    # Without coalescing, a small result keeps every shuffle partition and writes many small files.
    with configured(df.sparkSession, {_COALESCE_CACHED: "true"}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
