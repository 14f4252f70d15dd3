"""Helpers for running this package's Python code on executors over size-limited Arrow batches."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clicktide
from clicktide.storage import StoragePath, create_scratch_folder

BATCH_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Configure a session to run Python tasks.

    Ships this library to the executors, so it does not need to be installed there, and limits Arrow
    batches to ``BATCH_BYTES`` unless the session already sets a limit.
    """
    _ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function to each partition's Arrow batches."""
    prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema, for tasks that build batches from Python values."""
    return to_arrow_schema(StructType.fromDDL(schema))


class BoundedCache(dict):
    """Memoizes a function, clearing the cache on a miss once it holds ``limit`` entries."""

    def __init__(self, func: Callable, limit: int) -> None:
        self._function, self._limit = func, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        self[key] = result = self._function(key)
        return result


def to_list_array(offsets, values) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def to_binary_array(offsets, data) -> pa.Array:
    """Build a binary array whose row ``i`` is bytes ``offsets[i]:offsets[i + 1]`` of ``data``."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    column: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return a list array's offsets and flattened values; the inverse of :func:`to_list_array`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
    return offsets, column.flatten()


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(clicktide.__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it came from --py-files and executors already have it.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            StoragePath(spark, create_scratch_folder(spark, "code"))
            / f"{uuid.uuid4().hex}.zip"
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
        _shipped_app_ids.add(app_id)
