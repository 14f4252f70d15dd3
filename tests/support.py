"""Helpers for building small test inputs and comparing results."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from clicktide.sources.tables import Table

MIDNIGHT = datetime(2025, 3, 9, tzinfo=UTC)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``, which is hours before US DST starts."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = [part.split() for part in schema.split(",")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_sequence_numbers(rows, start: int = 1) -> list[tuple]:
    """Prepend an arrival sequence number to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def feed(spark, table: Table, rows) -> DataFrame:
    """Create a DataFrame for ``table`` from rows in arrival order, with ``seq`` starting at 1."""
    return make_df(spark, table.schema, add_sequence_numbers(rows))


def _plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, normalizing timestamps to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(map(_plain, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(data_dir: Path, tables: dict[Table, list[tuple]]) -> str:
    """Write each table as two Parquet files, neither of them in arrival order."""
    for table, rows in tables.items():
        path = Path(table.path_in(str(data_dir)))
        path.mkdir()
        for part in range(2):
            pq.write_table(
                make_arrow_table(table.schema, rows[part::2][::-1]),
                path / f"{part}.parquet",
            )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return [
        tuple(map(_plain, row))
        for row in connect_duckdb(data_dir).sql(statement).fetchall()
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that ``df`` has the same columns and rows as the SQL result; return the row count.

    Row order is ignored, but duplicate counts must match.
    """
    connection = connect_duckdb(data_dir)
    actual = df.toArrow()
    connection.register("actual", actual)
    connection.execute(f"CREATE TABLE expected AS {statement}")
    assert df.columns == connection.table("expected").columns

    expr_templates = {
        "timestamp": 'epoch_us("{}")',
        "double": "printf('%.12g', \"{}\"::DOUBLE)",
    }
    projection = ", ".join(
        expr_templates.get(dtype, '"{}"').format(name) for name, dtype in df.dtypes
    )

    def except_all(left: str, right: str) -> list[tuple]:
        diff_sql = f"SELECT {projection} FROM {left} EXCEPT ALL SELECT {projection} FROM {right} LIMIT 5"
        return connection.sql(diff_sql).fetchall()

    extra = except_all("actual", "expected")
    missing = except_all("expected", "actual")
    assert not extra and not missing, f"extra rows: {extra}, missing rows: {missing}"
    return len(actual)


def get_parquet_mtimes(directory) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def assert_same_rows(actual, expected) -> None:
    assert Counter(actual) == Counter(expected)


class FileStreamSource:
    """A streaming source directory to which a test writes one Parquet file at a time."""

    def __init__(self, spark, data_dir: Path, table: Table) -> None:
        self.spark, self.table = spark, table
        self.path = Path(table.path_in(str(data_dir)))
        self.path.mkdir(parents=True)
        self.files = self.rows = 0

    def deliver(self, rows) -> None:
        file = self.path / f"{self.files}.parquet"
        pq.write_table(make_arrow_table(self.table.schema, rows), file)
        self.files += 1
        self.rows += len(rows)
        # Spark's file source orders files by modification time, so each needs a distinct mtime.
        os.utime(file, (at(self.files).timestamp(),) * 2)

    def deliver_events(self, *events) -> None:
        """Assign the next ``seq`` values to the events and write them as one file."""
        self.deliver(add_sequence_numbers(events, self.rows + 1))

    def stream(self) -> DataFrame:
        return self.table.stream_path(self.spark, str(self.path), files_per_batch=1)
