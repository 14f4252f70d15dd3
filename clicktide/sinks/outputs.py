"""A job's output directory, with one subdirectory per label."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from clicktide.sinks.tables import (
    AppendTable,
    ChangelogTable,
    HistoryTable,
    UpsertTable,
)
from clicktide.storage import StoragePath

OWNER_FILE = "_job"

_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class JobOutputs:
    """The labeled outputs of one job.

    A rerun overwrites the job's outputs. To protect unrelated data, the root directory must be
    new, empty or marked as owned by this job. Incremental jobs also pass the ``settings`` that
    their existing outputs depend on; changing those settings raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, root: str, job_name: str, *settings: object
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        owner_file = self.root / OWNER_FILE
        job_signature = " ".join(map(str, (job_name, *settings)))
        entries = self.root.children()
        if not entries:
            owner_file.write_note(job_signature)
        elif OWNER_FILE not in entries:
            raise ValueError(
                f"{root} holds files that the job {job_name} did not write"
            )
        elif owner_file.read_note() != job_signature:
            raise ValueError(
                f"{root} belongs to '{owner_file.read_note()}', not to '{job_signature}'"
            )

    def folder(self, label: str) -> StoragePath:
        """Return a label's directory, validating the label to prevent path traversal."""
        if not all(map(_FOLDER_NAME_PATTERN.fullmatch, label.split("/"))):
            raise ValueError(f"{label!r} cannot name an output")
        return self.root / label

    def replace(
        self, label: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire output with ``df`` and return it read back from storage."""
        path = self.folder(label).uri
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def replace_reports(self, label: str, reports: DataFrame) -> None:
        """Write each window's ``report`` as text in time order, followed by a blank line."""
        text_df = reports.orderBy("window_end").select(concat("report", lit("\n")))
        text_df.write.mode("overwrite").text(self.folder(label).uri)

    def append_table(self, label: str, schema: str) -> AppendTable:
        return AppendTable(self.folder(label), schema)

    def change_table(
        self, label: str, schema: str, keys: Sequence[str], unique: bool = False
    ) -> ChangelogTable:
        return ChangelogTable(self.folder(label), schema, keys, unique)

    def history_table(
        self, label: str, schema: str, partition_expr: Column
    ) -> HistoryTable:
        return HistoryTable(self.folder(label), schema, partition_expr)

    def upsert_table(
        self, label: str, schema: str, keys: Sequence[str], partition_expr: Column
    ) -> UpsertTable:
        return UpsertTable(self.folder(label), schema, keys, partition_expr)


def with_label(df: DataFrame, label: str) -> DataFrame:
    """Prepend a constant ``label`` column so that results can share a table or console sink."""
    return df.select(lit(label).alias("label"), "*")
