"""Raw text ingestion: typed tables, quarantine, strict file validation and topic publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from clicktide.operators.sequences import total, with_preceding_aggregates
from clicktide.operators.skew import lookup_join
from clicktide.plans.feeds import file_verdicts
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import BATCH, AppendTable
from clicktide.sinks.topic import to_keyless_records, send_records, store_records
from clicktide.sources.formats import OK, LineFormat
from clicktide.sources.text import number_lines, get_rejected_lines
from clicktide.sources.topic import DEFAULT_TOPIC
from clicktide.storage import cached, materialize, short_lived_tables

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = (
    "seq long, file_name string, line_no long, line string, reason string"
)


class RowCountMismatchError(RuntimeError):
    """Raised when the number of rows written differs from the number of lines read."""


class SourceFileChangedError(RuntimeError):
    """Raised when previously loaded lines of a source file have changed."""


def check_row_counts(read_count: int, written_count: int) -> None:
    if read_count != written_count:
        raise RowCountMismatchError(
            f"read {read_count} lines but wrote {written_count} rows"
        )


def parse_and_quarantine(
    lines: DataFrame, line_format: LineFormat, outputs: JobOutputs
) -> DataFrame:
    """Write a feed's invalid lines to ``quarantine/<feed>`` and return the rest as typed records.

    For unnumbered input, the ``place`` column is used as ``seq`` to distinguish duplicate lines.
    """
    outputs.replace(
        f"{QUARANTINE}/{line_format.feed}", get_rejected_lines(lines, line_format)
    )
    valid_df = line_format.accepted(lines.withColumnRenamed("place", "seq"))
    return valid_df.select("seq", *line_format.columns)


def ingest(lines: DataFrame, output: str, *, feed: LineFormat) -> DataFrame:
    """Incrementally load new lines into ``records`` and ``quarantine``.

    ``lines`` either have sequence numbers from the collector, or have only file positions and are
    numbered here, continuing from the previous load. If a file has grown, only its appended lines
    are loaded. A file is rejected if its previously loaded lines have changed, for example because
    its last line was only partially written.

    A load is committed by appending to the ``files`` manifest. This happens last, after the written
    row count is validated against the input line count. A failed load is overwritten by the next
    one. Returns every line loaded so far with its ``status``.
    """
    outputs = JobOutputs(lines.sparkSession, output, f"ingest-{feed.feed}")
    fields_ddl = feed.accepted(lines).select(*feed.columns).schema.toDDL()
    records_table = outputs.append_table("records", f"seq long, {fields_ddl}")
    quarantine_table = outputs.append_table(QUARANTINE, QUARANTINE_SCHEMA)
    manifest_table = outputs.append_table(
        "files",
        "file_name string, file_size long, line_count long, reached long, checksum long",
    )
    with short_lived_tables():
        _load_feed(lines, feed, records_table, quarantine_table, manifest_table)

    valid_df = records_table.read().select(
        "seq", lit(OK).alias("status"), *feed.columns
    )
    invalid_df = quarantine_table.read().select("seq", col("reason").alias("status"))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def _load_feed(
    lines: DataFrame,
    feed: LineFormat,
    records_table: AppendTable,
    quarantine_table: AppendTable,
    manifest_table: AppendTable,
) -> None:
    load_id, loaded_count = 1, 0
    if manifest_table.location.exists():
        load_aggs = zeroifnull(F.max(BATCH)) + 1, zeroifnull(F.sum("line_count"))
        load_id, loaded_count = (
            manifest_table.read_with_batches().agg(*load_aggs).first()
        )

    # The collector may deliver a file's lines out of order, but ``seq`` always increases.
    offset_col = "seq" if "seq" in lines.columns else "line_no"
    if offset_col == "seq":
        lines = lines.withColumn("file_size", lit(None).cast("long"))
        lines = (
            _filter_new_lines(lines, manifest_table.read(), offset_col)
            if loaded_count
            else lines
        )
    elif loaded_count:
        version_keys = ["file_name", "file_size"]
        changed_df = lookup_join(
            lines,
            manifest_table.read().select(*version_keys),
            version_keys,
            "left_anti",
        )
        lines = _renumber_seq(
            _filter_new_lines(
                number_lines(changed_df), manifest_table.read(), offset_col
            ),
            loaded_count,
        )
    else:
        lines = number_lines(lines)

    file_aggs = (
        F.max("file_size"),
        count("*"),
        F.max(offset_col),
        bit_xor(_line_hash(offset_col)),
    )
    with cached(
        lines.groupBy("file_name").agg(*file_aggs).toDF(*manifest_table.columns)
    ) as file_stats_df:
        line_count = file_stats_df.agg(F.sum("line_count")).first()[0]
        if line_count:
            records_table.append(feed.accepted(lines), load_id)
            quarantine_table.append(feed.rejected(lines), load_id)
            written_dfs = (
                table.read_with_batches().select(BATCH)
                for table in (records_table, quarantine_table)
            )
            check_row_counts(
                line_count,
                DataFrame.union(*written_dfs).filter(col(BATCH) == load_id).count(),
            )
            # Write a single small file so that the load's manifest entries commit atomically.
            manifest_table.append(file_stats_df.repartition(1), load_id)


def _line_hash(offset_col: str) -> Column:
    return xxhash64(offset_col, "line")


def _filter_new_lines(
    lines: DataFrame, manifest_df: DataFrame, offset_col: str
) -> DataFrame:
    """Return the lines past each file's high-water mark (``reached``).

    Previously loaded lines are first verified against the manifest checksum.
    """
    file_state_df = manifest_df.groupBy("file_name").agg(
        F.max("reached").alias("reached"),
        F.sum("line_count").alias("line_count"),
        bit_xor("checksum").alias("checksum"),
    )
    joined_df = lookup_join(
        lines, materialize(file_state_df, "files"), ["file_name"], "left"
    )
    is_loaded = coalesce(col(offset_col) <= col("reached"), lit(False))
    # Files are always read in full, but the collector may not resend earlier lines, so its
    # checksums are comparable only when all of those lines are present.
    is_comparable = (count("*") == F.max("line_count")) | lit(offset_col == "line_no")
    has_mismatch = is_comparable & (
        bit_xor(_line_hash(offset_col)) != F.max("checksum")
    )
    checks_df = (
        joined_df.filter(is_loaded)
        .groupBy("file_name")
        .agg(has_mismatch.alias("differs"))
    )
    if changed_file := checks_df.filter("differs").first():
        raise SourceFileChangedError(
            f"{changed_file.file_name} no longer begins with the lines that were loaded"
        )
    return joined_df.filter(~is_loaded).select(*lines.columns)


def _renumber_seq(lines: DataFrame, last_seq: int) -> DataFrame:
    """Renumber ``seq`` from ``last_seq + 1``, closing the gaps left by previously loaded lines."""
    file_stats_df = lines.groupBy("file_name").agg(
        F.min("seq").alias("origin"), count("*").alias("size")
    )
    file_stats_df = with_preceding_aggregates(
        materialize(file_stats_df, "files"), [], ["origin"], earlier=total("size")
    )
    new_seq = last_seq + col("earlier") + col("seq") - col("origin") + 1
    return (
        lookup_join(lines, file_stats_df, ["file_name"])
        .withColumn("seq", new_seq)
        .select(*lines.columns)
    )


def validate_files(landed: DataFrame, output: str) -> DataFrame:
    """Publish files with no invalid lines and quarantine all other files in full.

    Writes per-file results to ``verdicts``, and ``lines`` partitioned by label (published or
    quarantined).
    """
    outputs = JobOutputs(landed.sparkSession, output, "validate-files")
    validation_df = outputs.replace("verdicts", file_verdicts(landed))
    join_keys = ["feed", "file_name"]
    joined_df = lookup_join(
        landed, validation_df.select(*join_keys, "accepted"), join_keys
    )
    label = when(col("accepted"), "published").otherwise(QUARANTINE)
    outputs.replace(
        "lines", joined_df.withColumn("label", label).drop("accepted"), ["label"]
    )
    return validation_df


def publish_lines(
    lines: DataFrame,
    output: str,
    *,
    topic: str = DEFAULT_TOPIC,
    brokers: str | None = None,
) -> DataFrame:
    """Publish each raw line to a topic as a record with no key.

    If ``brokers`` is not set, the records are written to the directory ``<output>/<topic>``, then
    read back and returned.
    """
    records_df = to_keyless_records(lines, topic)
    if brokers:
        written_count = send_records(records_df, brokers)
    else:
        outputs = JobOutputs(lines.sparkSession, output, "publish")
        records_df = store_records(records_df, outputs, topic).select(
            *records_df.columns
        )
        written_count = records_df.count()
    check_row_counts(lines.count(), written_count)
    return records_df
