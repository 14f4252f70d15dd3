"""Text file sources that produce rows of ``seq``, ``file_name``, ``line_no`` and ``line``.

Input splits are read in parallel, so a reader cannot know a line's number. Instead it returns
*positioned* lines, with their ``split_start`` and a ``place`` that increases within the split. Line
numbers are derived from those columns, either for all lines or only for the rejected ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
    when,
)

from clicktide.operators.sequences import total, with_preceding_aggregates
from clicktide.operators.skew import lookup_join
from clicktide.sources.formats import LineFormat
from clicktide.sources.tables import LANDED_LINES, to_literal_glob, get_batch_bytes
from clicktide.storage import materialize, create_scratch_folder

# Each restored file is written by a single task, so longer files are not restored.
MAX_RESTORED_LINES = 5_000_000

_SPLIT_KEY = ["file_name", "split_start"]


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as positioned lines, including the source file's ``file_size``."""
    return with_line_position(
        _with_file_metadata(spark.read.text(path, lineSep=line_end))
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Stream text files from a folder. Files must be fully written when they appear.

    Apply :func:`with_line_position` to each micro-batch to get positioned lines.
    """
    rate_limit = {"maxBytesPerTrigger": get_batch_bytes(spark)}
    if files_per_batch or whole_backlog:
        rate_limit = {} if whole_backlog else {"maxFilesPerTrigger": files_per_batch}
    return _with_file_metadata(
        spark.readStream.options(recursiveFileLookup=True, **rate_limit).text(
            to_literal_glob(path)
        )
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add the ``place`` position column. The lines must still be in read order."""
    return lines.withColumn("place", monotonically_increasing_id())


def number_lines(positioned_lines: DataFrame, after: int = 0) -> DataFrame:
    """Add ``line_no`` and a global ``seq`` that continues from ``after`` in file name order.

    Large files are still processed in parallel: lines are counted per split, and a line's number
    is its position within its split plus the line count of the preceding splits.
    """
    # Materialize so both passes see the same positions, even if the cluster is resized in between.
    lines = materialize(positioned_lines, "lines")
    splits = _compute_split_offsets(lines.withColumn("size", lit(1))).orderBy(
        *_SPLIT_KEY
    )
    splits = materialize(
        splits.withColumn("turn", monotonically_increasing_id()), "splits"
    )
    splits = materialize(
        with_preceding_aggregates(splits, [], ["turn"], in_all=total("size")), "splits"
    )
    seq = after + col("in_all") + _position_in_split()
    other_columns = [
        name
        for name in positioned_lines.columns
        if name not in ("split_start", "place", "line_no")
    ]
    return lookup_join(lines, splits, _SPLIT_KEY).select(
        seq.alias("seq"), _get_line_no(positioned_lines), *other_columns
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with ``seq`` and ``line_no``, for jobs that depend on arrival order."""
    return number_lines(read_lines(spark, path))


def flag_bad_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add ``feed`` and ``is_bad``, and null out valid lines, which only need to be counted."""
    flagged_lines = lines.withColumns(
        {"feed": lit(line_format.feed), "is_bad": ~line_format.is_good()}
    )
    return flagged_lines.withColumn("line", when(col("is_bad"), col("line")))


def number_bad_lines(flagged_lines: DataFrame) -> DataFrame:
    """Filter positioned, flagged lines to the bad ones and number them in one pass over all feeds."""
    split_key = ["feed", *_SPLIT_KEY]
    bad_record = when(col("is_bad"), struct(*flagged_lines.columns)).alias("bad")
    line_counts = flagged_lines.groupBy(*split_key, bad_record).agg(
        F.min("place"), count("*")
    )
    line_counts = materialize(
        line_counts.toDF(*split_key, "bad", "place", "size"), "rejects"
    )
    splits = materialize(_compute_split_offsets(line_counts, "feed"), "splits")
    bad_lines = line_counts.filter(isnotnull("bad")).select("bad.*")
    return lookup_join(bad_lines, splits, split_key).select(
        "feed",
        lit(None).cast("long").alias("seq"),
        "file_name",
        _get_line_no(flagged_lines),
        "line",
    )


def get_rejected_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the bad lines of numbered or positioned input, with their ``line_no`` and ``reason``.

    For positioned input, valid lines are only counted (in the same pass) and ``seq`` is null.
    """
    if "place" in lines.columns:
        lines = number_bad_lines(flag_bad_lines(lines, line_format))
    return line_format.rejected(lines.select("seq", "file_name", "line_no", "line"))


def landed_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Read one feed from the landing table, numbered in the order the collector received it."""
    landed = LANDED_LINES.read(spark, data_dir)
    return landed.filter(col("feed") == line_format.feed).drop("feed")


def read_restored_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Restore one feed of the landing table to text files and read them as regular input.

    Bad lines bypass the files so they keep their original file name and line number, as do lines
    that a text file cannot represent. The rest get a ``seq`` that only distinguishes duplicates.
    """
    landed = landed_lines(spark, data_dir, line_format)
    is_passthrough = _is_unsafe_for_text_file() | ~line_format.is_good()
    folder = create_scratch_folder(spark, f"{line_format.feed}-files")
    landed.filter(~is_passthrough).select("line").write.mode("append").text(folder)
    restored = read_lines(spark, folder, line_end="\n")
    passthrough_lines = materialize(landed.filter(is_passthrough), "lines")
    return passthrough_lines.union(
        restored.select("place", "file_name", lit(None), "line")
    )


def stream_restored_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Restore one feed of the landing table to text files and stream them like ``stream_lines``.

    Lines keep their original file name and line number. Files that cannot be restored exactly,
    such as those with gaps in their line numbers, are streamed from their landed rows instead.
    """
    landed = landed_lines(spark, data_dir, line_format)
    line_no = col("line_no")
    is_complete = (
        (F.min(line_no) == 1)
        & (F.max(line_no) == count("*"))
        & (count_distinct(line_no) == count("*"))
        & (count("*") <= MAX_RESTORED_LINES)
    )
    fits_folder_name = octet_length("file_name").between(1, 100)
    is_restorable = (
        is_complete & fits_folder_name & ~bool_or(_is_unsafe_for_text_file())
    )
    files = materialize(
        landed.groupBy("file_name").agg(is_restorable.alias("restorable")), "files"
    )
    landed = lookup_join(landed, files, ["file_name"])

    text_folder, fallback_folder = (
        create_scratch_folder(spark, f"{line_format.feed}-{suffix}")
        for suffix in ("files", "rest")
    )
    restorable_lines = landed.filter("restorable").select(
        F.hex("file_name").alias("name"), line_no, "line"
    )
    sorted_lines = (
        restorable_lines.repartition("name")
        .sortWithinPartitions("name", line_no)
        .drop(line_no)
    )
    sorted_lines.write.partitionBy("name").mode("append").text(text_folder)
    landed.filter("not restorable").write.mode("append").parquet(fallback_folder)

    reader = spark.readStream.schema("value string, name string")
    text_df = reader.option("maxBytesPerTrigger", get_batch_bytes(spark)).text(
        text_folder, lineSep="\n"
    )
    restored = _with_file_metadata(text_df, unhex("name").cast("string"))
    fallback_lines = LANDED_LINES.stream_path(spark, fallback_folder).select(
        "file_name", line_no, "line"
    )
    fallback_lines = fallback_lines.withColumn("split_start", lit(0))
    return restored.unionByName(fallback_lines, allowMissingColumns=True)


def _with_file_metadata(
    text_df: DataFrame, file_name: Column | None = None
) -> DataFrame:
    return text_df.select(
        (col("_metadata.file_path") if file_name is None else file_name).alias(
            "file_name"
        ),
        col("_metadata.file_size"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def _compute_split_offsets(line_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each split's first position, ``size``, and line offset in its file (``in_file``).

    ``extra_keys`` are columns that distinguish files with the same name.
    """
    splits = line_counts.groupBy(*extra_keys, *_SPLIT_KEY).agg(
        F.min("place").alias("origin"), F.sum("size").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*extra_keys, "file_name").orderBy("split_start")
    )
    return splits.withColumn("in_file", running_total - col("size"))


def _position_in_split() -> Column:
    return col("place") - col("origin") + 1


def _get_line_no(positioned_lines: DataFrame) -> Column:
    """Return the existing ``line_no`` if present, otherwise derive it from the split offset."""
    existing_columns = ["line_no"] if "line_no" in positioned_lines.columns else []
    return coalesce(*existing_columns, col("in_file") + _position_in_split()).alias(
        "line_no"
    )


def _is_unsafe_for_text_file() -> Column:
    """Match lines that do not round-trip: line feeds split a line and a leading BOM is stripped."""
    return col("line").contains("\n") | col("line").startswith("\N{BYTE ORDER MARK}")
