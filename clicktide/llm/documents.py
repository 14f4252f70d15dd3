"""Column expressions over documents, and edits of their texts, all in built-in functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    from_json,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clicktide.operators.skew import broadcast_if_small
from clicktide.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"

# With the hash, rows that share a doc_id but not a text are never given each other's spans.
ROW_KEY = ("doc_id", "text_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, even where ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def large_literal(value: list, kind: str) -> Column:
    """Make a large constant with one call to the JVM. The optimizer folds it into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), kind)


def sanitize_text(column: str = "text") -> Column:
    return coalesce(make_valid_utf8(column), lit(""))


def text_hash(column: str = "text") -> Column:
    return xxhash64(sanitize_text(column)).alias("text_hash")


def select_valid_text(docs: DataFrame) -> DataFrame:
    """Reduce documents to ``doc_id`` and a ``text`` that is valid and never null."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def normalize_whitespace(text: Column) -> Column:
    """Turn all white space into spaces, which can then be handled without a pattern."""
    return regexp_replace(text, r"[\x09-\x0D]", " ")


def words(text: Column) -> Column:
    return array_remove(split(normalize_whitespace(text), " "), "")


def left_join_on_row_key(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Left-join a table that has one row per ``ROW_KEY``. A null ``doc_id`` matches itself."""
    same = [col(f"rows.{key}").eqNullSafe(col(f"facts.{key}")) for key in ROW_KEY]
    added = [f"facts.{name}" for name in facts.columns if name not in ROW_KEY]
    return (
        rows.alias("rows")
        .join(facts.alias("facts"), same, "left")
        .select("rows.*", *added)
    )


def replace_spans(
    docs: DataFrame, spans: DataFrame, unit: str, drop_emptied: bool = False
) -> DataFrame:
    """Return the documents with each span of their texts replaced by its ``fill``.

    ``spans`` has the ``ROW_KEY``, ``start``, ``end`` and ``fill``. Positions count matches of the
    pattern ``unit``, which must tile the text. Spans that overlap become one, with the greatest
    fill. Edited rows get a new ``n_chars`` if there is such a column; all else stays as it is.

    The spans are merged and stored when this is called. While they are few, no text is shuffled.
    """
    rows = docs.select(
        col("doc_id").cast("long"), text_hash(), struct("*").alias("row")
    )
    units = regexp_extract_all(sanitize_text("row.text"), lit(unit), 0)
    edits = col("edits")
    spliced = when(
        edits.isNotNull(), let(units, lambda parts: _apply_edits(parts, edits))
    )
    types = dict(docs.dtypes)

    def outcome(text: Column) -> Column:
        edited = col("row").withField("text", text)
        if "n_chars" in types:
            edited = edited.withField("n_chars", length(text).cast(types["n_chars"]))
        stays = text != "" if drop_emptied else lit(True)
        return when(text.isNull(), array("row")).when(stays, array(edited))

    merged = broadcast_if_small(materialize(_merged(spans), "edits"))
    return left_join_on_row_key(rows, merged).select(inline(let(spliced, outcome)))


def _merged(spans: DataFrame) -> DataFrame:
    """List each text's disjoint ``edits`` in order. There are no more than it has characters."""
    in_order = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    edit = struct("start", "end", "fill")
    return (
        spans.withColumn("apart", col("start") >= reached)
        .withColumn("island", count_if("apart").over(in_order))
        .groupBy(*ROW_KEY, "island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("fill").alias("fill"),
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(units: Column, edits: Column) -> Column:
    def kept(after_edit: Column, until: Column) -> Column:
        start = coalesce(get(edits, after_edit)["end"], lit(0))
        return array_join(F.slice(units, start + 1, until - start), "")

    pieces = transform(
        edits, lambda edit, i: concat(kept(i - 1, edit["start"]), edit["fill"])
    )
    return concat(array_join(pieces, ""), kept(size(edits) - 1, size(units)))
