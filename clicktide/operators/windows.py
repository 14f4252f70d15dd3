"""Sliding-window counts whose shuffle size does not grow with the number of windows per row.

``F.window`` duplicates a row into each of its windows before aggregating: 720 times for a one-hour
window with a five-second slide. Here a row is represented as a span of consecutive windows instead.
It emits a positive delta where the span starts and a negative delta after it ends, and a running
sum gives every window's count. Only the final rows are exploded.

Windows are indexed by their end time: window ``n`` ends ``n`` slides after the epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from clicktide.functions.time import micros, period_index_to_timestamp, period_index
from clicktide.session import get_shuffle_partitions

# Running sums restart every 1,024 windows, so a key's full history is never sorted in one task.
BLOCK_BITS = 10
BOUND_COLUMNS = ("first", "last")


@dataclass(frozen=True)
class Sliding:
    """Half-open windows of length ``size`` that end at every epoch multiple of ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"size {self.size} must be a positive multiple of slide {self.slide}"
            )

    @property
    def panes(self) -> int:
        """Number of slides per window, which is also the number of windows per timestamp."""
        return self.size // self.slide

    def first(self, ts: Column | str) -> Column:
        """Return the index of the first window that ends after ``ts``."""
        return period_index(ts, self.slide) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the index of the last window that contains ``ts``."""
        return period_index(ts, self.slide) + self.panes

    def end(self, window_index: Column) -> Column:
        return period_index_to_timestamp(window_index, self.slide)


class WeightedSpan(NamedTuple):
    """A weight applied to the windows ``first`` through ``last``. The range may be empty."""

    first: Column
    last: Column
    weight: Column


def sum_spans_to_runs(
    df: DataFrame, keys: Sequence[str], spans: Mapping[str, WeightedSpan]
) -> DataFrame:
    """Aggregate spans into runs of windows, ``first`` through ``last``, with constant sums.

    The result has one sum column per entry of ``spans``. Runs whose sums are all zero are dropped.
    """
    names = list(spans)

    def span_to_struct(name: str) -> Column:
        span = spans[name]
        weights = (span.weight if other == name else lit(0) for other in names)
        return struct(
            *map(
                Column.alias,
                (span.first, span.last, *weights),
                [*BOUND_COLUMNS, *names],
            )
        )

    def format_columns(template: str, separator: str = ", ") -> str:
        return separator.join(template.format(name) for name in names)

    # Split spans at block boundaries, emitting one start and one end delta per overlapping block.
    start_delta = (
        f"struct(greatest(first, block << {BLOCK_BITS}) AS at, {format_columns('{0}')})"
    )
    end_delta = f"struct(least(last + 1, (block + 1) << {BLOCK_BITS}) AS at, {format_columns('-{0} AS {0}')})"
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.select(*keys, inline(array(*map(span_to_struct, names))))
        .filter("first <= last")
        .groupBy(*keys, *BOUND_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in names))
        .selectExpr(
            "*",
            f"explode(sequence(first >> {BLOCK_BITS}, last >> {BLOCK_BITS})) AS block",
        )
        .selectExpr(*keys, "block", f"inline(array({start_delta}, {end_delta}))")
        # An explicit partition count stops AQE from coalescing this small shuffle before it fans out.
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "block")
        .select(
            *keys,
            col("at").alias("first"),
            (lead("at").over(block_window) - 1).alias("last"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in names),
        )
        .filter(f"first <= last AND ({format_columns('{0} <> 0', ' OR ')})")
    )


def expand_runs(runs: DataFrame, slide: timedelta) -> DataFrame:
    """Explode each run into one row per window, identified by ``window_end``."""
    other_cols = [column for column in runs.columns if column not in BOUND_COLUMNS]
    exploded = runs.selectExpr("explode(sequence(first, last)) AS number", *other_cols)
    return exploded.selectExpr(
        f"timestamp_micros(number * {micros(slide)}) AS window_end", *other_cols
    )


def sum_sliding_runs(
    df: DataFrame, keys: Sequence[str], window: Sliding, **weights: Column
) -> DataFrame:
    """Sum each weight over the windows that contain each row's ``ts``, and return the runs."""
    first = window.first("ts")
    last = window.last("ts")
    return sum_spans_to_runs(
        df, keys, {name: WeightedSpan(first, last, w) for name, w in weights.items()}
    )


def sliding_counts(df: DataFrame, keys: Sequence[str], window: Sliding) -> DataFrame:
    """Count rows (``cnt``) per ``window_end`` and key. Null keys form their own group."""
    return expand_runs(sum_sliding_runs(df, keys, window, cnt=lit(1)), window.slide)


def sliding_distinct_counts(
    df: DataFrame, distinct_col: str, window: Sliding
) -> DataFrame:
    """Count rows (``cnt``) and exact distinct values of ``distinct_col`` (``members``) per window.

    Each pane counts a value only in the windows not covered by that value's previous pane.
    Pre-aggregation leaves at most one row per value and pane, even for a hot key.
    """
    pane_counts = df.groupBy(distinct_col, window.first("ts").alias("pane")).agg(
        count("*").alias("rows")
    )
    first = col("pane")
    last = first + window.panes - 1
    first_uncovered = (
        lag(first).over(Window.partitionBy(distinct_col).orderBy(first)) + window.panes
    )
    spans = {
        "cnt": WeightedSpan(first, last, col("rows")),
        "members": WeightedSpan(greatest(first, "uncovered"), last, lit(1)),
    }
    runs = sum_spans_to_runs(
        pane_counts.withColumn("uncovered", first_uncovered), [], spans
    )
    return expand_runs(runs, window.slide)
