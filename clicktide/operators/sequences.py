"""Running aggregates over the preceding rows of a key, without sorting a hot key in one task.

A plain window function sends all rows of a key to one task. Here hot keys are range-partitioned
into consecutive splits. Each split is scanned independently and then combined with the partial
aggregates of the preceding splits, which works for any associative aggregate. The rows are
shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from clicktide.operators.skew import SPLIT_COLUMN, HotKeys


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over ordered rows.

    ``running`` is its window function, ``summary`` computes a partial aggregate of unsorted rows
    given their sort key, and ``combine`` merges the result for later rows with that for earlier
    rows.
    """

    value: Column | str
    running: Callable[[Column | str], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def latest(value: Column | str) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        value,
        partial(last, ignorenulls=True),
        lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        coalesce,
    )


def greatest(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda _: F.max(value), F.greatest)


def least(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, lambda _: F.min(value), F.least)


def total(value: Column | str) -> RunningAggregate:
    """Build a running sum that is 0 when there are no preceding rows."""
    return RunningAggregate(
        value,
        F.sum,
        lambda _: F.sum(value),
        lambda later, earlier: zeroifnull(later) + zeroifnull(earlier),
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    reverse: bool = False,
    like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key.

    ``order`` names non-null timestamp or integer columns and should end in a unique one, so that
    even a large run of duplicates can be split. ``reverse`` aggregates the following rows instead.
    With no keys, the whole table is treated as one sequence.

    This call eagerly counts and samples the input. If that is expensive, materialize the input
    first or pass a cheaper DataFrame with the same key distribution as ``like``.
    """
    sort_keys = [_to_sort_key(df, column, reverse) for column in order]
    partitioner = HotKeys.find(df if like is None else like, keys, sort_keys)
    if not partitioner:
        preceding_rows = _preceding_rows_window(keys, order, reverse)
        return df.withColumns(
            {
                name: agg.combine(
                    agg.running(agg.value).over(preceding_rows), lit(None)
                )
                for name, agg in aggregates.items()
            }
        )

    # Use a struct as the join key so that null keys also match their partial aggregates.
    join_key = struct(*keys, SPLIT_COLUMN).alias("_key")
    partial_aggs = (
        partitioner.with_piece(df.filter(partitioner.contains(keys)), keys, sort_keys)
        .groupBy(*keys, SPLIT_COLUMN)
        .agg(
            *(
                agg.summary(array(*sort_keys)).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    # There are few partial aggregates. The always-true key avoids Spark's single-partition warning.
    preceding_splits = _preceding_rows_window(
        [*keys, col(SPLIT_COLUMN) >= 0], [SPLIT_COLUMN]
    )
    prefix_cols = (
        agg.running(name).over(preceding_splits).alias(name)
        for name, agg in aggregates.items()
    )
    prefix_aggs = partial_aggs.select(join_key, struct(*prefix_cols).alias("_carry"))

    preceding_rows = _preceding_rows_window([*keys, SPLIT_COLUMN], order, reverse)
    local_cols = (
        agg.running(agg.value).over(preceding_rows).alias(name)
        for name, agg in aggregates.items()
    )
    combined_cols = (
        agg.combine(col(f"_inside.{name}"), col(f"_carry.{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    # The broadcast has one row per split of a hot key, so at most twice the number of split points.
    return (
        partitioner.with_piece(df, keys, sort_keys)
        .withColumn("_inside", struct(*local_cols))
        .select("*", join_key)
        .join(broadcast(prefix_aggs), "_key", "left")
        .select(*df.columns, *combined_cols)
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate to each probe row, over its key's events at or before its time.

    Both inputs need the key columns, a timestamp ``at`` and an integer ``seq`` that breaks ties.
    The inputs are unioned into one ordered sequence, which avoids a range join.
    """
    packed_probes = probes.select(*keys, "at", "seq", struct("*").alias("_probe"))
    unioned = events.withColumn("_is_probe", lit(0)).unionByName(
        packed_probes.withColumn("_is_probe", lit(1)), allowMissingColumns=True
    )
    aggregated = with_preceding_aggregates(
        unioned, keys, ["at", "_is_probe", "seq"], **aggregates
    )
    return aggregated.filter(col("_is_probe") == 1).select("_probe.*", *aggregates)


def _to_sort_key(df: DataFrame, column: str, reverse: bool) -> Column:
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    sort_key = unix_micros(column) if is_timestamp else col(column).cast("long")
    return bitwise_not(sort_key) if reverse else sort_key


def _preceding_rows_window(
    keys: Sequence[Column | str], order: Sequence[str], reverse: bool = False
) -> WindowSpec:
    window_spec = Window.partitionBy(*keys).orderBy(
        *map(desc if reverse else asc, order)
    )
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)
