"""Data skew handling: detect hot keys and distribute their rows across tasks.

A single bot, best seller or placeholder id can account for a third of a feed. A fixed-size sample
identifies those keys and their split points. The sample affects only partitioning: every row is
still processed, and any sample produces the same result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from clicktide.session import get_shuffle_partitions

SPLIT_COLUMN = "_piece"

SPLITS_PER_TASK = 4
MIN_SPLITS = 16
MAX_SPLITS = 16_384
SAMPLES_PER_SPLIT = 20
MAX_BROADCAST_BYTES = 32 * 2**20


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a long. A collision only causes a small key to be treated as hot."""
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """Partitions a table's hot keys into splits smaller than one task's share of the rows.

    Each split point in ``cuts`` is a key hash followed by a position in that key's sort order.
    There are at most ``MAX_SPLITS`` split points, regardless of table size.
    """

    cuts: list[list[int]]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
    ) -> HotKeys:
        """Sample ``df`` for hot keys. ``order`` holds the non-null longs that sort a key's rows."""
        target_splits = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        num_splits = min(max(target_splits, MIN_SPLITS), MAX_SPLITS)
        row_count = df.count()
        if not row_count:
            return cls([])
        fraction = min(1.0, num_splits * SAMPLES_PER_SPLIT / row_count)
        sample_df = df.sample(fraction, seed=0).select(array(key_hash(keys), *order))
        sample = sorted(row[0] for row in sample_df.collect())
        step = len(sample) // num_splits + 1
        split_points = sample[::step]
        points_per_key = Counter(point[0] for point in split_points)
        return cls([point for point in split_points if points_per_key[point[0]] > 1])

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def contains(self, keys: Sequence[str]) -> Column:
        return key_hash(keys).isin(sorted({point[0] for point in self.cuts}))

    def salt(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot keys in ``df`` and replicate their ``lookup_df`` rows once per salt."""
        max_splits_per_key = 1 + max(Counter(point[0] for point in self.cuts).values())
        num_salts = when(self.contains(keys), max_splits_per_key).otherwise(1)
        return (
            df.withColumn(salt_col, pmod(F.hash(*df.columns), num_salts)),
            lookup_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
        )

    def with_piece(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> DataFrame:
        """Add the split index ``_piece``, the number of split points at or before each row.

        This is a binary search with one projection per level, which keeps it in generated code.
        """
        result = df.withColumns(
            {"_position": array(key_hash(keys), *order), SPLIT_COLUMN: lit(0)}
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots_json = json.dumps(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot_sql = f"get(from_json('{pivots_json}', 'array<array<bigint>>'), {SPLIT_COLUMN})"
            result = result.withColumn(
                SPLIT_COLUMN,
                expr(f"2 * {SPLIT_COLUMN} + if({pivot_sql} <= _position, 1, 0)"),
            )
        return result.drop("_position")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` that has few rows per key, salting the hot keys.

    The rows of a hot key are distributed across tasks by a hash of all their columns, so they
    should include an id. Only the lookup rows for hot keys are replicated. Pass ``hot`` to reuse
    one sample across several joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    if hot is None:
        hot = HotKeys.find(df, keys)
    if not hot:
        return df.join(lookup_df, list(keys), how)
    salted_df, replicated_df = hot.salt(df, lookup_df, keys, "_salt")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` fits in ``max_bytes``, otherwise a salted join.

    Estimating the size takes an extra scan, so ``lookup_df`` should be materialized or cached.
    """
    if _estimate_size_bytes(lookup_df) <= max_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` if it is small, to avoid shuffling wide rows."""
    return broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
