"""Band joins (interval joins) that match two feeds on a key and a time range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
)

from clicktide.functions.time import SECOND, micros, period_index, shift_timestamp
from clicktide.operators.sequences import aggregate_as_of, latest, least
from clicktide.operators.skew import HotKeys

# Wider buckets replicate fewer rows across boundaries; narrower ones compare fewer non-matches.
BANDS_PER_BUCKET = 4

_MIN_TIME = -(2**63)


@dataclass(frozen=True)
class Band:
    """An inclusive time range for matches, from ``before`` earlier to ``after`` later than a row."""

    before: timedelta
    after: timedelta

    def __post_init__(self) -> None:
        if self.before + self.after < timedelta(0):
            raise ValueError("the band ends before it starts")

    def mirrored(self) -> Band:
        """Return the equivalent band with the join sides swapped."""
        return Band(self.after, self.before)

    def holds(self, left_ts: str, right_ts: str) -> Column:
        lag = unix_micros(right_ts) - unix_micros(left_ts)
        return lag.between(-micros(self.before), micros(self.after))


def band_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, band: Band
) -> DataFrame:
    """Join rows that have the same key and timestamps within the band.

    The join key also includes a short time bucket. A key that recurs all day, such as a placeholder
    id, is spread across many tasks, and its rows are compared only with rows close in time. Keys
    that are hot within a single bucket are also salted.
    """
    bucket_width = max((band.before + band.after) * BANDS_PER_BUCKET, SECOND)
    overlapping_buckets = sequence(
        period_index(shift_timestamp(left_ts, -band.before), bucket_width),
        period_index(shift_timestamp(left_ts, band.after), bucket_width),
    )
    left = left.withColumn("_bucket", explode(overlapping_buckets))
    right = right.withColumn("_bucket", period_index(right_ts, bucket_width))
    join_keys, salt_cols = [key, "_bucket"], []
    hot_left = HotKeys.find(left, join_keys)
    hot_right = HotKeys.find(right, join_keys)
    if hot_left:
        salt_cols.append("_left_salt")
        left, right = hot_left.salt(left, right, join_keys, salt_cols[-1])
    if hot_right:
        salt_cols.append("_right_salt")
        right, left = hot_right.salt(right, left, join_keys, salt_cols[-1])
    joined = left.join(right, [*join_keys, *salt_cols]).filter(
        band.holds(left_ts, right_ts)
    )
    return joined.drop("_bucket", *salt_cols)


def with_band_match(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, band: Band
) -> DataFrame:
    """Add ``in_band``, whether any right row matches within the band, and ``first_partner_ts``.

    Uses an as-of lookup instead of generating pairs, since each left row only needs the latest
    right row up to the end of its band. A second copy of each right row sorts before all
    timestamps, so ``first_partner_ts`` is the earliest right timestamp for the key, regardless of
    the band. Both inputs must have a ``seq`` column.
    """
    right_time = col(right_ts)
    null_ts = lit(None).cast("timestamp")
    actual_event = struct(unix_micros(right_time).alias("at"), right_time.alias("near"))
    sentinel_event = struct(lit(_MIN_TIME).alias("at"), null_ts.alias("near"))
    events = right.select(
        key, "seq", right_ts, inline(array(actual_event, sentinel_event))
    )
    probes = left.withColumn("at", unix_micros(left_ts) + micros(band.after))
    enriched = aggregate_as_of(
        probes, events, [key], nearest=latest("near"), first_partner_ts=least(right_ts)
    )
    in_band = coalesce(band.holds(left_ts, "nearest"), lit(False))
    return enriched.withColumn("in_band", in_band).drop("at", "nearest")
