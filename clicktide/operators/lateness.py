"""Per-row watermarks and late data detection based on arrival order.

Spark advances its watermark once per micro-batch, so which rows are late depends on the batch
boundaries. Here each row is compared with the rows that arrived before it, which gives the same
result for a stored table and for any batching of a stream.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from clicktide.functions.time import shift_timestamp
from clicktide.operators.sequences import greatest, with_preceding_aggregates
from clicktide.operators.windows import Sliding, WeightedSpan


def with_max_event_time(
    df: DataFrame, keys: Sequence[str] = (), start: Column | None = None
) -> DataFrame:
    """Add ``clock``, the maximum ``ts`` among rows with the same key and a smaller ``seq``.

    ``start`` is the maximum event time carried over from previous batches.
    """
    max_ts_df = with_preceding_aggregates(df, keys, ["seq"], clock=greatest("ts"))
    return (
        max_ts_df
        if start is None
        else max_ts_df.withColumn("clock", F.greatest("clock", start))
    )


@dataclass(frozen=True)
class LatenessPolicy:
    """Watermark delay and allowed lateness for windowed aggregations.

    The watermark lags the maximum event time by ``delay``, and a closed window accepts late rows
    for ``allowed`` before it expires. The methods read a row's ``ts`` and its ``watermark_ts``,
    which is null for the first row to arrive.
    """

    delay: timedelta
    allowed: timedelta

    def with_watermark(self, df: DataFrame, start: Column | None = None) -> DataFrame:
        max_ts_df = with_max_event_time(df, start=start)
        return max_ts_df.withColumn(
            "watermark_ts", shift_timestamp("clock", -self.delay)
        ).drop("clock")

    def accepted(self, window: Sliding) -> WeightedSpan:
        """Return the span of the row's windows that had not expired when it arrived."""
        first_unexpired = window.first(shift_timestamp("watermark_ts", -self.allowed))
        return WeightedSpan(
            F.greatest(window.first("ts"), first_unexpired), window.last("ts"), lit(1)
        )

    def on_time(self, window: Sliding) -> WeightedSpan:
        """Return the span of the row's windows that were still open when it arrived."""
        first_open = F.greatest(window.first("ts"), window.first("watermark_ts"))
        return WeightedSpan(first_open, window.last("ts"), lit(1))

    def revised(self, window: Sliding) -> WeightedSpan:
        """Return the span of closed but unexpired windows that the row updates."""
        first, last, weight = self.accepted(window)
        return WeightedSpan(first, least(last, self.on_time(window).first - 1), weight)

    def punctual(self, window: Sliding) -> Column:
        """Return whether all of the row's windows were still open when it arrived."""
        return self.on_time(window).first == window.first("ts")

    def too_late(self, window: Sliding) -> Column:
        """Return whether all of the row's windows had expired when it arrived."""
        span = self.accepted(window)
        return span.first > span.last
