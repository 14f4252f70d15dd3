"""Exact top ``n`` keys per sliding window, pruning keys that cannot reach the top ``n``.

Most keys are in the long tail, but a naive plan would count and sort each one in all its windows.
Instead, time is split into *buckets* of half a window (the ``stretch`` column). Every window fully
contains one bucket and overlaps at most three. The ``n``-th highest count in the contained bucket
is therefore a lower bound (``floor``) for the window's top ``n``, and any key that reaches the
bound has at least a third of it within a single bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when, zeroifnull

from clicktide.functions.time import period_index
from clicktide.operators.ranking import top_n
from clicktide.operators.skew import lookup_join
from clicktide.operators.windows import Sliding, expand_runs, sum_sliding_runs
from clicktide.storage import materialize

BUCKETS_PER_WINDOW = 3


class Contest:
    """Prunes and ranks non-null keys to find the top ``n`` per window and group.

    ``weight`` is a row's maximum contribution to any window containing its ``ts``, and ``sure``
    marks the rows guaranteed to contribute that full weight to all such windows. The constructor
    scans the input once to compute the lower bounds.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        window: Sliding,
        n: int,
        *,
        groups: Sequence[str] = (),
        weight: Column | int = 1,
        sure: Column | bool = True,
    ) -> None:
        self.rows = rows
        self.key = key
        self.window = window
        self.n = n
        self.groups = list(groups)
        self.weight = lit(weight)
        self._place = [*groups, "stretch"]

        bucket_totals = rows.groupBy(
            *groups, self._stretch("ts").alias("stretch"), key
        ).agg(
            F.sum(self.weight).alias("most"),
            F.sum(when(lit(sure), self.weight).otherwise(0)).alias("floor"),
        )
        self._totals = materialize(bucket_totals, "stretches")
        nth_ranked = top_n(self._totals, self._place, "floor", key, n).filter(
            col("rank") == n
        )
        # One row per bucket and group. Materialize so Spark can pick a join strategy by size.
        self._floors = materialize(nth_ranked.select(*self._place, "floor"), "floors")

    def board(self) -> DataFrame:
        """Return the top ``n`` keys by ``cnt``, the total weight of their rows in the window."""
        keys = [*self.groups, self.key]
        return self.rank(
            sum_sliding_runs(self.contenders(), keys, self.window, cnt=self.weight)
        )

    def rank(self, runs: DataFrame) -> DataFrame:
        """Expand ``runs`` into individual windows and rank the keys with a positive ``cnt``."""
        counts = self.above_floor(
            expand_runs(runs.filter(col("cnt") > 0), self.window.slide)
        )
        return top_n(counts, ["window_end", *self.groups], "cnt", self.key, self.n)

    def above_floor(self, counts: DataFrame) -> DataFrame:
        """Keep window ``counts`` that reach the lower bound. They must include the ``sure`` rows."""
        bucketed = counts.withColumn("stretch", self._stretch("window_end") - 1)
        joined = bucketed.join(self._floors, self._place, "left")
        return joined.filter(col("cnt") >= zeroifnull("floor")).select(*counts.columns)

    def contenders(self) -> DataFrame:
        """Return the rows that can affect the top ``n``. Pruning does not change the ranking."""
        thresholds = (
            self._floors.withColumn("stretch", _explode_nearby_buckets(1))
            .groupBy(*self._place)
            .agg(when(count("*") == BUCKETS_PER_WINDOW, F.min("floor")).alias("bar"))
        )
        candidates = self._totals.join(thresholds, self._place, "left").filter(
            col("most") * BUCKETS_PER_WINDOW >= zeroifnull("bar")
        )
        max_distance = BUCKETS_PER_WINDOW - 1
        candidate_keys = candidates.select(
            *self.groups,
            self.key,
            _explode_nearby_buckets(max_distance).alias("stretch"),
        ).distinct()
        bucketed = self.rows.withColumn("stretch", self._stretch("ts"))
        candidate_rows = lookup_join(
            bucketed,
            materialize(candidate_keys, "contenders"),
            candidate_keys.columns,
            "left_semi",
        )
        return candidate_rows.select(*self.rows.columns)

    def _stretch(self, ts: str) -> Column:
        return period_index(ts, max(self.window.panes // 2, 1) * self.window.slide)


def _explode_nearby_buckets(distance: int) -> Column:
    return explode(sequence(col("stretch") - distance, col("stretch") + distance))
