"""Incrementally updated leaderboards, with a cost proportional to what each batch changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, sequence

from clicktide.functions.time import HOUR, period_index, get_neighboring_periods
from clicktide.operators.contenders import Contest
from clicktide.operators.windows import Sliding, WeightedSpan, sum_spans_to_runs
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import list_partition_values
from clicktide.storage import materialize

# Each rankings partition holds a fixed number of windows, so its size is independent of traffic.
WINDOWS_PER_PARTITION = 2048


class LiveLeaderboard:
    """Maintain per-window ``rankings``, their text ``reports``, and the underlying ``counts``.

    ``counts`` is append-only and has a row per batch, key and slide rather than per window: ``cnt``
    applies to every window that contains ``ts``, starting at window index ``first``. Each batch
    re-ranks only the windows it affects, reading only the slides within those windows.

    ``key`` is a column name and type in DDL form; ``extra_columns`` are added to ``counts``.
    """

    def __init__(
        self,
        outputs: JobOutputs,
        key: str,
        window: Sliding,
        top: int,
        render: Callable[[DataFrame], DataFrame],
        *extra_columns: str,
    ) -> None:
        self.key = key.split()[0]
        self.window = window
        self.top = top
        self.render = render
        schema = ", ".join(
            ["ts timestamp", key, "first long", "cnt long", *extra_columns]
        )
        self.counts = outputs.history_table("counts", schema, period_index("ts", HOUR))
        partition = period_index("window_end", WINDOWS_PER_PARTITION * window.slide)
        self.rankings = outputs.upsert_table(
            "rankings",
            f"window_end timestamp, rank int, {key}, cnt long",
            ["window_end", "rank"],
            partition,
        )
        self.reports = outputs.upsert_table(
            "reports", "window_end timestamp, report string", ["window_end"], partition
        )

    @property
    def span(self) -> WeightedSpan:
        """The range of windows that a ``counts`` row contributes to."""
        return WeightedSpan(col("first"), self.window.last("ts"), col("cnt"))

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Count events and re-rank their windows. Expects all ``counts`` columns except ``cnt``."""
        bucketed_events = events.withColumn(
            "ts", self.window.end(self.window.first("ts") - 1)
        )
        increments = bucketed_events.groupBy(*bucketed_events.columns).agg(
            count("*").alias("cnt")
        )
        increments = materialize(increments.select(*self.counts.columns), "gains")
        hours = list_partition_values(increments, self.counts.partition)
        if not hours:
            return

        spans = increments.select(*self.span[:2]).toDF("first", "last").distinct()
        spans = materialize(spans, "spans")

        def get_window_ends(column_name: str, lookback: int) -> DataFrame:
            window_indices = spans.select(
                explode(sequence(col("first") - lookback, "last"))
            )
            return window_indices.distinct().select(
                self.window.end(col("col")).alias(column_name)
            )

        neighboring_hours = get_neighboring_periods(
            hours, HOUR, before=self.window.size, after=self.window.size
        )
        prior_counts = self.counts.before(
            batch_id, neighboring_hours, among=get_window_ends("ts", self.window.panes)
        )
        combined_counts = increments.union(prior_counts.select(*increments.columns))
        in_all_windows = col("first") == self.window.first("ts")
        pruner = Contest(
            combined_counts,
            self.key,
            self.window,
            self.top,
            weight=col("cnt"),
            sure=in_all_windows,
        )
        ranked = pruner.rank(
            sum_spans_to_runs(pruner.contenders(), [self.key], {"cnt": self.span})
        )
        updated_rankings = materialize(
            ranked.join(get_window_ends("window_end", 0), "window_end", "left_semi"),
            "board",
        )
        self.rankings.upsert(updated_rankings, batch_id)
        self.reports.upsert(self.render(updated_rankings), batch_id)
        self.counts.append(increments, batch_id)
