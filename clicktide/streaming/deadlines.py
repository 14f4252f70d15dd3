"""Jobs that emit results at event-time deadlines and correct them when late events arrive."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import ProvisionalTable
from clicktide.streaming.job import StreamJob
from clicktide.streaming.state import BatchState, EventTimeClock


class DeadlineJob(StreamJob):
    """Base class for jobs that buffer each key's result until it is due, then route it to an output.

    Each result has a ``due_ts`` (null to emit immediately) and a ``since_ts``, the key's earliest
    event time. A result is due once all the ``clocks`` columns have reached ``due_ts``.

    Every output is a changelog. A key that may have been emitted before is marked ``retracted`` in
    all outputs, so that each one can be resolved independently.
    """

    # Whether a batch writes at most one result per key to each output, even with duplicate input.
    unique_verdicts = False

    def __init__(
        self,
        outputs: JobOutputs,
        *feeds: DataFrame,
        schema: str,
        key: str,
        routes: Mapping[str, Column],
        clocks: Sequence[str] = ("ts",),
    ) -> None:
        super().__init__(outputs, *feeds)
        self.key, self.routes = key, routes
        self.clock = EventTimeClock(outputs, clocks)
        self.waiting = BatchState(outputs, "waiting", f"{schema}, due_ts timestamp")
        self.tables = {
            route: outputs.change_table(route, schema, [key], self.unique_verdicts)
            for route in routes
        }
        self.undue = {
            route: ProvisionalTable(table, schema)
            for route, table in self.tables.items()
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.settle(batch, batch, batch_id)

    def settle(self, updates: DataFrame, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch's updated results into the pending state and emit all that are due."""
        clock_before, clock_after = self.clock.advance(batch, batch_id)
        unchanged = self.waiting.into(batch_id).join(updates, self.key, "left_anti")
        results = updates.select(*unchanged.columns).union(unchanged)
        is_due = isnull("due_ts") | coalesce(
            col("due_ts") <= clock_after.reached, lit(False)
        )
        possibly_emitted = updates.filter(col("since_ts") <= clock_before.newest)
        self._report(results.filter(is_due), possibly_emitted, batch_id)
        self.waiting.hand_on(results.filter(~is_due), batch_id)

    def finish(self) -> None:
        next_batch_id = self.clock.next_batch()
        pending = self.waiting.into(next_batch_id)
        for route, condition in self.routes.items():
            self.undue[route].replace(pending.filter(condition), next_batch_id)

    def standing(self, route: str) -> DataFrame:
        """Read the current results of one output, including provisional ones."""
        return (
            self.tables[route]
            .current()
            .union(self.undue[route].read(self.clock.next_batch()))
        )

    def result(self) -> DataFrame:
        return reduce(DataFrame.union, map(self.standing, self.tables))

    def _report(
        self, results: DataFrame, possibly_emitted: DataFrame, batch_id: int
    ) -> None:
        retractions = possibly_emitted.select(self.key, lit(True).alias("retracted"))
        for route, condition in self.routes.items():
            routed_results = results.filter(condition).withColumn(
                "retracted", lit(False)
            )
            changes = routed_results.unionByName(retractions, allowMissingColumns=True)
            self.tables[route].append(changes, batch_id)
