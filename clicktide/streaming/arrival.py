"""Streaming jobs whose results depend on row arrival order."""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from clicktide.session import get_shuffle_partitions
from clicktide.storage import materialize
from clicktide.streaming.job import StreamJob

# Session config key for the maximum rows per batch, and its default per shuffle partition.
ROWS_PER_BATCH = "spark.clicktide.rowsPerBatch"
ROWS_PER_TASK = 2_000_000


class OutOfOrderError(RuntimeError):
    """Raised when rows arrive after rows with a higher ``seq`` have already been processed."""


@dataclass
class _BatchProgress:
    """Progress through a micro-batch: each sub-batch's maximum ``seq`` and how many are ``done``."""

    delivery: int = -1
    first_batch: int = 0
    ends: list[int] = field(default_factory=list)
    done: int = 0
    highest: int | None = None


class ArrivalOrderJob(StreamJob):
    """Base class for jobs that split all available input into sub-batches by ``seq`` range.

    Results are therefore independent of backlog size and file order. Progress is saved after each
    sub-batch, so a failure replays only the one in progress. Input at or below the ``seq``
    high-water mark fails the job, since earlier results may then be wrong.
    """

    by_arrival = True
    needs_seq = True

    def handle(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        progress_file = self.outputs.folder("state") / "progress"
        progress = (
            _BatchProgress(**json.loads(progress_file.read_note()))
            if progress_file.exists()
            else _BatchProgress()
        )
        if progress.delivery != micro_batch_id:
            progress = self._cut(micro_batch, micro_batch_id, progress)
            progress_file.write_note(json.dumps(asdict(progress)))
        if len(progress.ends) - progress.done > 1:
            # Sort the files by seq so each sub-batch scans only its own range.
            micro_batch = materialize(micro_batch.orderBy("seq"), "backlog")
        for index in range(progress.done, len(progress.ends)):
            above_lower_bound = (
                col("seq") > progress.ends[index - 1] if index else lit(True)
            )
            sub_batch = micro_batch.filter(
                above_lower_bound & (col("seq") <= progress.ends[index])
            )
            super().handle(sub_batch, progress.first_batch + index)
            progress.done += 1
            progress_file.write_note(json.dumps(asdict(progress)))

    @staticmethod
    def _cut(
        micro_batch: DataFrame, micro_batch_id: int, previous: _BatchProgress
    ) -> _BatchProgress:
        spark = micro_batch.sparkSession
        first_batch_id = previous.first_batch + len(previous.ends)
        row_count, min_seq, max_seq = micro_batch.agg(
            count("*"), F.min("seq"), F.max("seq")
        ).first()
        if not row_count:
            return _BatchProgress(
                micro_batch_id, first_batch_id, highest=previous.highest
            )
        if previous.highest is not None and min_seq <= previous.highest:
            raise OutOfOrderError(
                f"seq {min_seq} came after seq {previous.highest}; start again in a new output folder"
            )
        max_rows = int(
            spark.conf.get(
                ROWS_PER_BATCH, str(ROWS_PER_TASK * get_shuffle_partitions(spark))
            )
        )
        percentiles = [
            offset / row_count for offset in range(max_rows, row_count, max_rows)
        ]
        # Quantiles of a long are rounded, which is harmless: any boundaries give the same result.
        boundaries = (
            micro_batch.agg(percentile_approx("seq", percentiles)).first()[0]
            if percentiles
            else []
        )
        upper_bounds = sorted(
            {boundary for boundary in boundaries if boundary < max_seq} | {max_seq}
        )
        return _BatchProgress(
            micro_batch_id, first_batch_id, upper_bounds, highest=max_seq
        )
