"""Run a streaming job on directories of raw text files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from clicktide.jobs.ingest import QUARANTINE, QUARANTINE_SCHEMA
from clicktide.sources.formats import LineFormat
from clicktide.sources.text import (
    number_bad_lines,
    number_lines,
    get_rejected_lines,
    flag_bad_lines,
    with_line_position,
)
from clicktide.storage import cached
from clicktide.streaming.job import StreamJob
from clicktide.streaming.state import STATE_SLOTS


class TextParsingJob(StreamJob):
    """Parse text streams for a wrapped job and write malformed lines to ``quarantine/<feed>``.

    ``feeds`` are the job's inputs in order, each from ``stream_lines``. They share one checkpoint,
    so each line is either quarantined or processed, exactly once.

    If the job needs ``seq``, it is assigned here: new files are ordered by name and line numbering
    continues from the previous batch. Otherwise the job's own stream is unioned with the input
    lines, of which only the malformed ones keep their raw text.
    """

    def __init__(
        self,
        job_class: type[StreamJob],
        feeds: Mapping[LineFormat, DataFrame],
        output: str,
        **job_kwargs,
    ) -> None:
        null_seq = lit(None).cast("long").alias("seq")
        parsed_feeds = (
            feed.accepted(feeds[feed]).select(null_seq, *feed.columns) for feed in feeds
        )
        self.job = job_class(*parsed_feeds, output, **job_kwargs)
        if self.job.needs_seq:
            streams = [
                lines.select(struct("*").alias(feed.feed))
                for feed, lines in feeds.items()
            ]
        else:
            # Use flat columns, because the cache does not compress a file name repeated in structs.
            streams = [flag_bad_lines(lines, feed) for feed, lines in feeds.items()]
            streams.append(self.job.stream.select(struct("*").alias("row")))
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), streams
        )
        super().__init__(self.job.outputs, combined)
        self.quarantines = {
            feed: self.outputs.append_table(
                f"{QUARANTINE}/{feed.feed}", QUARANTINE_SCHEMA
            )
            for feed in feeds
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.job.needs_seq:
            self._process_numbered(batch, batch_id)
        else:
            self._process_screened(batch, batch_id)

    def finish(self) -> None:
        self.job.finish()

    def result(self) -> DataFrame:
        return self.job.result()

    def _process_numbered(self, batch: DataFrame, batch_id: int) -> None:
        parsed_feeds = []
        for feed, quarantine in self.quarantines.items():
            lines = self._numbered(
                with_line_position(_extract_struct(batch, feed.feed)), feed, batch_id
            )
            parsed_feeds.append(feed.accepted(lines).select("seq", *feed.columns))
            quarantine.append(get_rejected_lines(lines, feed), batch_id)
        self.job.handle(self.job.prepare(*parsed_feeds), batch_id)

    def _process_screened(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # This single pass also populates the cache, so the job's state is updated only once.
            bad_lines = number_bad_lines(
                with_line_position(batch.filter(isnotnull("feed")).drop("row"))
            )
            for feed, quarantine in self.quarantines.items():
                lines = bad_lines.filter(col("feed") == feed.feed)
                quarantine.append(get_rejected_lines(lines, feed), batch_id)
            self.job.process(_extract_struct(batch, "row"), batch_id)

    def _numbered(self, lines: DataFrame, feed: LineFormat, batch_id: int) -> DataFrame:
        state_dir = self.outputs.folder("state") / f"{feed.feed}-lines"
        line_offset = (
            int((state_dir / str((batch_id - 1) % STATE_SLOTS)).read_note())
            if batch_id
            else 0
        )
        numbered = number_lines(lines, after=line_offset)
        (state_dir / str(batch_id % STATE_SLOTS)).write_note(
            str(line_offset + numbered.count())
        )
        return numbered


def _extract_struct(batch: DataFrame, column: str) -> DataFrame:
    return batch.filter(isnotnull(column)).select(f"{column}.*")
