"""Streaming ranking of the most requested pages, updated as late requests arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktide.operators.lateness import LatenessPolicy
from clicktide.operators.windows import Sliding, expand_runs, sum_spans_to_runs
from clicktide.plans import pages
from clicktide.sinks.outputs import JobOutputs
from clicktide.storage import cached
from clicktide.streaming.arrival import ArrivalOrderJob
from clicktide.streaming.boards import LiveLeaderboard
from clicktide.streaming.state import EventTimeClock

_REQUEST_SCHEMA = "seq long, ip string, user_id string, url string, ts timestamp"


class HotUrls(ArrivalOrderJob):
    """Maintain page ``counts``, ``rankings`` and ``reports`` for each window.

    Requests beyond the allowed lateness are routed to ``late``. All page requests are also written
    to ``requests``.
    """

    def __init__(
        self,
        requests: DataFrame,
        output: str,
        *,
        window: Sliding = pages.PAGE_WINDOW,
        lateness: LatenessPolicy = pages.PAGE_LATENESS,
        top: int = pages.TOP_PAGES,
    ) -> None:
        outputs = JobOutputs(
            requests.sparkSession, output, "hot-urls-stream", window, lateness, top
        )
        super().__init__(outputs, requests)
        self.window, self.lateness = window, lateness
        self.clock = EventTimeClock(outputs)
        self.requests = outputs.append_table("requests", _REQUEST_SCHEMA)
        self.late = outputs.append_table(
            "late",
            f"{_REQUEST_SCHEMA}, last_window_end timestamp, watermark_ts timestamp",
        )
        self.board = LiveLeaderboard(
            outputs, "url string", window, top, pages.url_reports, "last_revised long"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before, _ = self.clock.advance(batch, batch_id)
        with cached(
            pages.with_request_watermark(batch, self.lateness, before.newest)
        ) as watermarked:
            self.requests.append(watermarked, batch_id)
            self.late.append(
                pages.late_requests(watermarked, self.window, self.lateness), batch_id
            )
            first, last_revised, _ = self.lateness.revised(self.window)
            accepted = watermarked.filter(~self.lateness.too_late(self.window))
            span_bounds = first.alias("first"), last_revised.alias("last_revised")
            self.board.add(accepted.select("ts", "url", *span_bounds), batch_id)

    def window_counts(self) -> DataFrame:
        """Return the current ``cnt`` per page and window, with late updates as ``revisions``."""
        accepted_span = self.board.span
        spans = {
            "cnt": accepted_span,
            "revisions": accepted_span._replace(last=col("last_revised")),
        }
        runs = sum_spans_to_runs(self.board.counts.read_with_batches(), ["url"], spans)
        return expand_runs(runs, self.window.slide)

    def result(self) -> DataFrame:
        return self.board.rankings.read()
