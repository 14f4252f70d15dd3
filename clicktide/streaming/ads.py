"""Streaming jobs for ad clicks."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    unix_date,
)

from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import DAY, period_index
from clicktide.operators.ranking import first_n_by_arrival
from clicktide.operators.windows import Sliding
from clicktide.plans import ads
from clicktide.plans.traffic import SKETCH_BITS
from clicktide.sinks.outputs import JobOutputs
from clicktide.sinks.tables import UpsertTable, list_partition_values
from clicktide.storage import cached
from clicktide.streaming.arrival import ArrivalOrderJob
from clicktide.streaming.job import StreamJob

_CAP_KEY_SCHEMA = "user_id long, ad_id long, event_day date, period long"


def _province_counts_table(outputs: JobOutputs) -> UpsertTable:
    return outputs.upsert_table(
        "counts",
        "window_end timestamp, province string, cnt long",
        ["window_end", "province"],
        period_index("window_end", DAY),
    )


class ProvinceClicks(StreamJob):
    """Maintain click counts per province and window in ``counts``.

    Each batch's window counts are added to the table, so open windows are always queryable and
    late clicks update their windows no matter how late they arrive.
    """

    def __init__(
        self, clicks: DataFrame, output: str, *, window: Sliding = ads.CLICK_WINDOW
    ) -> None:
        outputs = JobOutputs(
            clicks.sparkSession, output, "province-clicks-stream", window
        )
        super().__init__(
            outputs, clicks.filter(all_not_null("ts")).select("province", "ts")
        )
        self.window = window
        self.counts = _province_counts_table(outputs)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(ads.province_clicks(batch, self.window), batch_id, "cnt")

    def result(self) -> DataFrame:
        return self.counts.read()


class ClickCapJob(ArrivalOrderJob):
    """Base class for jobs that number clicks per user, ad and period across batches.

    Each batch's counts are appended to ``totals``, partitioned by period. A batch reads only the
    periods it has clicks for, so state never has to expire and arbitrarily late clicks are handled.
    """

    def __init__(
        self,
        outputs: JobOutputs,
        clicks: DataFrame,
        max_clicks: int,
        period: timedelta,
        zone: str,
    ) -> None:
        self.max_clicks = max_clicks
        self.period = period
        self.zone = zone
        super().__init__(outputs, clicks)
        self.totals = outputs.history_table(
            "totals", f"{_CAP_KEY_SCHEMA}, clicks long", col("period")
        )

    def prepare(self, clicks: DataFrame) -> DataFrame:
        return ads.with_cap_period(clicks, self.period, self.zone)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key = list(ads.CAP_KEY)
        with cached(
            batch.groupBy(*key).agg(count("*").alias("clicks"))
        ) as batch_counts:
            periods = list_partition_values(batch_counts, self.totals.partition)
            history = self.totals.before(
                batch_id, periods, among=batch_counts.select(*key)
            )
            prior_counts = history.groupBy(*key).agg(F.sum("clicks").alias("earlier"))
            # Limit each key to the cap plus one row first, so hot keys cannot skew the joins.
            first_clicks = first_n_by_arrival(batch, key, self.max_clicks + 1, "place")
            joined = (
                first_clicks.join(batch_counts, key)
                .join(prior_counts, key, "left")
                .fillna(0, "earlier")
            )
            with cached(
                joined.withColumn("click_no", col("earlier") + col("place"))
            ) as numbered_clicks:
                self.process_numbered(numbered_clicks, batch_id)
            self.totals.append(batch_counts, batch_id)

    @abstractmethod
    def process_numbered(self, clicks: DataFrame, batch_id: int) -> None:
        """Write the outputs for each key's first ``max_clicks + 1`` clicks in a batch.

        Each row has its rank within the batch (``place``) and within the period (``click_no``),
        plus the key's click count in this batch (``clicks``) and in prior batches (``earlier``).
        """


class CappedProvinceClicks(ClickCapJob):
    """Maintain capped clicks per province and window in ``counts``; warn once in ``blacklist``."""

    def __init__(
        self,
        clicks: DataFrame,
        output: str,
        *,
        window: Sliding = ads.CLICK_WINDOW,
        max_clicks: int = ads.MAX_CLICKS,
        period: timedelta = DAY,
        zone: str = ads.UTC,
    ) -> None:
        cap_params = max_clicks, period, zone
        outputs = JobOutputs(
            clicks.sparkSession, output, "capped-clicks-stream", window, *cap_params
        )
        super().__init__(outputs, clicks, *cap_params)
        self.window = window
        self.counts = _province_counts_table(outputs)
        self.blacklist = outputs.append_table(
            "blacklist",
            "user_id long, ad_id long, event_day date, seq long, ts timestamp, msg string",
        )

    def process_numbered(self, clicks: DataFrame, batch_id: int) -> None:
        allowed_clicks = clicks.filter(col("click_no") <= self.max_clicks)
        self.counts.add(
            ads.province_clicks(allowed_clicks, self.window), batch_id, "cnt"
        )
        self.blacklist.append(
            ads.select_cap_warnings(clicks, self.max_clicks, self.period), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class ClickBlacklist(ClickCapJob):
    """Block a user who exceeds an ad's click cap from that ad until the period ends.

    Allowed clicks are written to ``passed``. The first click over the cap adds a row to ``warnings``
    with the expiry in the local time of ``zone``. Blocked clicks are counted in ``dropped``.
    """

    def __init__(
        self,
        clicks: DataFrame,
        output: str,
        *,
        max_clicks: int = ads.MAX_CLICKS,
        period: timedelta = DAY,
        zone: str = ads.UTC,
    ) -> None:
        cap_params = max_clicks, period, zone
        outputs = JobOutputs(
            clicks.sparkSession, output, "click-blacklist-stream", *cap_params
        )
        super().__init__(outputs, clicks, *cap_params)
        key_schema = "user_id long, ad_id long"
        self.passed = outputs.append_table(
            "passed",
            f"seq long, {key_schema}, province string, city string, ts timestamp",
        )
        self.warnings = outputs.append_table(
            "warnings",
            f"{key_schema}, local_day date, seq long, ts timestamp, expires_at timestamp",
        )
        self.dropped = outputs.append_table(
            "dropped", f"{key_schema}, expires_at timestamp, clicks long"
        )

    def process_numbered(self, clicks: DataFrame, batch_id: int) -> None:
        self.passed.append(clicks.filter(col("click_no") <= self.max_clicks), batch_id)
        expiry = ads.period_expiry(self.period, self.zone)
        clicks_with_expiry = clicks.withColumns(
            {"local_day": col("event_day"), "expires_at": expiry}
        )
        self.warnings.append(
            clicks_with_expiry.filter(col("click_no") == self.max_clicks + 1), batch_id
        )
        excess_clicks = least(
            "clicks", col("earlier") + col("clicks") - self.max_clicks
        )
        blocked_counts = clicks_with_expiry.filter("place = 1").withColumn(
            "clicks", excess_clicks
        )
        self.dropped.append(blocked_counts.filter("clicks > 0"), batch_id)

    def result(self) -> DataFrame:
        join_keys = ["user_id", "ad_id", "expires_at"]
        dropped_counts = (
            self.dropped.read()
            .groupBy(*join_keys)
            .agg(F.sum("clicks").alias("dropped_clicks"))
        )
        blacklist = self.warnings.read().join(dropped_counts, join_keys)
        return blacklist.select(*self.warnings.columns, "dropped_clicks")


class AdReach(StreamJob):
    """Maintain daily click counts and approximate distinct users per ad in ``reach``.

    Each row stores a HyperLogLog sketch of at most ``2 ** bits`` bytes, into which each batch's
    clicks are merged. The job has no other state.
    """

    def __init__(
        self, clicks: DataFrame, output: str, *, bits: int = SKETCH_BITS
    ) -> None:
        outputs = JobOutputs(clicks.sparkSession, output, "ad-reach-stream", bits)
        super().__init__(
            outputs, ads.with_cap_period(clicks).select("ad_id", "event_day", "user_id")
        )
        self.bits = bits
        self.reach = outputs.upsert_table(
            "reach",
            "ad_id long, event_day date, total_clicks long, reach_estimate long, sketch binary",
            ["ad_id", "event_day"],
            unix_date("event_day"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        aggregations = self._measures(count("*"), hll_sketch_agg("user_id", self.bits))
        increments = batch.groupBy("ad_id", "event_day").agg(
            *map(Column.alias, aggregations.values(), aggregations)
        )

        def merge_measures(old: Column, new: Column) -> dict[str, Column]:
            total_clicks = old.total_clicks + new.total_clicks
            return self._measures(total_clicks, hll_union(old.sketch, new.sketch))

        self.reach.merge(increments, batch_id, merge_measures)

    def result(self) -> DataFrame:
        return self.reach.read().drop("sketch")

    @staticmethod
    def _measures(clicks: Column, sketch: Column) -> dict[str, Column]:
        estimate = hll_sketch_estimate(sketch)
        return {"total_clicks": clicks, "reach_estimate": estimate, "sketch": sketch}
