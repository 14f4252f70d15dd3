"""Batch jobs that compute results from raw text files.

Each job quarantines invalid lines, overwrites its labelled outputs and returns the main result as
stored. Jobs that report lines by ``seq`` require numbered input. These jobs scan their input
several times, so they first materialize the parsed rows in ``records``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from clicktide.functions.time import HOUR
from clicktide.jobs.ingest import parse_and_quarantine
from clicktide.operators.bands import Band
from clicktide.operators.windows import Sliding
from clicktide.plans import ads, items, logins, orders, pages, payments, traffic
from clicktide.sinks.outputs import JobOutputs
from clicktide.sources.formats import ACCESS, AD_CLICK, BEHAVIOR, LOGIN, ORDER, RECEIPT


def hot_items(
    lines: DataFrame,
    output: str,
    *,
    window: Sliding = items.ITEM_WINDOW,
    top: int = items.TOP_ITEMS,
) -> DataFrame:
    """Rank the most viewed items per window and write ``rankings`` and text ``reports``."""
    outputs = JobOutputs(lines.sparkSession, output, "hot-items")
    behavior_df = parse_and_quarantine(lines, BEHAVIOR, outputs)
    rankings_df = outputs.replace("rankings", items.hot_items(behavior_df, window, top))
    outputs.replace_reports("reports", items.item_reports(rankings_df))
    return rankings_df


def hot_urls(
    lines: DataFrame,
    output: str,
    *,
    window: Sliding = pages.PAGE_WINDOW,
    top: int = pages.TOP_PAGES,
) -> DataFrame:
    """Rank the most requested pages per window and write ``rankings`` and text ``reports``."""
    outputs = JobOutputs(lines.sparkSession, output, "hot-urls")
    requests_df = parse_and_quarantine(lines, ACCESS, outputs)
    rankings_df = outputs.replace("rankings", pages.hot_urls(requests_df, window, top))
    outputs.replace_reports("reports", pages.url_reports(rankings_df))
    return rankings_df


def page_views(lines: DataFrame, output: str, *, size: timedelta = HOUR) -> DataFrame:
    """Count page views per tumbling window and write the result to ``pv``."""
    outputs = JobOutputs(lines.sparkSession, output, "page-views")
    behavior_df = parse_and_quarantine(lines, BEHAVIOR, outputs)
    return outputs.replace("pv", traffic.page_views(behavior_df, size))


def unique_visitors(
    lines: DataFrame, output: str, *, size: timedelta = HOUR
) -> DataFrame:
    """Count exact unique visitors per tumbling window and write the result to ``uv``."""
    outputs = JobOutputs(lines.sparkSession, output, "unique-visitors")
    behavior_df = parse_and_quarantine(lines, BEHAVIOR, outputs)
    return outputs.replace("uv", traffic.unique_visitors(behavior_df, size))


def province_clicks(
    lines: DataFrame, output: str, *, window: Sliding = ads.CLICK_WINDOW
) -> DataFrame:
    """Count ad clicks per province and window and write the result to ``counts``."""
    outputs = JobOutputs(lines.sparkSession, output, "province-clicks")
    clicks_df = parse_and_quarantine(lines, AD_CLICK, outputs)
    return outputs.replace("counts", ads.province_clicks(clicks_df, window))


def login_failures(
    lines: DataFrame, output: str, *, within: timedelta = logins.MAX_FAILURE_GAP
) -> DataFrame:
    """Detect rapid consecutive login failures in arrival order and write them to ``warnings``."""
    outputs = JobOutputs(lines.sparkSession, output, "login-failures")
    attempts_df = outputs.replace(
        "records", parse_and_quarantine(lines, LOGIN, outputs)
    )
    failure_pairs_df = logins.fail_pairs_by_arrival(attempts_df, within)
    return outputs.replace(
        "warnings", logins.pairs_to_warnings(failure_pairs_df, within)
    )


def order_timeouts(
    lines: DataFrame, output: str, *, within: timedelta = orders.PAY_DEADLINE
) -> DataFrame:
    """Check each create event for an on-time payment and write ``orders``, partitioned by status."""
    outputs = JobOutputs(lines.sparkSession, output, "order-timeouts")
    events_df = outputs.replace("records", parse_and_quarantine(lines, ORDER, outputs))
    return outputs.replace("orders", orders.pay_timeouts(events_df, within), ["status"])


def match_receipts(
    order_lines: DataFrame,
    receipt_lines: DataFrame,
    output: str,
    *,
    band: Band = payments.JOIN_BAND,
) -> DataFrame:
    """Interval-join payments to their receipts and write the result to ``matched``."""
    outputs = JobOutputs(order_lines.sparkSession, output, "match-receipts")
    events_df = outputs.replace(
        "records/order", parse_and_quarantine(order_lines, ORDER, outputs)
    )
    receipts_df = outputs.replace(
        "records/receipt", parse_and_quarantine(receipt_lines, RECEIPT, outputs)
    )
    return outputs.replace(
        "matched", payments.interval_match(events_df, receipts_df, band)
    )
