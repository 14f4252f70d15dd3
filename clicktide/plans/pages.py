"""Page request counts and rankings computed from the web server's access log."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    inline,
    lag,
    lit,
    negative,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from clicktide.functions.predicates import is_page_request, all_not_null
from clicktide.functions.time import (
    MINUTE,
    SECOND,
    period_start,
    shift_timestamp,
    utc_day,
)
from clicktide.operators.contenders import Contest
from clicktide.operators.graph import page_rank
from clicktide.operators.lateness import LatenessPolicy
from clicktide.operators.ranking import format_leaderboard, top_n
from clicktide.operators.sequences import latest, with_preceding_aggregates
from clicktide.operators.windows import (
    Sliding,
    expand_runs,
    sum_spans_to_runs,
    sliding_counts,
)
from clicktide.storage import materialize

PAGE_WINDOW = Sliding(10 * MINUTE, 5 * SECOND)
PAGE_LATENESS = LatenessPolicy(delay=SECOND, allowed=MINUTE)
TOP_PAGES = 5


def filter_page_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(is_page_request() & all_not_null("ts"))


def url_view_counts(requests: DataFrame, window: Sliding = PAGE_WINDOW) -> DataFrame:
    """Count page requests per URL and sliding window. The URL includes the query string."""
    return sliding_counts(filter_page_requests(requests), ["url"], window)


def hot_urls(
    requests: DataFrame, window: Sliding = PAGE_WINDOW, top: int = TOP_PAGES
) -> DataFrame:
    """Rank each window's most requested pages, including all late-arriving requests."""
    return Contest(filter_page_requests(requests), "url", window, top).board()


def url_reports(board: DataFrame) -> DataFrame:
    """Format a ``hot_urls`` leaderboard as one text block per window."""
    return format_leaderboard(board, concat(lit("url="), "url", lit(" views="), "cnt"))


def with_request_watermark(
    requests: DataFrame,
    lateness: LatenessPolicy = PAGE_LATENESS,
    start: Column | None = None,
) -> DataFrame:
    """Return page requests with ``watermark_ts``. Non-page requests also advance the watermark."""
    timestamped = requests.filter(all_not_null("ts"))
    return filter_page_requests(lateness.with_watermark(timestamped, start=start))


def late_requests(
    watermarked: DataFrame,
    window: Sliding = PAGE_WINDOW,
    lateness: LatenessPolicy = PAGE_LATENESS,
) -> DataFrame:
    """Return the ``with_request_watermark`` rows that arrived after all their windows expired."""
    last_window_end = window.end(window.last("ts")).alias("last_window_end")
    late = watermarked.filter(lateness.too_late(window))
    return late.select(
        "seq", "ip", "user_id", "url", "ts", last_window_end, "watermark_ts"
    )


def accepted_counts(
    watermarked: DataFrame,
    window: Sliding = PAGE_WINDOW,
    lateness: LatenessPolicy = PAGE_LATENESS,
) -> DataFrame:
    """Count accepted ``with_request_watermark`` rows per URL and window.

    ``revisions`` counts the accepted requests that arrived after the window closed.
    """
    spans = {"cnt": lateness.accepted(window), "revisions": lateness.revised(window)}
    return expand_runs(sum_spans_to_runs(watermarked, ["url"], spans), window.slide)


def hot_urls_revised(
    watermarked: DataFrame,
    window: Sliding = PAGE_WINDOW,
    lateness: LatenessPolicy = PAGE_LATENESS,
    top: int = TOP_PAGES,
) -> DataFrame:
    """Return each window's final page ranking, given ``with_request_watermark`` rows."""
    pruner = _build_top_n_pruner(watermarked, window, lateness, top)
    runs = sum_spans_to_runs(
        pruner.contenders(), ["url"], {"cnt": lateness.accepted(window)}
    )
    return pruner.rank(runs)


def leaderboard_versions(
    watermarked: DataFrame,
    window: Sliding = PAGE_WINDOW,
    lateness: LatenessPolicy = PAGE_LATENESS,
    top: int = TOP_PAGES,
    refresh_interval: timedelta = SECOND,
) -> DataFrame:
    """Return every version of each window's page ranking, given ``with_request_watermark`` rows.

    A window is first ranked when it closes, then again for each ``refresh_interval`` of watermark
    time in which it received late requests. ``version`` starts at 1 and increments whenever the
    ranking changes. ``revised_at`` is the watermark of a revision, or null for the initial ranking.

    Counts only increase, so a page can enter a ranking only when its own count changes, and only if
    it is in the top N of the pages updated in that refresh. This leaves at most ``top`` candidates
    per window and refresh.
    """
    pruner = _build_top_n_pruner(watermarked, window, lateness, top)
    candidates = pruner.contenders().withColumn(
        "revised_at", period_start("watermark_ts", refresh_interval)
    )
    spans = {"cnt": lateness.accepted(window), "on_time": lateness.on_time(window)}
    final_counts = pruner.above_floor(
        expand_runs(sum_spans_to_runs(candidates, ["url"], spans), window.slide)
    )
    on_time_counts = final_counts.select(
        "window_end", "url", col("on_time").alias("cnt")
    ).filter("cnt > 0")
    revision_runs = sum_spans_to_runs(
        candidates, ["url", "revised_at"], {"cnt": lateness.revised(window)}
    )
    deltas = on_time_counts.unionByName(
        expand_runs(revision_runs, window.slide), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("window_end", "url").orderBy("revised_at")
    counts = deltas.withColumn("cnt", F.sum("cnt").over(cumulative_window))
    return _rank_per_refresh(
        top_n(counts, ["window_end", "revised_at"], "cnt", "url", top), top
    )


def _rank_per_refresh(candidates: DataFrame, top: int) -> DataFrame:
    """Rank a window's accumulated candidates at each refresh, and drop unchanged rankings.

    The collected arrays hold at most ``top`` entries per refresh within the allowed lateness,
    regardless of traffic volume.
    """
    revision_window = Window.partitionBy("window_end").orderBy("revised_at")
    entry = struct(negative("cnt").alias("order"), "url", "cnt")
    updates = candidates.groupBy("window_end", "revised_at").agg(
        collect_list(entry).alias("new")
    )
    seen = col("seen")
    # Deduplicate by URL. The array is sorted by descending count, so the first entry is the latest.
    latest_entries = F.filter(
        seen, lambda e, index: array_position(seen["url"], e["url"]) == index + 1
    )
    leaderboards = (
        updates.withColumn(
            "seen", sort_array(flatten(collect_list("new").over(revision_window)))
        )
        .withColumn("board", F.slice(latest_entries, 1, top))
        .withColumn("previous", lag("board").over(revision_window))
        .filter(~col("board").eqNullSafe(col("previous")))
        .withColumn("version", row_number().over(revision_window))
    )
    key_cols = ["window_end", "version", "revised_at"]
    return leaderboards.select(
        *key_cols, posexplode("board").alias("index", "entry")
    ).select(*key_cols, (col("index") + 1).alias("rank"), "entry.url", "entry.cnt")


def heavy_hitter_urls(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the pages with at least ``min_share`` of a day's requests, using bounded memory.

    Pages below half that share are never returned, and sketch size depends only on ``min_share``.
    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of the day's total, so
    ``m`` is chosen to keep the error under ``min_share / 8`` and the threshold is set halfway
    between the two bounds.
    """
    max_results = math.ceil(2 / min_share)
    num_counters = math.ceil(32 / min_share)
    sketch = expr(f"approx_top_k_accumulate(url, {num_counters})")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters})"
    frequent_items = expr(f"approx_top_k_estimate({merged_sketch_sql}, {max_results})")
    return (
        filter_page_requests(requests)
        # Pre-aggregate per five minutes so that no single task receives all of a day's partial sketches.
        .groupBy(period_start("ts", 5 * MINUTE).alias("start"))
        .agg(count("*").alias("requests"), sketch.alias("sketch"))
        .groupBy(utc_day("start").alias("event_day"))
        .agg(F.sum("requests").alias("day_total"), frequent_items.alias("frequent"))
        .select(
            "event_day", "day_total", inline("frequent").alias("url", "cnt_estimate")
        )
        .filter(col("cnt_estimate") >= 0.75 * min_share * col("day_total"))
        .select("event_day", "url", "day_total", "cnt_estimate")
    )


def count_page_transitions(
    requests: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count how often an IP went directly ``from_url`` to a different ``url`` within ``max_gap``."""
    visits = (
        filter_page_requests(requests)
        .filter(all_not_null("ip"))
        .select("seq", "ip", "url", "ts")
    )
    lag_aggs = {"from_url": latest("url"), "from_ts": latest("ts")}
    visit_pairs = with_preceding_aggregates(visits, ["ip"], ["ts", "seq"], **lag_aggs)
    is_transition = (col("from_url") != col("url")) & (
        col("ts") <= shift_timestamp("from_ts", max_gap)
    )
    return (
        visit_pairs.filter(is_transition)
        .groupBy("from_url", "url")
        .agg(count("*").alias("moves"))
    )


def url_importance(
    requests: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score pages by PageRank over the weighted page transition graph."""
    urls = (
        filter_page_requests(requests)
        .filter(all_not_null("ip"))
        .select(col("url").alias("node"))
    )
    edges = count_page_transitions(requests).toDF("node", "target", "weight")
    return page_rank(urls.distinct(), edges, damping, iterations).withColumnRenamed(
        "node", "url"
    )


def _build_top_n_pruner(
    watermarked: DataFrame, window: Sliding, lateness: LatenessPolicy, top: int
) -> Contest:
    materialized = materialize(
        watermarked.select("seq", "url", "ts", "watermark_ts"), "requests"
    )
    return Contest(materialized, "url", window, top, sure=lateness.punctual(window))
