"""Check that sketch and quantile estimates are within their error bounds of the exact values."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, timestamp_seconds, when

from clicktide.plans.pages import heavy_hitter_urls
from clicktide.plans.traffic import build_hourly_sketches, roll_up_sketches
from clicktide.queries import ads, orders, pages, sql, traffic
from tests.support import at, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    return f"{data_root}/sf0.1" if request.param == "large" else odd_dir


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_visitor_rollup_is_within_tolerance(spark, data_dir):
    visits_sql = sql.rows("behavior_log", "behavior = 'pv'", "user_id")
    start_expr_by_grain = {
        "hour": "date_trunc('hour', ts)",
        "day": "ts::DATE",
        "all": "min(ts::DATE)",
    }
    exact_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start_expr}::TIMESTAMP, count(*), count(DISTINCT user_id)"
        f" FROM {visits_sql} GROUP BY ALL"
        for grain, start_expr in start_expr_by_grain.items()
    )
    result = collect_sorted_rows(traffic.unique_visitors_sketch_rollup(spark, data_dir))
    for row, expected in zip(
        result, sorted(fetch_sql_rows(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert close(row[3], expected[3])


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    behavior_df = spark.range(600_000).select(
        (col("id") % 400_000).alias("user_id"),
        lit("pv").alias("behavior"),
        timestamp_seconds(col("id") / 100).alias("ts"),
    )
    sketches_df = build_hourly_sketches(behavior_df)
    assert sketches_df.agg(F.max(length("visitors"))).first()[0] < 17_000
    assert close(
        roll_up_sketches(sketches_df).filter("grain = 'all'").first().uv_estimate,
        400_000,
    )


def test_ad_reach_is_within_tolerance(spark, data_dir):
    exact_sql = (
        f"SELECT ad_id, event_day, total_clicks, users FROM ({ads.AD_FRAUD_IMPACT_SQL})"
    )
    result = collect_sorted_rows(ads.ad_reach_approx_stream(spark, data_dir))
    for row, expected in zip(
        result, sorted(fetch_sql_rows(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert close(row[3], expected[3])


def test_heavy_hitter_urls_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT ts::DATE, url, count(*), sum(count(*)) OVER (PARTITION BY ts::DATE)
        FROM {sql.rows("access_log", sql.IS_PAGE_REQUEST)} GROUP BY ts::DATE, url"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(pages.heavy_urls_approx(spark, data_dir))
    }
    for day, url, count, total in fetch_sql_rows(data_dir, exact_sql):
        if (day, url) in heavy_hitters:
            day_total, estimate = heavy_hitters.pop((day, url))
            assert day_total == total
            assert count >= 0.005 * total >= abs(estimate - count)
        else:
            assert count < 0.01 * total
    assert not heavy_hitters


def test_finds_heavy_hitters_when_url_cardinality_exceeds_counter_capacity(spark):
    bucket = col("id") % 1000
    url_col = when(bucket < 10, "/just-enough").when(bucket < 14, "/too-few")
    requests_df = spark.range(300_000).select(
        lit("GET").alias("http_method"),
        url_col.otherwise(col("id").cast("string")).alias("url"),
        lit(at(0)).alias("ts"),
    )
    [(_, heavy_hitter, total, estimate)] = collect_sorted_rows(
        heavy_hitter_urls(requests_df)
    )
    assert (heavy_hitter, total) == ("/just-enough", 300_000)
    assert abs(estimate - 3000) <= 0.005 * total


def test_payment_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT create_ts::DATE, greatest(epoch(pay_ts - create_ts), 0)
        FROM ({orders.ORDER_STATUS_SQL}) WHERE status LIKE 'paid%' ORDER BY ALL"""
    delays_by_day = defaultdict(list)
    for day, delay in fetch_sql_rows(data_dir, exact_sql):
        delays_by_day[day].append(delay)
    result = collect_sorted_rows(orders.payment_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(delays)) for day, delays in delays_by_day.items()
    ]
    for day, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                delays_by_day[day][min_rank - 1]
                <= estimate
                <= delays_by_day[day][max_rank - 1]
            )
