"""Test when streaming jobs emit output: per batch, on timeouts, on late events and at end of input."""

from datetime import date

import pytest

from clicktide.functions.time import HOUR, SECOND
from clicktide.sources.tables import (
    AD_CLICK_LOG,
    APP_EVENTS,
    BEHAVIOR_LOG,
    LOGIN_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
)
from clicktide.streaming.ads import ClickBlacklist, ProvinceClicks
from clicktide.streaming.logins import (
    LoginFailArrivals,
    LoginFailBursts,
    LoginFailPairs,
    LoginSpray,
)
from clicktide.streaming.marketing import ChannelCounts
from clicktide.streaming.orders import OrderStatus, OrderTimeouts
from clicktide.streaming.payments import ReceiptMatches, Reconciliation
from clicktide.streaming.sessions import VisitorSessions
from clicktide.streaming.traffic import (
    DistinctEvents,
    HourlyTraffic,
    PageViewsAtClose,
    RunningVisitors,
)
from tests.support import FileStreamSource, at, get_parquet_mtimes, collect_sorted_rows


def view(user_id, second, behavior="pv"):
    return (user_id, 1, 1, behavior, at(second))


def attempt(user_id, second, outcome="fail"):
    # Synthetic login from an IP address reserved for documentation.
    return (user_id, "192.0.2.1", outcome, at(second))


def make_click(user_id, second):
    return (user_id, 1, "north", "town", at(second))


def count_evicted_state_rows(query):
    return sum(
        state.numRowsRemoved for p in query.recentProgress for state in p.stateOperators
    )


def after(job, source, *events):
    source.deliver_events(*events)
    job.catch_up()
    return job.result()


@pytest.mark.parametrize(
    ("job_class", "unpaid"), [(OrderStatus, "other"), (OrderTimeouts, "timeout")]
)
def test_timeout_fires_on_event_time_and_is_retracted_by_late_payment(
    spark, tmp_path, output, job_class, unpaid
):
    source = FileStreamSource(spark, tmp_path, ORDER_LOG)
    job = job_class(source.stream(), output)
    assert after(
        job, source, (1, "create", "", at(0)), (2, "create", "", at(899))
    ).isEmpty()
    after(job, source, (3, "create", "", at(900)))
    assert collect_sorted_rows(job.standing(unpaid), "order_id", "status") == [
        (1, "timeout")
    ]
    after(job, source, (1, "pay", "t", at(10)))
    assert collect_sorted_rows(job.standing("paid"), "order_id") == [(1,)]
    assert job.standing(unpaid).isEmpty()
    job.finish()
    assert collect_sorted_rows(job.standing(unpaid), "order_id") == [(2,), (3,)]


def test_reconciliation_times_out_only_after_both_streams_pass_deadline(
    spark, tmp_path, output
):
    orders = FileStreamSource(spark, tmp_path, ORDER_LOG)
    receipts = FileStreamSource(spark, tmp_path, RECEIPT_LOG)
    job = Reconciliation(orders.stream(), receipts.stream(), output)
    assert after(
        job, orders, (1, "pay", "a", at(0)), (2, "pay", "b", at(100))
    ).isEmpty()
    result_df = after(job, receipts, ("b", "card", at(101)))
    assert collect_sorted_rows(result_df, "tx_id", "status") == [
        ("a", "unmatched_payment"),
        ("b", "matched"),
    ]
    result_df = after(job, receipts, ("a", "card", at(5)))
    assert collect_sorted_rows(result_df, "tx_id", "status") == [
        ("a", "matched"),
        ("b", "matched"),
    ]


def test_out_of_order_success_breaks_failure_pair_only_before_watermark_passes(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, LOGIN_LOG)
    job = LoginFailPairs(source.stream(), output)
    failures = [attempt(user_id, second) for second in (0, 1) for user_id in (1, 2)]
    assert after(job, source, *failures).isEmpty()
    job.finish()
    assert collect_sorted_rows(job.result(), "user_id") == [(1,), (2,)]
    next_batch = [attempt(1, 0.5, "success"), attempt(3, 7), attempt(2, 0.5, "success")]
    assert collect_sorted_rows(after(job, source, *next_batch), "user_id") == [(2,)]


def test_arrival_order_warning_is_emitted_on_second_failure(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, LOGIN_LOG)
    job = LoginFailArrivals(source.stream(), output)
    source.deliver_events(attempt(1, 500))
    assert after(job, source, attempt(2, 501)).isEmpty()
    assert collect_sorted_rows(after(job, source, attempt(1, 0))) == [
        (3, 1, at(500), at(0))
    ]


def test_hourly_window_is_written_once_when_any_event_closes_it(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_LOG)
    job = PageViewsAtClose(source.stream(), output)
    assert after(job, source, view(1, 0)).isEmpty()
    closed_df = after(job, source, view(1, 3599), view(1, 3600, "buy"))
    assert collect_sorted_rows(closed_df) == [(at(3600), 2, 0)]
    assert collect_sorted_rows(after(job, source, view(1, 5))) == [(at(3600), 2, 1)]


def test_end_of_input_does_not_publish_open_windows(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_LOG)
    job = PageViewsAtClose(source.stream(), output)
    source.deliver_events(view(1, -1), view(1, 0), view(1, 1))
    assert collect_sorted_rows(job.run_to_end(), "window_end", "pv") == [
        (at(0), 1),
        (at(3600), 2),
    ]
    mtimes_before = get_parquet_mtimes(f"{output}/pv")
    source.deliver_events(view(1, 2), view(1, 3600))
    assert collect_sorted_rows(job.run_to_end(), "pv") == [(1,), (1,), (3,)]
    assert collect_sorted_rows(job.closed.read()) == [(at(0), 1), (at(3600), 3)]
    assert (
        mtimes_before
        and mtimes_before.items() <= get_parquet_mtimes(f"{output}/pv").items()
    )


def test_clicks_count_in_all_their_windows_regardless_of_lateness(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, AD_CLICK_LOG)
    job = ProvinceClicks(source.stream(), output)
    source.deliver_events(
        make_click(1, 0), make_click(1, 4), make_click(1, 5), make_click(1, 9000)
    )
    counts = dict(
        collect_sorted_rows(after(job, source, make_click(1, 1)), "window_end", "cnt")
    )
    assert [counts[at(end)] for end in (5, 10, 3600, 3605, 12_600)] == [3, 4, 4, 1, 1]
    assert sum(counts.values()) == 5 * 720


def test_blacklist_entry_expires_at_local_midnight_after_dst_change(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, AD_CLICK_LOG)
    job = ClickBlacklist(source.stream(), output, max_clicks=1, zone="America/New_York")
    # This local day has 23 hours, from 05:00 to 04:00 UTC.
    day_start, day_end = 5 * 3600, 28 * 3600
    source.deliver_events(
        make_click(1, day_start - 1), make_click(1, day_start), make_click(1, 86_400)
    )
    blacklist_df = after(
        job, source, make_click(1, day_end), make_click(1, day_end - 1)
    )
    assert collect_sorted_rows(blacklist_df) == [
        (1, 1, date(2025, 3, 9), 3, at(86_400), at(day_end), 2)
    ]
    assert collect_sorted_rows(job.passed.read(), "seq") == [(1,), (2,), (4,)]


def test_burst_fires_on_event_time_and_is_updated_or_retracted_by_late_rows(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, LOGIN_LOG)
    job = LoginFailBursts(source.stream(), output)
    failures = [attempt(user_id, second) for second in (-1, 1) for user_id in (1, 2)]
    assert after(job, source, *failures, attempt(3, 6.9)).isEmpty()
    assert collect_sorted_rows(
        after(job, source, attempt(4, 7)), "seq", "failures"
    ) == [(1, 2), (2, 2)]
    corrected_df = after(job, source, attempt(1, 0), attempt(2, 0, None))
    assert collect_sorted_rows(corrected_df) == [(1, 1, at(-1), at(1), 3)]
    job.finish()
    assert collect_sorted_rows(job.result(), "seq", "failures") == [(1, 3), (7, 2)]


def test_running_counts_are_readable_as_parquet_before_window_closes(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_LOG)
    job = RunningVisitors(source.stream(), output)
    for events, expected in [
        ([view(1, 0)], (1, 0)),
        ([view(1, 1), view(2, 2)], (2, 1)),
    ]:
        after(job, source, *events)
        assert collect_sorted_rows(
            spark.read.parquet(f"{output}/counts"), "uv", "repeat_visits"
        ) == [expected]


def test_late_event_merges_two_stored_sessions_across_midnight(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_LOG)
    job = VisitorSessions(source.stream(), output)
    assert after(job, source, view(1, -1800), view(1, 1800, "buy")).count() == 2
    assert collect_sorted_rows(after(job, source, view(1, 0))) == [
        (1, at(-1800), at(1800), 3, 2, 1)
    ]


def test_running_job_picks_up_new_files(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, APP_EVENTS)
    job = ChannelCounts(source.stream(), output)
    query = job.start(every=SECOND / 10)
    try:
        for expected_count in (1, 2):
            source.deliver_events(("device", "INSTALL", None, at(0)))
            query.processAllAvailable()
            assert (
                collect_sorted_rows(job.result(), "channel", "cnt")
                == [(None, expected_count)] * 720
            )
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_class", "settings", "columns", "expected"),
    [
        (DistinctEvents, {}, ["user_id"], [(1,), (2,), (7,), (8,), (9,)]),
        (HourlyTraffic, {}, ["pv", "uv"], [(3, 2), (3, 3)]),
        (LoginSpray, {"min_accounts": 1}, ["accounts"], [(2,), (2,), (3,), (3,)]),
    ],
)
def test_late_rows_are_processed_correctly_after_state_eviction(
    spark, tmp_path, output, job_class, settings, columns, expected
):
    table, make_event = (
        (LOGIN_LOG, attempt) if job_class is LoginSpray else (BEHAVIOR_LOG, view)
    )
    source = FileStreamSource(spark, tmp_path, table)
    ten_days = 10 * 86_400
    source.deliver_events(make_event(1, 0), make_event(7, ten_days))
    source.deliver_events(make_event(8, ten_days))
    source.deliver_events(make_event(1, 0), make_event(2, 0), make_event(9, ten_days))
    job = job_class(source.stream(), output, retention=HOUR, **settings)
    query = job.start()
    query.awaitTermination()
    assert count_evicted_state_rows(query) > 0
    assert collect_sorted_rows(job.result(), *columns) == expected


def test_skewed_transaction_is_spread_across_tasks_and_keeps_all_pairs(
    spark, tmp_path, output
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    orders = FileStreamSource(spark, tmp_path, ORDER_LOG)
    receipts = FileStreamSource(spark, tmp_path, RECEIPT_LOG)
    for _ in range(2):
        orders.deliver_events(*[(1, "pay", "same", at(-1))] * 100)
        receipts.deliver_events(*[("same", "card", at(0))] * 100)
    pairs_df = ReceiptMatches(orders.stream(), receipts.stream(), output).run_to_end()
    assert pairs_df.distinct().count() == pairs_df.count() == 200 * 200
    rows_per_task = (
        spark.read.parquet(f"{output}/matched").groupBy("_metadata.file_path").count()
    )
    assert max(collect_sorted_rows(rows_per_task, "count"))[0] < 200 * 200 / 5
