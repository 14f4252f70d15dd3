"""Boundary tests for each threshold, checked by hand. All addresses and IDs are synthetic."""

from calendar import monthrange
from collections import Counter
from datetime import UTC, datetime
from itertools import product

from clicktide.functions.time import MINUTE, SECOND
from clicktide.operators.lateness import LatenessPolicy
from clicktide.operators.windows import Sliding
from clicktide.plans import ads, items, journeys, logins, orders, pages, payments
from clicktide.sources.formats import ACCESS, BEHAVIOR
from clicktide.sources.tables import (
    ACCESS_LOG,
    AD_CLICK_LOG,
    BEHAVIOR_LOG,
    LOGIN_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
)
from tests.support import at, feed, make_df, add_sequence_numbers, collect_sorted_rows


def failures(spark, *seconds):
    return feed(
        spark, LOGIN_LOG, [(1, "192.0.2.1", "fail", at(second)) for second in seconds]
    )


def requests(spark, *visits):
    return feed(
        spark, ACCESS_LOG, [("192.0.2.1", "-", "GET", url, at(s)) for url, s in visits]
    )


def get_parse_statuses(spark, line_format, lines):
    df = make_df(spark, "seq long, line string", add_sequence_numbers(zip(lines)))
    reasons = dict(collect_sorted_rows(line_format.rejected(df), "seq", "reason"))
    return [reasons.get(seq, "ok") for seq in range(1, len(lines) + 1)]


def test_behavior_parser_reports_first_rejection_reason(spark):
    # Intentionally malformed lines.
    status_by_line = {
        "+7,007,-2,pv,17,extra": "ok",
        "7,1,2,,9999999999": "ok",
        "": "too_few_fields",
        "x,1,2,pv": "too_few_fields",
        " 7,1,2,pv,x": "bad_id",
        "7,1,2147483648,pv,17": "bad_id",
        "7,1,2,pv,17\n": "bad_time",
        "7,1,2,pv,1741478400000": "bad_time",
    }
    assert get_parse_statuses(spark, BEHAVIOR, status_by_line) == list(
        status_by_line.values()
    )


def test_access_parser_requires_valid_timestamp_and_url(spark):
    # Intentionally malformed lines.
    status_by_line = {
        "a - - 29/02/2024:23:59:59 +0800 GET / 200": "ok",
        "a - - 29/02/2025:23:59:59 +0000 GET /": "bad_time",
        "a  - - 01/02/2025:23:59:59 +0000 GET /": "bad_time",
        "a - - junk +0000 GET ": "too_few_fields",
    }
    assert get_parse_statuses(spark, ACCESS, status_by_line) == list(
        status_by_line.values()
    )


def test_accepts_only_ids_within_int64_range(spark):
    magnitudes = {
        2**63 + step * 10**power for step in (-1, 0, 1) for power in range(19)
    }
    ids = sorted(sign * number for number in magnitudes for sign in (-1, 1))
    lines_df = make_df(
        spark, "line string", [(f"{number:+025},1,1,pv,1",) for number in ids]
    )
    expected = [(number,) for number in ids if -(2**63) <= number < 2**63]
    assert collect_sorted_rows(BEHAVIOR.accepted(lines_df), "user_id") == expected


def test_access_parser_accepts_only_valid_calendar_dates(spark):
    dates = {(year, 2, 29) for year in range(2500)} | set(
        product([2025], range(14), range(33))
    )
    lines = [(f"a - - {d:02}/{m:02}/{y:04}:23:59:59 - GET /",) for y, m, d in dates]
    expected = [
        (datetime(year, month, day, 23, 59, 59, tzinfo=UTC),)
        for year, month, day in sorted(dates)
        if year and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
    ]
    assert (
        collect_sorted_rows(ACCESS.accepted(make_df(spark, "line string", lines)), "ts")
        == expected
    )


def test_hot_items_excludes_window_end_and_breaks_ties_by_lowest_item_id(spark):
    views = [
        (1, item, 1, "pv", at(s))
        for item, s in [(9, 0), (4, 299), (7, 1), (7, 2), (2, 300)]
    ]
    reports = collect_sorted_rows(
        items.item_reports(items.hot_items(feed(spark, BEHAVIOR_LOG, views), top=2))
    )
    assert (
        reports[0][1]
        == "2025-03-09 00:05:00.0\nNo1: item=7 views=2\nNo2: item=4 views=1"
    )
    assert reports[-1] == (at(3900), "2025-03-09 01:05:00.0\nNo1: item=2 views=1")


def test_page_filter_drops_only_urls_with_static_asset_suffix(spark):
    urls = ["/a.css", "/x?f=a.png", "/a.css?v=1", "/a.PNG", "/a.jpg", "/js"]
    filtered_df = pages.filter_page_requests(
        requests(spark, *((url, 0) for url in urls))
    )
    assert {url for (url,) in collect_sorted_rows(filtered_df, "url")} == set(urls[2:])


def test_request_is_late_exactly_when_its_last_window_expires(spark):
    watermarked_df = pages.with_request_watermark(
        requests(spark, ("/a.js", 661), ("/", 4), ("/", 5))
    )
    assert collect_sorted_rows(pages.late_requests(watermarked_df), "seq") == [(2,)]
    assert collect_sorted_rows(pages.accepted_counts(watermarked_df)) == [
        (at(605), "/", 1, 1)
    ]


def test_leaderboard_versions_include_every_revision(spark, odd_tables):
    window = Sliding(MINUTE, 20 * SECOND)
    lateness = LatenessPolicy(SECOND, 2 * MINUTE)
    access_log_df = make_df(spark, ACCESS_LOG.schema, odd_tables[ACCESS_LOG])
    watermarked_df = pages.with_request_watermark(access_log_df, lateness)

    arrivals_by_window = {}
    for _, url, ts, watermark in collect_sorted_rows(
        watermarked_df, "seq", "url", "ts", "watermark_ts"
    ):
        for step in range(1, window.panes + 1):
            window_end = at(0) + ((ts - at(0)) // window.slide + step) * window.slide
            if watermark is None or watermark < window_end + lateness.allowed:
                trigger_ts = (
                    watermark.replace(microsecond=0)
                    if watermark and watermark >= window_end
                    else None
                )
                arrivals_by_window.setdefault(window_end, {}).setdefault(
                    trigger_ts, []
                ).append(url)
    expected = []
    for window_end, urls_by_trigger in arrivals_by_window.items():
        counts, versions = Counter(), []
        for trigger_ts, urls in urls_by_trigger.items():
            counts.update(urls)
            leaderboard = sorted(
                counts.items(), key=lambda entry: (-entry[1], entry[0])
            )[:2]
            if versions[-1:] != [leaderboard]:
                versions.append(leaderboard)
                expected += [
                    (window_end, len(versions), trigger_ts, rank, *e)
                    for rank, e in enumerate(leaderboard, 1)
                ]

    assert max(row[1] for row in expected) > 2
    assert collect_sorted_rows(
        pages.leaderboard_versions(watermarked_df, window, lateness, top=2)
    ) == sorted(expected)


def test_fail_pairs_differ_between_event_time_and_arrival_order(spark):
    attempts_df = failures(spark, 2, 3, 7, 9, 1)
    ts_columns = ("first_fail_ts", "last_fail_ts")
    assert collect_sorted_rows(logins.fail_pairs(attempts_df), *ts_columns) == [
        (at(1), at(2)),
        (at(2), at(3)),
    ]
    by_arrival = collect_sorted_rows(
        logins.fail_pairs_by_arrival(attempts_df), *ts_columns
    )
    assert by_arrival == [(at(2), at(3)), (at(7), at(9)), (at(9), at(1))]


def test_fail_bursts_have_inclusive_bounds_and_span_time_buckets(spark):
    bursts_df = logins.fail_bursts(failures(spark, -1, -1, 1, 3.000001))
    assert collect_sorted_rows(bursts_df, "seq", "last_fail_ts", "failures") == [
        (1, at(1), 3),
        (2, at(1), 3),
    ]


def test_click_cap_warns_on_click_101_and_resets_at_midnight(spark):
    clicks = [(1, 1, "north", "town", at(-1))] * 100 + [
        (1, 1, "north", "town", at(0))
    ] * 102
    clicks_df = feed(spark, AD_CLICK_LOG, [*clicks, (1, 2, None, None, at(0))])
    assert collect_sorted_rows(
        ads.blacklist_warnings(clicks_df), "event_day", "seq"
    ) == [(at(0).date(), 201)]
    assert {
        seq for (seq,) in collect_sorted_rows(ads.cap_clicks(clicks_df), "seq")
    } == {*range(1, 201), 203}


def test_payment_at_deadline_is_late(spark):
    events = [(1, "create", 0), (1, "pay", 899), (2, "create", 0), (2, "pay", 900)]
    events += [(3, "pay", 5), (3, "create", 5), (4, "pay", 0), (5, "create", 0)]
    orders_df = feed(
        spark,
        ORDER_LOG,
        [
            (order_id, event_type, "", at(second))
            for order_id, event_type, second in events
        ],
    )
    assert dict(
        collect_sorted_rows(orders.pay_timeouts(orders_df), "order_id", "status")
    ) == {
        1: "paid",
        2: "timeout",
        3: "timeout",
        5: "timeout",
    }
    expected_statuses = ["paid", "paid_late", "paid", "create_not_found", "timeout"]
    assert collect_sorted_rows(
        orders.order_status(orders_df), "order_id", "status"
    ) == list(enumerate(expected_statuses, 1))
    assert collect_sorted_rows(
        orders.order_status(orders_df, 75 * MINUTE), "order_id", "status"
    )[1] == (2, "paid")


def test_interval_match_and_reconcile_use_mirrored_time_bounds(spark):
    lags = range(-6, 7)
    payments_df = feed(
        spark, ORDER_LOG, [(lag, "pay", f"t{lag}", at(0)) for lag in lags]
    )
    receipts_df = feed(
        spark, RECEIPT_LOG, [(f"t{lag}", "card", at(lag)) for lag in lags]
    )
    joined_df = payments.interval_match(payments_df, receipts_df)
    assert collect_sorted_rows(joined_df, "order_id") == list(zip(range(-5, 4)))
    matched_df = payments.reconcile(payments_df, receipts_df).filter(
        "status = 'matched'"
    )
    assert collect_sorted_rows(matched_df, "order_id") == list(zip(range(-3, 6)))


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark):
    events_df = feed(
        spark, BEHAVIOR_LOG, [(1, 1, 1, "pv", at(s)) for s in (-900, 900, 2700.000001)]
    )
    sessions_df = journeys.merge_sessions(journeys.build_partial_sessions(events_df))
    assert collect_sorted_rows(sessions_df, "session_start", "views") == [
        (at(-900), 2),
        (at(2700.000001), 1),
    ]
