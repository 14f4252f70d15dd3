"""Test report queries on small synthetic datasets against manually computed expected rows."""

from datetime import date

import pytest

from clicktide.queries.catalog import all_queries
from clicktide.sources.tables import (
    AD_CLICK_LOG,
    APP_EVENTS,
    BEHAVIOR_LOG,
    BEHAVIOR_TOPIC,
    LOGIN_LOG,
    LOGIN_REVIEWS,
    OFFSET_COMMITS,
    ORDER_LOG,
    RECEIPT_LOG,
)
from tests.support import (
    assert_same_rows,
    at,
    add_sequence_numbers,
    collect_sorted_rows,
    write_tables,
)

SECONDS_PER_DAY = 86_400
TODAY = date(2025, 3, 9)
TOMORROW = date(2025, 3, 10)
OTHER_SOURCES = (
    "behavior_log access_log app_events ad_click_log order_log receipt_log".split()
)
USER_JOURNEYS = ["pv fav cart buy", "pv buy cart", "cart pv buy", "cart"]


def make_behavior_event(user_id, second, item_id=1, behavior="pv", category_id=1):
    return (user_id, item_id, category_id, behavior, at(second))


def make_click(user_id, second, ad_id=1, province="north"):
    return (user_id, ad_id, province, "town", at(second))


def login(second, outcome="fail", ip="192.0.2.1"):
    return (1, ip, outcome, at(second))


def create(order_id, second):
    return (order_id, "create", "", at(second))


def make_payment(order_id, second, tx_id="t"):
    return (order_id, "pay", tx_id, at(second))


def ends(first_end, last_end, slide_seconds=300):
    return [at(second) for second in range(first_end, last_end + 1, slide_seconds)]


# These two user IDs collide: their decimal strings hash to the same index in a 2^29-bit bitmap.
TWIN, OTHER_TWIN = 309_315_316, 740_293_198
COLLIDING_USER_VIEWS = {
    BEHAVIOR_LOG: [
        make_behavior_event(TWIN, 9),
        make_behavior_event(OTHER_TWIN, 0),
        make_behavior_event(5, 1),
        make_behavior_event(OTHER_TWIN, 3600),
    ]
}
APP_EVENT_TABLES = {
    APP_EVENTS: [
        ("a", "uninstall", "mail", at(0)),
        ("a", "UNINSTALL", "mail", at(0)),
        ("a", None, "mail", at(0)),
        (None, "INSTALL", None, at(4.999)),
    ]
}
APP_WINDOWS = [
    (at(window_end - 3600), at(window_end)) for window_end in range(5, 3601, 5)
]
EXPECTED_CHANNEL_COUNTS = [
    (*window, channel, 1) for window in APP_WINDOWS for channel in ("mail", None)
]
EXPECTED_TOTAL_COUNTS = [(*window, "total", 2) for window in APP_WINDOWS]

CASES = {
    "ad_fraud_impact": (
        {
            AD_CLICK_LOG: [make_click(1, 0)] * 100
            + [make_click(2, SECONDS_PER_DAY - 1)] * 102
            + [make_click(2, SECONDS_PER_DAY)]
        },
        [(1, TODAY, 202, 2, 200, 2, 1), (1, TOMORROW, 1, 1, 1, 0, 0)],
    ),
    "top_ads_by_province": (
        {
            AD_CLICK_LOG: [make_click(1, 0, 9, None)] * 100
            + [make_click(1, 3599, ad_id) for ad_id in (9, 9, 4, 3, 2, 5, 5)]
        },
        [
            (at(3600), None, 1, 9, 100),
            (at(3600), "north", 1, 5, 2),
            (at(3600), "north", 2, 2, 1),
            (at(3600), "north", 3, 3, 1),
        ],
    ),
    "ad_click_attribution": (
        {
            AD_CLICK_LOG: [make_click(1, 0)] * 100
            + [make_click(1, 0, 2), make_click(1, 50)],
            BEHAVIOR_LOG: [
                make_behavior_event(1, second, 7, "buy")
                for second in (-1, 0, SECONDS_PER_DAY, SECONDS_PER_DAY + 1)
            ],
        },
        [
            (1, 1, 7, at(-1), None, None),
            (2, 1, 7, at(0), 2, at(0)),
            (3, 1, 7, at(SECONDS_PER_DAY), 2, at(0)),
            (4, 1, 7, at(SECONDS_PER_DAY + 1), None, None),
        ],
    ),
    "feed_lateness_profile": (
        {
            LOGIN_LOG: [
                *map(login, (100, 100, 99, 94, 40, 39.9995)),
                (1, None, None, None),
            ]
        },
        [("login_log", 7, 1, 4, 3, 2, 1, 60_000)]
        + [(source, 0, 0, 0, 0, 0, 0, 0) for source in OTHER_SOURCES],
    ),
    "labelled_alert_feed": (
        {
            LOGIN_LOG: [login(1), login(0), login(3)],
            AD_CLICK_LOG: [make_click(2, second) for second in range(102)],
            ORDER_LOG: [
                create(3, 0),
                make_payment(3, 900),
                create(4, 0),
                make_payment(4, 899),
            ],
        },
        [
            ("login_fail", 1, 1, at(1)),
            ("click_flood", 101, 2, at(100)),
            ("order_timeout", 1, 3, at(0)),
        ],
    ),
    "hot_items_by_category": (
        {
            BEHAVIOR_LOG: [
                make_behavior_event(1, 0, item_id) for item_id in (4, 4, 3, 2, 1)
            ]
            + [
                make_behavior_event(1, 299, 4, category_id=2),
                make_behavior_event(1, 0, 5, category_id=None),
            ]
        },
        [
            (window_end, *ranked_item)
            for window_end in ends(300, 3600)
            for ranked_item in [(1, 1, 4, 2), (1, 2, 1, 1), (1, 3, 2, 1), (2, 1, 4, 1)]
        ],
    ),
    "hot_items_without_flooders": (
        {
            AD_CLICK_LOG: [make_click(1, SECONDS_PER_DAY - 1), make_click(3, -1)] * 101
            + [make_click(2, 0)] * 100,
            BEHAVIOR_LOG: [
                make_behavior_event(1, 0, 7),
                make_behavior_event(1, 0, 8),
                make_behavior_event(2, 0, 8),
                make_behavior_event(3, 0, 8),
                make_behavior_event(None, 0, 9),
            ],
        },
        [
            (window_end, *ranked_item)
            for window_end in ends(300, 3600)
            for ranked_item in [(1, 8, 2, 1), (2, 9, 1, 0)]
        ],
    ),
    "hot_item_streaks": (
        {
            BEHAVIOR_LOG: [
                make_behavior_event(1, 0),
                make_behavior_event(1, 3600),
                make_behavior_event(1, 3601),
                make_behavior_event(1, 7500),
                make_behavior_event(1, 0, 2),
            ]
        },
        [
            (1, at(300), at(7200), 24, 1, 2),
            (1, at(7800), at(11_100), 12, 1, 1),
            (2, at(300), at(3600), 12, 2, 1),
        ],
    ),
    "rising_items": (
        {
            BEHAVIOR_LOG: [make_behavior_event(1, 3599), make_behavior_event(1, 3600)]
            * 5
            + [make_behavior_event(1, second, 2) for second in (0, 3600, 3600, 10_800)]
        },
        [
            (at(3600), 1, 1, 5, 0, 5),
            (at(3600), 2, 2, 1, 0, 1),
            (at(7200), 1, 2, 2, 1, 1),
            (at(14_400), 1, 2, 1, 0, 1),
        ],
    ),
    "mean_event_time": (
        {
            BEHAVIOR_LOG: [
                make_behavior_event(1, 0.9),
                make_behavior_event(1, 1.9),
                make_behavior_event(1, 50, behavior="buy"),
            ]
        },
        [(1, 2, at(0.5).timestamp())],
    ),
    "visitor_retention": (
        {
            BEHAVIOR_LOG: [
                make_behavior_event(1, SECONDS_PER_DAY),
                make_behavior_event(1, SECONDS_PER_DAY - 1),
                make_behavior_event(2, 0),
                make_behavior_event(3, 0, 1, "fav"),
                make_behavior_event(3, SECONDS_PER_DAY),
            ]
        },
        [
            (TODAY, TODAY, 2, 2, 1.0),
            (TODAY, TOMORROW, 1, 2, 0.5),
            (TOMORROW, TOMORROW, 1, 1, 1.0),
        ],
    ),
    "purchase_funnel": (
        {
            BEHAVIOR_LOG: [
                make_behavior_event(user_id, 0, behavior=step)
                for user_id, journey in enumerate(USER_JOURNEYS)
                for step in journey.split()
            ]
        },
        [(1, 3, 2, 1)],
    ),
    "login_takeover_suspects": (
        {
            LOGIN_LOG: [login(0), login(500), login(900), login(901, "success")]
            + [login(902), login(903), login(904, "success")]
            + [
                login(905),
                login(906, None),
                login(907),
                login(908, "success", "192.0.2.2"),
            ]
        },
        [(4, 1, "192.0.2.1", at(901), 3, at(0))],
    ),
    "login_rule_quality": (
        {
            LOGIN_LOG: [login(0), login(1), login(3), login(9, "success")],
            LOGIN_REVIEWS: [(login_seq, "attack", None) for login_seq in (1, 2, 3, 77)]
            + [(2, "unsure", None), (3, "owner", None)],
        },
        [
            ("fail_pair", 1, 1, 0, 1, 1.0, 0.5),
            ("fail_pair_arrival", 2, 1, 1, 1, 0.5, 0.5),
            ("takeover", 1, 0, 0, 0, None, None),
        ],
    ),
    "consumer_group_lag": (
        {
            BEHAVIOR_TOPIC: [
                (0, at(0), None),
                (1, at(0), ""),
                (0, at(1), None),
                (0, at(2.5009), ""),
            ],
            OFFSET_COMMITS: [("g", 0, 9, None), ("g", 0, 2, None), ("g", 7, 0, None)],
        },
        [("g", 0, 2, 4, 2, at(1), 1500), ("g", 1, None, 2, 0, None, 0)],
    ),
    "channel_conversion": (
        {
            APP_EVENTS: [
                ("a", "INSTALL", "store", at(1)),
                ("a", "DOWNLOAD", "mail", at(0)),
                ("a", "uninstall", "mail", at(2)),
                ("b", "INSTALL", "mail", at(0)),
                ("b", "UNINSTALL", "mail", at(0)),
                ("c", "PURCHASE", None, at(0)),
            ]
        },
        [("mail", 2, 2, 0, 1), (None, 1, 0, 1, 0)],
    ),
    "order_payment_hourly": (
        {
            ORDER_LOG: [
                create(1, 10),
                make_payment(1, 0),
                create(2, 0),
                make_payment(2, 900),
            ]
            + [create(3, 3600), make_payment(4, 0)]
        },
        [(at(3600), 2, 1, 1, 0, 450.0), (at(7200), 1, 0, 0, 1, None)],
    ),
    "open_order_backlog": (
        {
            ORDER_LOG: [
                create(1, 0),
                create(2, 1),
                make_payment(2, 120),
                create(3, 60),
                make_payment(3, 60),
            ]
        },
        [(at(0), 1), (at(60), 2)] + [(minute, 1) for minute in ends(120, 840, 60)],
    ),
    "receipt_band_report": (
        {
            ORDER_LOG: [make_payment(1, 100, tx_id) for tx_id in "abcde"],
            RECEIPT_LOG: [
                (tx_id, None, at(100 + lag))
                for tx_id, lag in zip("abcdeef", (-5, 3, 4, 5, 6, 0, 0))
            ],
        },
        [(None, TODAY, 6, 5, 2, 3)],
    ),
    "double_payments": (
        {
            ORDER_LOG: [
                make_payment(1, 5, "a"),
                make_payment(1, 0, "a"),
                make_payment(1, 1, "a "),
                make_payment(2, 2, "a"),
            ]
            + [make_payment(3, 0)] * 2
        },
        [(1, "a", 2, 2, at(0)), (1, "a ", 2, 1, at(1)), (2, "a", 1, 2, at(2))],
    ),
    "order_settlement_ledger": (
        {
            ORDER_LOG: [
                create(1, 0),
                create(2, 0),
                make_payment(2, 900),
                make_payment(3, 899),
                create(4, 0),
                make_payment(4, 1, ""),
            ],
            RECEIPT_LOG: [("t", "card", at(905)), ("t", "card", at(0))],
        },
        [
            (1, at(0), None, None, "timeout", None, "not_due"),
            (2, at(0), at(900), "t", "paid_late", at(0), "timely"),
            (3, None, at(899), "t", "create_not_found", at(0), "off_time"),
            (4, at(0), at(1), None, "paid", None, "missing"),
        ],
    ),
    "sliding_unique_visitors": (
        {
            BEHAVIOR_LOG: [
                make_behavior_event(1, 0),
                make_behavior_event(2, 299),
                make_behavior_event(1, 300),
                make_behavior_event(None, 0),
            ]
        },
        [
            (at(300), 2, 2),
            *[(window_end, 3, 2) for window_end in ends(600, 3600)],
            (at(3900), 1, 1),
        ],
    ),
    "unique_visitors_bitmap": (
        COLLIDING_USER_VIEWS,
        [
            row
            for bits in (12, 20, 29)
            for row in [(at(3600), bits, 3, 2), (at(7200), bits, 1, 1)]
        ],
    ),
    "running_visitors": (
        COLLIDING_USER_VIEWS,
        [(1, at(3600), TWIN, 1), (3, at(3600), 5, 2), (4, at(7200), OTHER_TWIN, 1)],
    ),
    "repeat_visits": (COLLIDING_USER_VIEWS, [(2, at(3600), OTHER_TWIN, at(0))]),
    "channel_counts": (APP_EVENT_TABLES, EXPECTED_CHANNEL_COUNTS),
    "channel_counts_stream": (APP_EVENT_TABLES, EXPECTED_CHANNEL_COUNTS),
    "total_counts": (APP_EVENT_TABLES, EXPECTED_TOTAL_COUNTS),
    "total_counts_stream": (APP_EVENT_TABLES, EXPECTED_TOTAL_COUNTS),
}


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(side_by_side, tmp_path_factory, odd_tables, name):
    def check_report(spark, name):
        (input_rows, expected_rows), data_dir = (
            CASES[name],
            tmp_path_factory.getbasetemp() / name,
        )
        data_dir.mkdir()
        tables = write_tables(
            data_dir,
            {
                table: add_sequence_numbers(input_rows.get(table, []))
                for table in odd_tables
            },
        )
        assert_same_rows(
            collect_sorted_rows(all_queries()[name](spark, tables)), expected_rows
        )

    side_by_side(check_report)
