"""Test that streaming jobs match their reference SQL across batches, restarts and failures.

Each job receives its input in four batches. It is signaled end of input after the first, fails
after writing the second but before Spark has committed it, and is then restarted.
"""

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.queries.ads import SHOP_ZONE
from clicktide.queries.catalog import all_queries, get_reference_sql
from clicktide.queries.feeds import WHOLE_TOPIC_EVENTS_SQL
from clicktide.sources.tables import (
    ACCESS_LOG,
    AD_CLICK_LOG,
    APP_EVENTS,
    BEHAVIOR_LOG,
    BEHAVIOR_TOPIC,
    LOGIN_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
)
from clicktide.sources.topic import EARLIEST, Subscription
from clicktide.streaming.ads import (
    AdReach,
    CappedProvinceClicks,
    ClickBlacklist,
    ProvinceClicks,
)
from clicktide.streaming.items import HotItems
from clicktide.streaming.logins import (
    LoginFailArrivals,
    LoginFailBursts,
    LoginFailPairs,
    LoginSpray,
)
from clicktide.streaming.marketing import ChannelCounts, TotalCounts
from clicktide.streaming.orders import OrderStatus, OrderTimeouts
from clicktide.streaming.pages import HotUrls
from clicktide.streaming.payments import ReceiptMatches, Reconciliation
from clicktide.streaming.sessions import VisitorSessions
from clicktide.streaming.topics import TopicLanding, TopicTail
from clicktide.streaming.traffic import (
    DistinctEvents,
    HourlyTraffic,
    PageViewsAtClose,
    RunningVisitors,
)
from tests.support import FileStreamSource, assert_matches_sql

SQL_BY_QUERY = {name: get_reference_sql(query) for name, query in all_queries().items()}
# The sketch estimate is exact at this low user cardinality.
SQL_BY_QUERY["exact_reach"] = f"""
    SELECT ad_id, event_day, total_clicks, users AS reach_estimate
    FROM ({SQL_BY_QUERY["ad_fraud_impact"]})"""
SQL_BY_QUERY["whole_topic"] = WHOLE_TOPIC_EVENTS_SQL

# (job class, input tables, reference query for the result, reference queries for side outputs)
CASES = [
    (TopicLanding, [BEHAVIOR_TOPIC], "topic_landing_stream", {}),
    (TopicTail, [BEHAVIOR_TOPIC], "whole_topic", {}),
    (HotItems, [BEHAVIOR_TOPIC], "hot_items_topic_stream", {}),
    (
        HotUrls,
        [ACCESS_LOG],
        "hot_urls_revised",
        {"window_counts": "counts_with_lateness", "late": "late_events"},
    ),
    (DistinctEvents, [BEHAVIOR_LOG], "dedupe_behavior_stream", {}),
    (HourlyTraffic, [BEHAVIOR_LOG], "traffic_hourly_stream", {}),
    (PageViewsAtClose, [BEHAVIOR_LOG], "page_views_at_close_stream", {}),
    (
        RunningVisitors,
        [BEHAVIOR_LOG],
        "running_visitors_stream",
        {"duplicates": "repeat_visits"},
    ),
    (VisitorSessions, [BEHAVIOR_LOG], "visitor_sessions_stream", {}),
    (ChannelCounts, [APP_EVENTS], "channel_counts", {}),
    (TotalCounts, [APP_EVENTS], "total_counts", {}),
    (
        CappedProvinceClicks,
        [AD_CLICK_LOG],
        "province_clicks_capped",
        {"blacklist": "blacklist_warnings"},
    ),
    (ProvinceClicks, [AD_CLICK_LOG], "province_clicks", {}),
    (ClickBlacklist, [AD_CLICK_LOG], "click_blacklist_stream", {}),
    (AdReach, [AD_CLICK_LOG], "exact_reach", {}),
    (LoginFailPairs, [LOGIN_LOG], "login_fail_pairs_stream", {}),
    (LoginFailArrivals, [LOGIN_LOG], "login_fail_arrival_stream", {}),
    (LoginFailBursts, [LOGIN_LOG], "login_fail_bursts", {}),
    (LoginSpray, [LOGIN_LOG], "login_spray_stream", {}),
    (OrderStatus, [ORDER_LOG], "order_status", {}),
    (OrderTimeouts, [ORDER_LOG], "order_pay_timeout", {}),
    (Reconciliation, [ORDER_LOG, RECEIPT_LOG], "reconcile", {}),
    (ReceiptMatches, [ORDER_LOG, RECEIPT_LOG], "interval_match", {}),
]

# Batch boundaries for a job's first and second input, chosen so that each leads the other in turn.
BATCH_SPLIT_FRACTIONS = [(0, 0.2, 0.45, 0.7, 1), (0, 0.4, 0.42, 0.5, 1)]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_result_matches_sql_across_batches_restarts_and_failures(
    side_by_side, tmp_path_factory, odd_tables, case
):
    root = tmp_path_factory.getbasetemp()
    side_by_side(
        lambda spark, case: replay_and_verify(
            spark, root / case[0].__name__, odd_tables, *case
        )
    )


def replay_and_verify(
    spark, work_dir, rows_by_table, job_class, tables, query_name, side_outputs
):
    output = str(work_dir / "output")
    sources = [FileStreamSource(spark, work_dir, table) for table in tables]

    def write_batch(index):
        for source, fractions in zip(sources, BATCH_SPLIT_FRACTIONS):
            rows = rows_by_table[source.table]
            source.deliver(
                rows[
                    int(fractions[index] * len(rows)) : int(
                        fractions[index + 1] * len(rows)
                    )
                ]
            )

    def create_job():
        if tables == [BEHAVIOR_TOPIC]:
            subscription = Subscription(stored=str(sources[0].path), start=EARLIEST)
            return job_class(spark, subscription, output)
        settings = {"zone": SHOP_ZONE} if job_class is ClickBlacklist else {}
        return job_class(*(source.stream() for source in sources), output, **settings)

    write_batch(0)
    create_job().run_to_end()

    write_batch(1)
    failing_job = create_job()
    original_process = failing_job.process

    def write_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    failing_job.process = write_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up()

    write_batch(2)
    write_batch(3)
    job = create_job()
    assert (
        assert_matches_sql(job.run_to_end(), str(work_dir), SQL_BY_QUERY[query_name])
        > 0
    )
    for attr_name, side_query_name in side_outputs.items():
        table = getattr(job, attr_name)
        side_output_df = table() if callable(table) else table.read()
        assert (
            assert_matches_sql(
                side_output_df, str(work_dir), SQL_BY_QUERY[side_query_name]
            )
            > 0
        )
