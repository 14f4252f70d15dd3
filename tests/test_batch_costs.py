"""Test that a small batch neither rewrites a large stored result nor leaks temporary tables."""

from pathlib import Path

from clicktide import storage
from clicktide.jobs import loads
from clicktide.sources.tables import (
    ACCESS_LOG,
    BEHAVIOR_LOG,
    BEHAVIOR_TOPIC,
    LOGIN_LOG,
    ORDER_LOG,
)
from clicktide.sources.topic import EARLIEST, Subscription
from clicktide.streaming.items import HotItems
from clicktide.streaming.logins import LoginFailArrivals
from clicktide.streaming.pages import HotUrls
from clicktide.streaming.traffic import RunningVisitors
from tests.support import (
    FileStreamSource,
    at,
    feed,
    get_parquet_mtimes,
    collect_sorted_rows,
)


def make_request(url, second):
    # A synthetic request from an IP address reserved for documentation.
    return ("192.0.2.1", "-", "GET", url, at(second))


def get_rewritten_partitions(output, mtimes_before) -> list[str]:
    changed = mtimes_before.items() - get_parquet_mtimes(output).items()
    return sorted(
        partition_dir.parent.name
        for partition_dir in {path.parent for path, _ in changed}
    )


def test_single_request_reranks_only_affected_windows(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, ACCESS_LOG)
    job = HotUrls(source.stream(), output, top=1)
    source.deliver_events(
        *[make_request(f"/{second}", second) for second in range(0, 40_000, 50)]
    )
    job.catch_up()
    mtimes_before = get_parquet_mtimes(output)
    source.deliver_events(make_request("/39950", 39_950))
    job.catch_up()
    assert get_rewritten_partitions(output, mtimes_before) == ["rankings", "reports"]
    assert job.board.counts.read_with_batches().filter("batch = 1").count() == 1
    updated_df = job.board.reports.read_with_batches().filter("last_batch = 1")
    assert [
        text.split("\n")[1] for (text,) in collect_sorted_rows(updated_df, "report")
    ] == ["No1: url=/39950 views=2"] * 120


def test_single_view_reranks_twelve_windows_and_cleans_up_checkpoints(
    spark, tmp_path, output
):
    spark = spark.newSession()
    checkpoint_dir = Path(tmp_path, "scratch")
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(storage.CHECKPOINT_DIR, str(checkpoint_dir))
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_TOPIC)
    source.deliver([(n, 0, at(0), f"1,{n % 7},1,pv,{n * 1000}") for n in range(2000)])
    job = HotItems(spark, Subscription(stored=str(source.path), start=EARLIEST), output)
    job.catch_up()
    mtimes_before = get_parquet_mtimes(output)
    for batch_id in (1, 2):
        source.deliver([(batch_id, 1, at(0), "1,9,1,pv,5000")])
        job.catch_up()
        updated_df = job.board.reports.read_with_batches().filter(
            f"last_batch = {batch_id}"
        )
        assert updated_df.count() == 12
        assert not list(checkpoint_dir.iterdir())
    assert get_rewritten_partitions(output, mtimes_before) == ["rankings", "reports"]


def test_order_load_writes_only_affected_orders(spark, output):
    create_events_df = feed(
        spark, ORDER_LOG, [(n, "create", "", at(n)) for n in range(1000)]
    )
    loads.merge_order_status(create_events_df, output, load=1)
    mtimes_before = get_parquet_mtimes(output)
    merged_df = loads.merge_order_status(
        feed(spark, ORDER_LOG, [(7, "pay", "t", at(9))]), output, load=2
    )
    assert collect_sorted_rows(merged_df.groupBy("status").count()) == [
        ("paid", 1),
        ("timeout", 999),
    ]
    assert mtimes_before and not get_rewritten_partitions(output, mtimes_before)
    assert spark.read.parquet(f"{output}/orders/batch=2").count() == 1


def test_login_batch_writes_only_affected_accounts(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, LOGIN_LOG)
    source.deliver_events(*[(user_id, None, "fail", at(0)) for user_id in range(100)])
    source.deliver_events((7, None, "success", at(1)), (500, None, "success", at(1)))
    job = LoginFailArrivals(source.stream(), output)
    job.catch_up()
    changes_df = job.last_failures.read_with_batches().filter("batch = 1")
    assert collect_sorted_rows(changes_df, "user_id", "retracted") == [(7, True)]


def test_visitor_state_is_bounded_by_bitmap_size(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_LOG)
    source.deliver_events(*[(user_id, 1, 1, "pv", at(0)) for user_id in range(20_000)])
    job = RunningVisitors(source.stream(), output, bits=8)
    assert collect_sorted_rows(job.run_to_end(), "uv") == [(256,)]
    assert collect_sorted_rows(job.bitmap.read(), "word", "bits") == [
        (word, -1) for word in range(4)
    ]
