"""Test that arrival-ordered jobs give the same result regardless of file and batch boundaries."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from clicktide import cli
from clicktide.queries.catalog import all_queries, get_reference_sql
from clicktide.sources.tables import ACCESS_LOG, AD_CLICK_LOG, BEHAVIOR_LOG, LOGIN_LOG
from clicktide.streaming.arrival import ROWS_PER_BATCH
from clicktide.streaming.traffic import PageViewsAtClose
from tests.support import FileStreamSource, assert_matches_sql, at, collect_sorted_rows

COMMANDS = {
    "hot-urls-stream": (ACCESS_LOG, "hot_urls_revised_stream"),
    "page-views-stream": (BEHAVIOR_LOG, "page_views_at_close_stream"),
    "capped-clicks-stream": (AD_CLICK_LOG, "province_clicks_capped_stream"),
    "login-pairs-stream": (LOGIN_LOG, "login_fail_pairs_stream"),
    "login-arrivals-stream": (LOGIN_LOG, "login_fail_arrival_stream"),
}


def make_page_views(*seqs):
    return [(seq, 1, 1, 1, "pv", at(seq)) for seq in seqs]


@pytest.mark.parametrize("command", COMMANDS)
def test_backlog_of_unordered_overlapping_files_is_processed_in_seq_order(
    side_by_side, tmp_path_factory, odd_tables, command
):
    def check(spark, command):
        (table, query), data_dir = (
            COMMANDS[command],
            tmp_path_factory.getbasetemp() / command,
        )
        source = FileStreamSource(spark, data_dir, table)
        rows = odd_tables[table]
        for part in (rows[300:], rows[1:300:2], rows[0:300:2]):
            source.deliver(part)
        spark.conf.set(ROWS_PER_BATCH, len(rows) // 3 + 1)
        argv = [
            command,
            "--input",
            str(source.path),
            "--output",
            str(data_dir / "output"),
        ]
        result = cli.run(spark, cli.build_parser().parse_args(argv))
        assert (
            assert_matches_sql(
                result, str(data_dir), get_reference_sql(all_queries()[query])
            )
            > 0
        )
        assert json.loads((data_dir / "output/state/progress").read_text())["done"] > 1

    side_by_side(check)


def test_restart_during_backlog_replays_only_failed_batch(spark, tmp_path, output):
    spark = spark.newSession()
    spark.conf.set(ROWS_PER_BATCH, 2)
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_LOG)
    attempted_batch_ids = []
    source.deliver(make_page_views(*range(6)))

    class FailOnceJob(PageViewsAtClose):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            attempted_batch_ids.append(batch_id)
            if attempted_batch_ids == [0, 1]:
                raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        FailOnceJob(source.stream(), output).catch_up()
    assert collect_sorted_rows(
        FailOnceJob(source.stream(), output).run_to_end(), "pv"
    ) == [(6,)]
    assert attempted_batch_ids == [0, 1, 1, 2]


def test_out_of_order_seq_across_batches_fails_job(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, BEHAVIOR_LOG)
    source.deliver(make_page_views(1, 3))
    source.deliver(make_page_views(2, 4))
    with pytest.raises(StreamingQueryException, match="seq 2 came after seq 3"):
        PageViewsAtClose(source.stream(), output).catch_up()
