"""Test reconciliation of raw text streams: batch contents, execution cost and malformed lines.

All lines, including the corrupted ones, are synthetic test data.
"""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.session import configured
from clicktide.sources.formats import ORDER, RECEIPT
from clicktide.sources.tables import LANDED_LINES
from clicktide.sources.text import stream_restored_lines, stream_lines
from clicktide.streaming.payments import Reconciliation
from clicktide.streaming.text import TextParsingJob
from tests.support import add_sequence_numbers, collect_sorted_rows, write_tables

SOURCES = (ORDER, RECEIPT)


@pytest.fixture
def job_after(spark, tmp_path, output):
    def write_files_and_create_job(file_name, orders, receipts):
        for source, lines in zip(SOURCES, (orders, receipts)):
            (tmp_path / source.feed).mkdir(exist_ok=True)
            (tmp_path / source.feed / file_name).write_text(
                "".join(f"{line}\n" for line in lines)
            )
        streams = {
            source: stream_lines(spark, str(tmp_path / source.feed))
            for source in SOURCES
        }
        return TextParsingJob(Reconciliation, streams, output)

    return write_files_and_create_job


def count_spark_jobs(spark, job) -> int:
    query = job.start()
    query.awaitTermination()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))


def test_batch_retains_raw_text_only_for_malformed_lines(job_after):
    job = job_after("a", ["1,pay,t,100", "junk"], ["t,card,101"])
    batch_rows = []
    job.process = lambda batch_df, _: batch_rows.extend(batch_df.collect())
    job.catch_up()
    assert "junk" in str(batch_rows)
    assert "1,pay,t,100" not in str(batch_rows) and "t,card,101" not in str(batch_rows)


def test_sources_share_spark_jobs_for_numbering_rejected_lines(spark, job_after):
    job = job_after("a", ["1,pay,t,100", "junk"], ["junk"])
    job.job.process = lambda *_: None
    # Eight jobs to populate the cache and count the splits, then a broadcast and a write per source.
    assert 0 < count_spark_jobs(spark, job) <= 8 + 2 * len(SOURCES)


def test_results_are_shuffled_only_once_a_later_batch_can_correct_them(
    job_after, capsys
):
    orders = ["1,pay,t,100", "1,pay,t,100", "2,pay,u,100"]
    initial_df = job_after("a", orders, ["t,card,200", "v,card,50"]).run_to_end()
    initial_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    unmatched = [("u", "unmatched_payment"), ("v", "unmatched_receipt")]
    out_of_band = [("t", "unmatched_payment"), ("t", "unmatched_receipt")]
    assert collect_sorted_rows(initial_df, "tx_id", "status") == [
        *out_of_band,
        *unmatched,
    ]
    corrected_df = job_after("b", [], ["t,card,101"]).run_to_end()
    assert collect_sorted_rows(corrected_df, "tx_id", "status") == [
        ("t", "matched"),
        *unmatched,
    ]


def test_rejects_keep_line_numbers_across_file_splits_and_batch_retry(spark, job_after):
    orders = [f"{n},pay,t{n},100" if n % 30 else "junk" for n in range(1, 101)]
    receipts = [f"t{n},card,101" if n % 45 else "" for n in range(1, 101)]
    failing_job = job_after("a", orders, receipts)
    original_process = failing_job.process

    def write_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    failing_job.process = write_then_fail
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        with pytest.raises(StreamingQueryException, match="power cut"):
            failing_job.catch_up()
        job = job_after("b", ["30,pay,t30,100", "junk"], [])
        counts_df = job.run_to_end().groupBy("status").count()
    assert collect_sorted_rows(counts_df) == [
        ("matched", 97),
        ("unmatched_payment", 1),
        ("unmatched_receipt", 1),
    ]
    rejects = (
        collect_sorted_rows(job.quarantines[source].read(), "file_name", "line_no")
        for source in SOURCES
    )
    assert [
        [(Path(file_name).name, line_no) for file_name, line_no in rows]
        for rows in rejects
    ] == [
        [("a", 30), ("a", 60), ("a", 90), ("b", 2)],
        [("a", 45), ("a", 90)],
    ]


def test_malformed_lines_are_quarantined_per_source_when_file_names_collide(
    spark, tmp_path, output
):
    landed_lines = [
        ("order", "a", 1, "1,pay,t,100"),
        ("order", "a", 2, "1,pay,t,100"),
        ("order", "a", 3, "2,pay,,100"),
        ("order", "a", 4, "x,pay,u,100"),
        ("order", "gaps", 7, None),
        ("order", "gaps", 9, ""),
        ("order", "gaps", 9, ""),
        ("order", None, 1, "junk"),
        ("receipt", "a", 1, "t,,101"),
        ("receipt", "a", 2, "1,pay,t,100"),
    ]
    data_dir = write_tables(
        tmp_path, {LANDED_LINES: add_sequence_numbers(landed_lines)}
    )
    streams = {
        source: stream_restored_lines(spark, data_dir, source) for source in SOURCES
    }
    job = TextParsingJob(Reconciliation, streams, output)
    assert collect_sorted_rows(job.run_to_end(), "tx_id", "status", "pay_channel") == [
        ("t", "matched", None)
    ]
    columns = ("file_name", "line_no", "line", "reason")
    assert collect_sorted_rows(job.quarantines[ORDER].read(), *columns) == [
        ("a", 4, "x,pay,u,100", "bad_id"),
        ("gaps", 7, None, "too_few_fields"),
        ("gaps", 9, "", "too_few_fields"),
        ("gaps", 9, "", "too_few_fields"),
    ]
    assert collect_sorted_rows(job.quarantines[RECEIPT].read(), *columns) == [
        ("a", 2, "1,pay,t,100", "bad_time")
    ]
