"""End-to-end job tests that run the CLI on synthetic input files."""

import gzip
from pathlib import Path

import pytest

from clicktide import cli
from clicktide.functions.time import MINUTE, SECOND
from clicktide.jobs import ingest, loads
from clicktide.operators.bands import Band
from clicktide.operators.windows import Sliding
from clicktide.session import configured
from clicktide.settings import format_setting, parse_setting
from clicktide.sources.formats import AD_CLICK, LOGIN
from clicktide.sources.tables import BEHAVIOR_LOG, LANDED_LINES, ORDER_LOG
from clicktide.sources.text import (
    read_lines,
    read_numbered_lines,
    get_rejected_lines,
    stream_restored_lines,
    read_restored_lines,
)
from clicktide.streaming.ads import ProvinceClicks
from clicktide.streaming.text import TextParsingJob
from tests.support import FileStreamSource, at, feed, collect_sorted_rows

BEHAVIOR_LINES = ["1,7,1,pv,60", "2,7,1,pv,61", "", "+2,8,1,pv,62", "3,8,1,buy,63"]
ACCESS_LINE = "192.0.2.1 - - 09/03/2025:02:30:00 +0800 GET /"


@pytest.fixture
def run(spark, output):
    def run_command(*args, output_dir=output):
        return cli.run(
            spark,
            cli.build_parser().parse_args([*map(str, args), "--output", output_dir]),
        )

    return run_command


@pytest.fixture
def deliver(tmp_path):
    def write_lines(relative_path, lines):
        path = tmp_path / relative_path
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        return path.parent

    return write_lines


def test_hot_items_overwrites_reports_and_quarantine_on_rerun(
    spark, run, deliver, output
):
    input_dir = deliver("in/a.csv", BEHAVIOR_LINES)
    run("hot-items", "--input", input_dir)
    run("hot-items", "--input", input_dir, "--window", "2m/1m", "--top", 1)
    report_text = "".join(
        path.read_text() for path in sorted(Path(output, "reports").glob("part-*"))
    )
    assert report_text == "".join(
        f"1970-01-01 00:0{m}:00.0\nNo1: item=7 views=2\n\n" for m in (2, 3)
    )
    assert spark.read.parquet(f"{output}/rankings").count() == 2
    quarantine_df = spark.read.parquet(f"{output}/quarantine/behavior")
    assert collect_sorted_rows(quarantine_df, "line_no", "line", "reason") == [
        (3, "", "too_few_fields")
    ]


@pytest.mark.parametrize(
    ("command", "lines", "column", "values"),
    [
        ("page-views --size 2s", BEHAVIOR_LINES, "pv", [1, 2]),
        ("unique-visitors", BEHAVIOR_LINES, "uv", [2]),
        ("hot-urls --window 5s/5s", [ACCESS_LINE], "window_end", [at(9005)]),
        ("province-clicks --window 1m/1m", ["1,1,,town,5", "1,1,,town,6"], "cnt", [2]),
        (
            "login-failures --within 4s",
            ["1,a,fail,0", "1,a,fail,4", "1,a,fail,9"],
            "seq",
            [2],
        ),
        (
            "order-timeouts --within 1m",
            ["1,create,,0", "1,pay,t,60"],
            "status",
            ["timeout"],
        ),
    ],
)
def test_batch_jobs_apply_threshold_options(
    run, deliver, command, lines, column, values
):
    result_df = run(*command.split(), "--input", deliver("in/a.txt", lines))
    assert collect_sorted_rows(result_df, column) == list(zip(values))


def test_match_receipts_joins_two_inputs_and_shows_labeled_output(run, deliver, capsys):
    orders_dir = deliver("o/a.csv", ["1,pay,t,100"])
    receipts_dir = deliver("r/a.csv", ["t,card,109"])
    input_args = ["--orders", orders_dir, "--receipts", receipts_dir]
    run("match-receipts", *input_args, "--band", "0s/9s", "--show", 5)
    assert "|match-receipts|1      |1          |t    |" in capsys.readouterr().out


def test_stream_job_consumes_published_records_without_broker(
    run, deliver, tmp_path, output
):
    records_df = run(
        "publish", "--input", deliver("in/a.csv", BEHAVIOR_LINES), "--topic", "views"
    )
    assert collect_sorted_rows(records_df) == [
        ("views", None, line) for line in sorted(BEHAVIOR_LINES)
    ]
    source_args = ["--stored", f"{output}/views", "--start", "earliest"]
    leaderboard_df = run(
        "hot-items-stream",
        *source_args,
        "--window",
        "1h/1h",
        output_dir=str(tmp_path / "board"),
    )
    assert collect_sorted_rows(leaderboard_df, "rank", "item_id", "cnt") == [
        (1, 7, 2),
        (2, 8, 1),
    ]


def test_leave_open_does_not_flush_pending_timeouts(spark, run, tmp_path):
    source = FileStreamSource(spark, tmp_path, ORDER_LOG)
    source.deliver_events((1, "create", "", at(0)))
    assert run("order-status-stream", "--input", source.path, "--leave-open").isEmpty()
    assert collect_sorted_rows(
        run("order-status-stream", "--input", source.path), "status"
    ) == [("timeout",)]


def test_query_command_writes_named_query(run, shop_dir):
    assert run("query", "page_views", "--tables", shop_dir).count() == 72


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out


@pytest.mark.parametrize(
    "value", [90 * SECOND, Sliding(MINUTE, SECOND / 2), Band(0 * SECOND, MINUTE)]
)
def test_settings_round_trip(value):
    assert parse_setting(type(value), format_setting(value)) == value


@pytest.mark.parametrize("window", ["1h", "1h/7m", "1hour/5m"])
def test_invalid_settings_are_rejected_before_spark_starts(window):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["hot-items", "--input", "in", "--output", "out", "--window", window])


def test_lines_are_numbered_across_splits_and_files(spark, deliver):
    input_dir = deliver("in/b.txt", [f"b{number}" for number in range(1, 501)])
    (input_dir / "a.txt.gz").write_bytes(gzip.compress(b"a1\r\na2\r\n"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = collect_sorted_rows(
            read_numbered_lines(spark, str(input_dir)), "seq", "line_no", "line"
        )
    assert lines == [
        (1, 1, "a1"),
        (2, 2, "a2"),
        *((n + 2, n, f"b{n}") for n in range(1, 501)),
    ]


def test_rejected_lines_are_numbered_across_splits(spark, deliver):
    input_dir = deliver(
        "in/a.txt", ["1,a,fail,5" if n % 70 else "junk" for n in range(1, 501)]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        rejected_rows = collect_sorted_rows(
            get_rejected_lines(read_lines(spark, str(input_dir)), LOGIN), "line_no"
        )
    assert rejected_rows == list(zip(range(70, 501, 70)))


def test_rejected_lines_from_restored_files_keep_original_file_and_line_number(
    spark, shop_dir, output
):
    columns = ("file_name", "line_no", "line", "reason")
    landed_df = LANDED_LINES.read(spark, shop_dir).filter("feed = 'ad_click'")
    expected = collect_sorted_rows(AD_CLICK.rejected(landed_df), *columns)
    rejected_df = get_rejected_lines(
        read_restored_lines(spark, shop_dir, AD_CLICK), AD_CLICK
    )
    job = TextParsingJob(
        ProvinceClicks,
        {AD_CLICK: stream_restored_lines(spark, shop_dir, AD_CLICK)},
        output,
    )
    job.run_to_end()
    assert expected and collect_sorted_rows(rejected_df, *columns) == expected
    assert collect_sorted_rows(job.quarantines[AD_CLICK].read(), *columns) == expected


@pytest.mark.parametrize(
    ("command", "first", "second", "column", "values"),
    [
        ("login-pairs-stream", "1,a,fail,0", "1,a,fail,1", "seq", [3]),
        ("order-timeouts-stream", "1,create,,0", "1,pay,t,9", "status", ["paid"]),
        ("order-status-stream", "1,pay,t,900", "1,create,,0", "status", ["paid_late"]),
        ("click-blacklist-stream --max-clicks 1", "1,1,,,0", "1,1,,,1", "seq", [3]),
        ("hot-urls-stream --window 5s/5s", ACCESS_LINE, ACCESS_LINE, "cnt", [2]),
    ],
)
def test_stream_commands_read_text_files_and_resume(
    spark, run, deliver, output, command, first, second, column, values
):
    for name, lines in (("in/b.txt", [first]), ("in/a.txt", ["junk", second])):
        result_df = run(*command.split(), "--text", "--input", deliver(name, lines))
    assert collect_sorted_rows(result_df, column) == list(zip(values))
    [rejected_row] = spark.read.parquet(
        f"{output}/quarantine", recursiveFileLookup=True
    ).collect()
    assert (
        Path(rejected_row.file_name).name,
        rejected_row.line_no,
        rejected_row.line,
    ) == ("a.txt", 1, "junk")


def test_text_reconcile_uses_earliest_event_per_transaction_even_if_it_arrives_late(
    run, deliver
):
    receipts_dir = deliver("r/a.txt", ["t,card,103", "t,,103"])
    for name, line in (("o/a.txt", "1,pay,t,200"), ("o/b.txt", "2,refund,t,100")):
        result_df = run(
            "reconcile-stream",
            "--text",
            "--orders",
            deliver(name, [line]),
            "--receipts",
            receipts_dir,
        )
    assert collect_sorted_rows(result_df, "status", "order_id", "pay_channel") == [
        ("matched", 2, None)
    ]


def test_ingest_loads_appended_lines_and_rejects_modified_file(run, deliver):
    lines = [f"{user_id},a,fail,5" for user_id in range(1, 6)]
    run("ingest", "--feed", "login", "--input", deliver("in/a.csv", lines[:2]))
    deliver("in/b.csv", lines[4:])
    loaded_df = run(
        "ingest", "--feed", "login", "--input", deliver("in/a.csv", lines[:4])
    )
    assert collect_sorted_rows(loaded_df, "seq", "user_id") == [
        (n, n) for n in range(1, 6)
    ]
    with pytest.raises(ingest.SourceFileChangedError, match="b.csv"):
        run(
            "ingest",
            "--feed",
            "login",
            "--input",
            deliver("in/b.csv", [f"{lines[4]}0"]),
        )


def test_ingest_loads_new_landed_lines_from_known_file(spark, output):
    lines_df = feed(
        spark, LANDED_LINES, [("login", "a", n, "1,a,fail,5") for n in (1, 3, 2, 4, 5)]
    )
    for predicate, expected_count in (
        ("seq <= 2", 2),
        ("seq <= 4", 4),
        ("seq >= 4", 5),
    ):
        loaded_df = ingest.ingest(lines_df.filter(predicate), output, feed=LOGIN)
        assert collect_sorted_rows(loaded_df, "seq") == list(
            zip(range(1, expected_count + 1))
        )


def test_ingest_loads_each_file_once(spark, run, deliver, output):
    input_dir = deliver("in/a.csv", ["1,a,fail,5", "x,a,fail,5"])
    for _ in range(2):
        assert run("ingest", "--feed", "login", "--input", input_dir).count() == 2
    deliver("in/0.csv", ["2,a,success,6"])
    loaded_df = run("ingest", "--feed", "login", "--input", input_dir)
    assert collect_sorted_rows(loaded_df, "seq", "status") == [
        (1, "ok"),
        (2, "bad_id"),
        (3, "ok"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/records"), "user_id") == [
        (1,),
        (2,),
    ]
    [rejected_row] = spark.read.parquet(f"{output}/quarantine").collect()
    assert (
        Path(rejected_row.file_name).name,
        rejected_row.line_no,
        rejected_row.line,
    ) == ("a.csv", 2, "x,a,fail,5")


def test_stream_consumes_ingested_records_incrementally(run, deliver, tmp_path, output):
    for name in ("a", "b"):
        run(
            "ingest",
            "--feed",
            "login",
            "--input",
            deliver(f"in/{name}.csv", ["1,a,fail,5"]),
        )
        source_args = ["--input", f"{output}/records"]
        warnings_df = run(
            "login-arrivals-stream", *source_args, output_dir=str(tmp_path / "live")
        )
    assert collect_sorted_rows(warnings_df, "seq", "user_id") == [(2, 1)]


def test_ingest_fails_on_row_count_mismatch_and_can_be_retried(
    spark, output, monkeypatch
):
    lines_df = feed(
        spark, LANDED_LINES, [("login", "a", 1, "1,a,fail,5"), ("login", "a", 2, "")]
    )
    empty_df = LOGIN.accepted(lines_df).limit(0)
    with monkeypatch.context() as patch, pytest.raises(ingest.RowCountMismatchError):
        patch.setattr(LOGIN, "accepted", lambda _: empty_df)
        ingest.ingest(lines_df, output, feed=LOGIN)
    assert ingest.ingest(lines_df, output, feed=LOGIN).count() == 2


def test_strict_validation_quarantines_entire_file(spark, output):
    lines = [
        ("receipt", "a", 1, "t,card,5"),
        ("receipt", "a", 2, "t"),
        ("receipt", "b", 1, ",,5"),
    ]
    ingest.validate_files(feed(spark, LANDED_LINES, lines), output)
    labeled_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/lines"), "seq", "label"
    )
    assert labeled_rows == [(1, "quarantine"), (2, "quarantine"), (3, "published")]


def test_traffic_merge_is_idempotent_and_rewrites_only_affected_hours(spark, output):
    def merge_load(load_id, *views):
        events_df = feed(
            spark, BEHAVIOR_LOG, [(user_id, 1, 1, "pv", at(s)) for user_id, s in views]
        )
        return collect_sorted_rows(
            loads.merge_hourly_traffic(events_df, output, load=load_id)
        )

    merge_load(1, (1, 0), (1, 3600))
    first_hour_file = sorted(Path(output, "counts").rglob("*.parquet"))[0]
    for _ in range(2):
        assert merge_load(2, (1, 3601), (2, 3602)) == [
            (at(3600), 1, 1, 1, 1),
            (at(7200), 3, 2, 1, 2),
        ]
    assert merge_load(1, (1, 0), (1, 3600)) == [
        (at(3600), 1, 1, 1, 1),
        (at(7200), 3, 2, 1, 2),
    ]
    assert merge_load(3, (2, 3603))[1] == (at(7200), 4, 2, 2, 3)
    assert first_hour_file.exists()


def test_order_merge_upserts_statuses_idempotently(spark, output):
    def merge_load(load_id, *events):
        events_df = feed(
            spark,
            ORDER_LOG,
            [(order_id, event_type, "", at(s)) for order_id, event_type, s in events],
        )
        merged_df = loads.merge_order_status(events_df, output, load=load_id)
        return collect_sorted_rows(merged_df, "order_id", "status", "previous_status")

    merge_load(1, (1, "create", 0), (2, "pay", 0))
    expected = [
        (1, "paid", "timeout"),
        (2, *["create_not_found"] * 2),
        (3, "timeout", None),
    ]
    for _ in range(2):
        assert merge_load(2, (1, "pay", 5), (3, "create", 5)) == expected
    assert merge_load(1, (1, "create", 0), (2, "pay", 0)) == expected
    with pytest.raises(ValueError, match="load 0 cannot be merged after load 2"):
        merge_load(0, (4, "create", 0))
