"""Command-line interface: one subcommand per job, with flags for inputs, output and thresholds."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs import files, ingest, loads, reports
from clicktide.queries.catalog import all_queries
from clicktide.session import build_session
from clicktide.settings import add_setting_flags, collect_settings, parse_duration
from clicktide.sinks.outputs import JobOutputs, with_label
from clicktide.sources import formats
from clicktide.sources.tables import (
    ACCESS_LOG,
    AD_CLICK_LOG,
    APP_EVENTS,
    BEHAVIOR_LOG,
    LANDED_LINES,
    LOGIN_LOG,
    ORDER_LOG,
    RECEIPT_LOG,
    Table,
)
from clicktide.sources.text import read_lines, read_numbered_lines, stream_lines
from clicktide.sources.topic import Subscription
from clicktide.streaming import (
    ads,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    sessions,
    topics,
    traffic,
)
from clicktide.streaming.job import StreamJob
from clicktide.streaming.text import TextParsingJob

Reader = Callable[[SparkSession, str], DataFrame]

FEED_LINE_FORMATS = {
    ACCESS_LOG: formats.ACCESS,
    AD_CLICK_LOG: formats.AD_CLICK,
    BEHAVIOR_LOG: formats.BEHAVIOR,
    LOGIN_LOG: formats.LOGIN,
    ORDER_LOG: formats.ORDER,
    RECEIPT_LOG: formats.RECEIPT,
}


class BatchCommand:
    """Runs ``job(*inputs, output, **settings)``, reading each input from the path in its flag."""

    def __init__(self, job: Callable[..., DataFrame], **inputs: Reader) -> None:
        self.job, self.inputs = job, inputs

    def add_flags(self, parser: argparse.ArgumentParser) -> None:
        for name in self.inputs:
            parser.add_argument(f"--{name}", required=True, metavar="PATH")

    def run(self, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        input_dfs = (
            reader(spark, getattr(args, name)) for name, reader in self.inputs.items()
        )
        return self.job(*input_dfs, args.output, **collect_settings(args, self.job))


class StreamCommand:
    """Runs a streaming job on directories of Parquet or raw text files."""

    def __init__(self, job: type[StreamJob], **inputs: Table) -> None:
        self.job, self.inputs = job, inputs

    def add_flags(self, parser: argparse.ArgumentParser) -> None:
        self.add_source_flags(parser)
        mode_group = parser.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--every",
            type=parse_duration,
            metavar="DURATION",
            help="keep running and look for input at this interval, instead of ending with it",
        )
        mode_group.add_argument(
            "--leave-open",
            action="store_true",
            help="stop when caught up, but do not deliver what is still waiting for more input",
        )

    def add_source_flags(self, parser: argparse.ArgumentParser) -> None:
        for name, table in self.inputs.items():
            parser.add_argument(
                f"--{name}", required=True, metavar="PATH", help=table.schema
            )
        parser.set_defaults(text=False, files_per_batch=None)
        if all(table in FEED_LINE_FORMATS for table in self.inputs.values()):
            parser.add_argument(
                "--text", action="store_true", help="the input is raw text"
            )
        if not self.job.by_arrival:
            help_text = "default: as many as make 64 MiB per shuffle partition"
            parser.add_argument(
                "--files-per-batch", type=int, metavar="N", help=help_text
            )

    def build(
        self, spark: SparkSession, args: argparse.Namespace, **settings
    ) -> StreamJob:
        paths = {table: getattr(args, name) for name, table in self.inputs.items()}
        if args.text:
            batch_args = args.files_per_batch, self.job.by_arrival
            line_streams = {
                FEED_LINE_FORMATS[t]: stream_lines(spark, path, *batch_args)
                for t, path in paths.items()
            }
            return TextParsingJob(self.job, line_streams, args.output, **settings)
        if self.job.by_arrival:
            streams = (
                table.stream_path_by_arrival(spark, path)
                for table, path in paths.items()
            )
        else:
            streams = (
                t.stream_path(spark, path, args.files_per_batch)
                for t, path in paths.items()
            )
        return self.job(*streams, args.output, **settings)

    def run(self, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        job = self.build(spark, args, **collect_settings(args, self.job))
        if args.every is None and not args.leave_open:
            return job.run_to_end()
        job.start(args.every).awaitTermination()
        return job.result()


class TopicCommand(StreamCommand):
    """Runs a streaming job on a topic."""

    def add_source_flags(self, parser: argparse.ArgumentParser) -> None:
        add_setting_flags(parser, Subscription)

    def build(
        self, spark: SparkSession, args: argparse.Namespace, **settings
    ) -> StreamJob:
        subscription = Subscription(**collect_settings(args, Subscription))
        return self.job(spark, subscription, args.output, **settings)


def write_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run a predefined query on a directory of tables and write the output to ``result``."""
    return JobOutputs(spark, output, name).replace(
        "result", all_queries()[name](spark, data_dir)
    )


@dataclass(frozen=True)
class QueryCommand:
    job: Callable[..., DataFrame] = write_query

    def add_flags(self, parser: argparse.ArgumentParser) -> None:
        query_names = sorted(all_queries())
        parser.add_argument(
            "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
        )
        parser.add_argument("--tables", required=True, metavar="PATH")

    def run(self, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return self.job(spark, args.name, args.tables, args.output)


COMMANDS = {
    "ingest": BatchCommand(ingest.ingest, input=read_lines),
    "validate-files": BatchCommand(ingest.validate_files, input=LANDED_LINES.read_path),
    "publish": BatchCommand(ingest.publish_lines, input=read_lines),
    "hot-items": BatchCommand(files.hot_items, input=read_lines),
    "hot-urls": BatchCommand(files.hot_urls, input=read_lines),
    "page-views": BatchCommand(files.page_views, input=read_lines),
    "unique-visitors": BatchCommand(files.unique_visitors, input=read_lines),
    "province-clicks": BatchCommand(files.province_clicks, input=read_lines),
    "login-failures": BatchCommand(files.login_failures, input=read_numbered_lines),
    "order-timeouts": BatchCommand(files.order_timeouts, input=read_numbered_lines),
    "match-receipts": BatchCommand(
        files.match_receipts, orders=read_numbered_lines, receipts=read_numbered_lines
    ),
    "merge-traffic": BatchCommand(
        loads.merge_hourly_traffic, input=BEHAVIOR_LOG.read_path
    ),
    "merge-orders": BatchCommand(loads.merge_order_status, input=ORDER_LOG.read_path),
    "alert-feed": BatchCommand(
        reports.alert_feed,
        logins=LOGIN_LOG.read_path,
        clicks=AD_CLICK_LOG.read_path,
        orders=ORDER_LOG.read_path,
    ),
    "settlement-ledger": BatchCommand(
        reports.settlement_ledger,
        orders=ORDER_LOG.read_path,
        receipts=RECEIPT_LOG.read_path,
    ),
    "visitor-rollup": BatchCommand(
        reports.visitor_rollup, input=BEHAVIOR_LOG.read_path
    ),
    "recommend-items": BatchCommand(
        reports.recommend_items, input=BEHAVIOR_LOG.read_path
    ),
    "score-buyers": BatchCommand(reports.score_buyers, input=BEHAVIOR_LOG.read_path),
    "score-floods": BatchCommand(reports.score_floods, input=AD_CLICK_LOG.read_path),
    "predict-buyers": BatchCommand(
        reports.predict_buyers, input=BEHAVIOR_LOG.read_path
    ),
    "predict-floods": BatchCommand(
        reports.predict_floods, input=AD_CLICK_LOG.read_path
    ),
    "hot-items-stream": TopicCommand(items.HotItems),
    "topic-landing": TopicCommand(topics.TopicLanding),
    "topic-tail": TopicCommand(topics.TopicTail),
    "hot-urls-stream": StreamCommand(pages.HotUrls, input=ACCESS_LOG),
    "dedupe-stream": StreamCommand(traffic.DistinctEvents, input=BEHAVIOR_LOG),
    "traffic-stream": StreamCommand(traffic.HourlyTraffic, input=BEHAVIOR_LOG),
    "page-views-stream": StreamCommand(traffic.PageViewsAtClose, input=BEHAVIOR_LOG),
    "running-visitors-stream": StreamCommand(
        traffic.RunningVisitors, input=BEHAVIOR_LOG
    ),
    "sessions-stream": StreamCommand(sessions.VisitorSessions, input=BEHAVIOR_LOG),
    "channel-counts-stream": StreamCommand(marketing.ChannelCounts, input=APP_EVENTS),
    "total-counts-stream": StreamCommand(marketing.TotalCounts, input=APP_EVENTS),
    "province-clicks-stream": StreamCommand(ads.ProvinceClicks, input=AD_CLICK_LOG),
    "capped-clicks-stream": StreamCommand(ads.CappedProvinceClicks, input=AD_CLICK_LOG),
    "click-blacklist-stream": StreamCommand(ads.ClickBlacklist, input=AD_CLICK_LOG),
    "ad-reach-stream": StreamCommand(ads.AdReach, input=AD_CLICK_LOG),
    "login-pairs-stream": StreamCommand(logins.LoginFailPairs, input=LOGIN_LOG),
    "login-arrivals-stream": StreamCommand(logins.LoginFailArrivals, input=LOGIN_LOG),
    "login-bursts-stream": StreamCommand(logins.LoginFailBursts, input=LOGIN_LOG),
    "login-spray-stream": StreamCommand(logins.LoginSpray, input=LOGIN_LOG),
    "order-status-stream": StreamCommand(orders.OrderStatus, input=ORDER_LOG),
    "order-timeouts-stream": StreamCommand(orders.OrderTimeouts, input=ORDER_LOG),
    "reconcile-stream": StreamCommand(
        payments.Reconciliation, orders=ORDER_LOG, receipts=RECEIPT_LOG
    ),
    "match-receipts-stream": StreamCommand(
        payments.ReceiptMatches, orders=ORDER_LOG, receipts=RECEIPT_LOG
    ),
    "query": QueryCommand(),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        job_doc = inspect.getdoc(command.job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_flags(subparser)
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="the job's own folder"
        )
        add_setting_flags(subparser, command.job)
        subparser.add_argument(
            "--show", type=int, metavar="N", help="also print N rows of the result"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command in the given Spark session and return its main result."""
    result_df = COMMANDS[args.command].run(spark, args)
    if args.show:
        with_label(result_df, args.command).show(args.show, truncate=False)
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session(f"clicktide {args.command}") as spark:
        run(spark, args)
