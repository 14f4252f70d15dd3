"""Run a predefined corpus query on a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktide.llm import queries
from clicktide.session import build_session
from clicktide.sinks.outputs import JobOutputs

QUERIES = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m clicktide.llm", description=__doc__
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--tables", required=True, metavar="PATH")
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="the job's own folder"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    outputs = JobOutputs(spark, args.output, args.name)
    return outputs.replace("result", QUERIES[args.name](spark, args.tables))


if __name__ == "__main__":
    arguments = parse_args()
    with build_session(f"clicktide {arguments.name}") as session:
        run(session, arguments)
