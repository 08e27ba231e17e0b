"""Command-line interface: analyse raw logs, or run a built-in query and write the result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.catalog import discover_queries
from footfall.functions.clock import MINUTE_MS
from footfall.operators.sessions import SESSION_GAP_MS
from footfall.plans.log_analysis import analyse_logs
from footfall.storage.files import Folder

TABLES_DIR = "_written/tables"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(options)
    except FileExistsError as error:
        parser.exit(1, f"footfall: refusing to overwrite {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Web-session analytics over access logs."
    )
    subparsers = parser.add_subparsers(required=True)

    analyse = subparsers.add_parser(
        "analyse", help="turn access logs into a session report and a client ranking"
    )
    analyse.add_argument(
        "inputs", nargs="+", help="log files, folders or glob patterns"
    )
    analyse.add_argument(
        "output", help="folder in which the output folders are created"
    )
    analyse.add_argument(
        "--plain",
        action="store_true",
        help="the logs are plain text, not gzip archives",
    )
    analyse.add_argument(
        "--layout",
        choices=("text", "csv"),
        default="text",
        help="record layout of both outputs",
    )
    analyse.add_argument(
        "--single-file", action="store_true", help="write each output as one file"
    )
    analyse.add_argument(
        "--gap-minutes",
        type=float,
        default=SESSION_GAP_MS / MINUTE_MS,
        help="a longer pause ends a session (default: %(default)g)",
    )
    analyse.set_defaults(command=_run_analysis)

    query = subparsers.add_parser(
        "query", help="run a ready-made query and write its result as Parquet"
    )
    query.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument(
        "output",
        help=f"folder to create; tables that the query writes stay in {TABLES_DIR}",
    )
    query.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _spark() -> SparkSession:
    return SparkSession.builder.appName("footfall").getOrCreate()


def _run_analysis(options: argparse.Namespace) -> None:
    output = analyse_logs(
        _spark(),
        options.inputs,
        options.output,
        gzipped=not options.plain,
        layout=options.layout,
        single_file=options.single_file,
        gap_ms=round(options.gap_minutes * MINUTE_MS),
    )
    print(f"Session report: {output.report}\nClient ranking: {output.ranking}")


def _run_query(options: argparse.Namespace) -> None:
    spark = _spark()
    Folder(spark, options.output).require_new()
    query = discover_queries()[options.name]
    # Spark ignores paths with a leading underscore, so the output directory still reads as one Parquet table.
    kwargs = (
        {"output": f"{options.output}/{TABLES_DIR}"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    query(spark, options.data_dir, **kwargs).write.parquet(
        options.output, mode="append"
    )


def _list_queries(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    print(
        "\n".join(
            f"{name:30}{summaries[name].replace('`', '')}" for name in sorted(summaries)
        )
    )
