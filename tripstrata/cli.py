"""Command-line interface with one subcommand per job, plus ``query`` for the built-in queries.

Each subcommand takes its arguments from its function's signature and its help from the docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata.jobs import (
    chain,
    controls,
    export,
    incremental,
    landing,
    merge,
    refresh,
)
from tripstrata.plans.catalog import all_queries
from tripstrata.sources.layers import write_layer
from tripstrata.streaming import corrections, feed, monitoring
from tripstrata.streaming.landing import stream_bronze

JOBS = (
    chain.ingest_bronze,
    chain.refine_silver,
    chain.publish_daily_metrics,
    chain.run_chain,
    chain.inspect_silver,
    chain.inspection_table,
    export.export_valid_trips,
    refresh.load_strict_bronze,
    refresh.refresh_silver,
    refresh.refresh_gold,
    refresh.full_refresh,
    refresh.count_tables,
    landing.archive_drop_folders,
    landing.validate_drop_folders,
    landing.infer_drop_schemas,
    landing.quarantine_malformed_lines,
    landing.ingest_by_header,
    landing.deduplicate_bronze,
    controls.screen_by_rulebook,
    controls.publish_gated_summary,
    controls.replay_quarantine,
    controls.reconcile,
    incremental.load_history,
    incremental.add_feed,
    incremental.backfill_daily_loads,
    incremental.compact_table,
    merge.load_trip_table,
    merge.merge_corrections,
    merge.merge_backlog,
    stream_bronze,
    feed.stream_silver,
    feed.stream_summary,
    feed.stream_closed_hours,
    feed.stream_late_trips,
    feed.hourly_close_report,
    monitoring.stream_reason_monitor,
    monitoring.stream_fault_slots,
    monitoring.fault_bursts,
    corrections.stream_correction_state,
    corrections.stream_rejected_corrections,
)

SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query, then display or write its result."""
    args = vars(build_parser().parse_args(argv))
    func, spark_conf, num_rows, output = (
        args.pop(key) for key in ("run", "conf", "show", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tripstrata {func.__name__}")
    result = func(
        builder.config(map=SESSION_DEFAULTS | dict(spark_conf)).getOrCreate(), **args
    )

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        write_layer(result, output)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    elif isinstance(result, dict):
        for title, report in result.items():
            print(title)
            report.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tripstrata", description="Layered trip analytics."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    parser.add_argument(
        "--show", type=int, default=30, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--output", help="store the result as this Parquet table, replacing it"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    _add_commands(subparsers, JOBS)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a dataset folder."
    )
    _add_commands(
        query_parser.add_subparsers(metavar="QUERY", required=True),
        all_queries().values(),
    )
    return parser


def _add_commands(subparsers, functions: Iterable[Callable]) -> None:
    for func in functions:
        description = inspect.getdoc(func)
        parser = subparsers.add_parser(
            func.__name__, help=description.splitlines()[0], description=description
        )
        parser.set_defaults(run=func)
        for name, parameter in inspect.signature(func).parameters.items():
            arg_type = _argument_type(parameter.annotation)
            if arg_type and parameter.default is parameter.empty:
                parser.add_argument(name, type=arg_type)
            elif arg_type:
                flag = "--" + name.replace("_", "-")
                default = parameter.default
                parser.add_argument(
                    flag, type=arg_type, default=default, help=f"default: {default}"
                )


def _argument_type(annotation) -> type | None:
    """Return str, int or float for an annotation, or None if the CLI does not support its type."""
    type_args = get_args(annotation)
    base_type = type_args[0] if type(None) in type_args else annotation
    return base_type if base_type in (str, int, float) else None


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
