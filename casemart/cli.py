"""Command-line interface: `python -m casemart COMMAND ...` or `spark-submit casemart/__main__.py COMMAND ...`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from casemart.jobs.bronze_batches import run_batch_load
from casemart.jobs.dashboard import run_dashboard_refresh
from casemart.jobs.full_refresh import run_full_refresh
from casemart.jobs.gated_refresh import run_gated_refresh
from casemart.jobs.gold_upserts import run_attribute_merge, run_feed_merge
from casemart.jobs.marts import run_marts
from casemart.jobs.pull import run_backfill, run_pull
from casemart.jobs.quarantine import run_quarantine
from casemart.jobs.raw_zone import run_landing
from casemart.jobs.star_check import run_star_check
from casemart.jobs.stored_star import run_gold_export, run_star_merge
from casemart.jobs.unpack import run_unpack
from casemart.jobs.validation import run_validation
from casemart.plans.star.issues import FactOptions
from casemart.queries import QUERIES, describe_queries
from casemart.session import build_session
from casemart.sources.storage import scratch
from casemart.sources.tables import FILES_PER_BATCH, write_table
from casemart.streaming.event_log import run_event_log
from casemart.streaming.event_state import run_event_state
from casemart.streaming.file_arrival import run_file_arrival
from casemart.streaming.intake_monitor import INTAKE_LIMIT, run_intake_monitor
from casemart.streaming.owner_workload import run_owner_workload
from casemart.streaming.risk_alerts import run_risk_alerts
from casemart.streaming.star_arrival import run_feed_arrival, run_star_arrival
from casemart.views import register_views


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> dict[str, int] | None:
    """Run a named query and show its first rows, or write the full result as a Parquet table."""
    result_df = QUERIES[name](spark, data_dir)
    if output_dir is None:
        return result_df.show()
    return {name: write_table(result_df, output_dir, name)}


def run_sql(
    spark: SparkSession,
    statement: str,
    bronze_dir: str,
    mart_dir: str | None = None,
    output_dir: str | None = None,
) -> dict[str, int] | None:
    """Run a Spark SQL statement on the bronze tables and exported marts, then preview or write the result."""
    register_views(spark, bronze_dir, mart_dir)
    if output_dir is None:
        return spark.sql(statement).show(truncate=False)
    return {"result": write_table(spark.sql(statement), output_dir, "result")}


def run_preview(
    spark: SparkSession, bronze_dir: str, mart_dir: str | None = None, rows: int = 3
) -> None:
    """Show the first rows of every bronze table and exported mart."""
    for name in register_views(spark, bronze_dir, mart_dir):
        print(name)
        spark.table(name).show(rows)


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--single-file", action="store_true", help="write each mart as one CSV file")
    add(
        "--report-names",
        action="store_true",
        help="name marts and columns as report models do: fct_Issues, IssueKey",
    )


def _add_mart_options(parser: argparse.ArgumentParser) -> None:
    _add_export_options(parser)
    _add_fact_options(parser)


def _add_fact_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--snapshot",
        type=date.fromisoformat,
        help="measure ages on this day, not the latest creation date",
    )
    add(
        "--unknown-as-null",
        dest="unknown_as_zero",
        action="store_false",
        help="leave unknown durations null",
    )
    add(
        "--status-from-events",
        action="store_true",
        help="take a missing status from the last event",
    )
    add(
        "--distinct-owners",
        action="store_true",
        help="count different users instead of owner rows",
    )
    add(
        "--epoch-seconds",
        action="store_true",
        help="also read ten-digit times, as epoch seconds",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casemart", description="Issue-log analytics on Spark."
    )
    parser.add_argument("--master", help="where Spark runs, such as local[*]")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for arg_name in positional_args:
            command.add_argument(arg_name)
        return command

    def add_stream_command(
        name: str, handler: Callable, source_arg: str
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler, source_arg, "output_dir", "state_dir")
        if source_arg == "landing_dir":
            command.add_argument(
                "--files-per-batch",
                type=int,
                default=FILES_PER_BATCH,
                help="files to take at a time",
            )
        command.add_argument(
            "--every",
            help="keep running and look for files at this interval, such as '1 minute'",
        )
        return command

    add_command("unpack", run_unpack, "input_dir", "bronze_dir")
    _add_mart_options(add_command("marts", run_marts, "bronze_dir", "mart_dir"))
    _add_fact_options(
        add_command("dashboard", run_dashboard_refresh, "bronze_dir", "dashboard_dir")
    )
    full_refresh = add_command(
        "full-refresh", run_full_refresh, "input_dir", "output_dir"
    )
    full_refresh.add_argument(
        "--with-dashboard", action="store_true", help="refresh the dashboard tables too"
    )
    _add_mart_options(full_refresh)
    add_command("validate", run_validation, "bronze_dir", "silver_dir")
    _add_mart_options(
        add_command("gated-refresh", run_gated_refresh, "bronze_dir", "output_dir")
    )
    add_command("check-star", run_star_check, "mart_dir", "dashboard_dir")
    add_command("land", run_landing, "input_dir", "raw_dir")
    add_command("quarantine", run_quarantine, "input_dir", "output_dir")
    add_command("load-files", run_batch_load, "input_dir", "bronze_dir").add_argument(
        "files", nargs="*"
    )
    add_command("pull", run_pull, "feed_dir", "output_dir")
    add_command("backfill", run_backfill, "feed_dir", "output_dir")
    add_command("merge-feed", run_feed_merge, "bronze_dir", "feed_dir", "gold_dir")
    add_command(
        "merge-attributes", run_attribute_merge, "bronze_dir", "input_dir", "gold_dir"
    )
    merge = add_command("merge", run_star_merge, "gold_dir")
    merge.add_argument(
        "--bronze-dir",
        help="start a new star from these tables, through the quality gate",
    )
    merge.add_argument("--feed-dir", help="merge the API versions in this folder")
    merge.add_argument("--input-dir", help="merge the files delivered to this folder")
    _add_export_options(
        add_command("export-gold", run_gold_export, "gold_dir", "mart_dir")
    )

    add_stream_command("stream-files", run_star_arrival, "landing_dir")
    add_stream_command("stream-feed", run_feed_arrival, "feed_dir")
    add_stream_command("stream-fact", run_file_arrival, "landing_dir")
    add_stream_command("stream-event-log", run_event_log, "landing_dir")
    add_stream_command("stream-event-state", run_event_state, "bronze_dir")
    add_stream_command("stream-workload", run_owner_workload, "feed_dir")
    add_stream_command("stream-risk-alerts", run_risk_alerts, "feed_dir")
    monitor = add_stream_command("stream-intake", run_intake_monitor, "landing_dir")
    monitor.add_argument(
        "--intake-limit",
        type=int,
        default=INTAKE_LIMIT,
        help="deliveries per hour that are normal",
    )

    query = add_command("query", run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command list"
    )
    query.add_argument("data_dir")
    query.add_argument("output_dir", nargs="?")
    sql = add_command("sql", run_sql, "statement", "bronze_dir")
    sql.add_argument("mart_dir", nargs="?")
    sql.add_argument(
        "--output-dir", help="write the whole result to this folder as result.parquet"
    )
    preview = add_command("preview", run_preview, "bronze_dir")
    preview.add_argument("mart_dir", nargs="?")
    preview.add_argument("--rows", type=int, default=3, help="rows to show per table")
    add_command("list", describe_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print any row counts it returns as JSON."""
    kwargs = vars(_parser().parse_args(argv))
    handler = kwargs.pop("run")
    master = kwargs.pop("master")
    if handler is describe_queries:
        print(describe_queries())
        return
    if "snapshot" in kwargs:
        kwargs["options"] = FactOptions(
            **{field.name: kwargs.pop(field.name) for field in fields(FactOptions)}
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master=master)
    with scratch(spark):
        result = handler(spark, **kwargs)
    if isinstance(result, dict):
        print(json.dumps(result))
