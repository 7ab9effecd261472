"""Maintain each issue's latest state and resolution time from late and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from casemart.plans.star.status import event_log_aggregates, timed_events
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.storage import (
    exists,
    glob_paths,
    read_text,
    new_work_folder,
    write_text,
)
from casemart.sources.tables import stream_table, table_path
from casemart.streaming.runner import for_each_batch, make_upsert_handler

_SCHEMA = """
    issue_id string, event_rows bigint, first_event_ts timestamp, last_event_ts timestamp,
    last_event_name string, resolution_ts timestamp"""


def get_state_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the issue state table, with one row per issue."""
    return KeyedTable(spark, f"{output_dir}/issue_state", ["issue_id"], _SCHEMA)


def aggregate_issue_states(events_df: DataFrame) -> DataFrame:
    """Aggregate events per issue. Using only count, min and max keeps the state order-independent and fixed-size."""
    aggregates = [
        count("*").alias("event_rows"),
        F.min("event_ts").alias("first_event_ts"),
    ]
    return (
        timed_events(events_df)
        .groupBy("issue_id")
        .agg(*aggregates, *event_log_aggregates())
    )


def _require_append_only(spark: SparkSession, table: str, state_dir: str) -> None:
    """Record one source file and fail if it disappears, since a rebuilt table's events would be double-counted."""
    marker_path = f"{state_dir}/first_source_file"
    if not exists(spark, marker_path):
        write_text(
            spark, marker_path, next(iter(glob_paths(spark, table, "*.parquet")), table)
        )
    elif not exists(spark, read_text(spark, marker_path)):
        raise RuntimeError(
            f"{table} was rebuilt since this stream began. Start with new output and state folders."
        )


def run_event_state(
    spark: SparkSession,
    bronze_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    every: str | None = None,
) -> None:
    """Aggregate new files from the event table and upsert the results into the issue state table.

    The source must be a plain, append-only table. Incremental layers, where a redelivered file
    retracts rows, are rejected, as are rebuilt tables.
    """
    events_df = stream_table(spark, bronze_dir, "src_events")
    _require_append_only(spark, table_path(bronze_dir, "src_events"), state_dir)
    for_each_batch(
        aggregate_issue_states(events_df),
        make_upsert_handler(get_state_table(spark, output_dir)),
        state_dir,
        every,
    )


def stream_event_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return each issue's latest state and resolution time."""
    work_dir = new_work_folder(spark, "event-state")
    run_event_state(spark, data_dir, work_dir, f"{work_dir}/state")
    return get_state_table(spark, work_dir).read()
