"""Build a deduplicated, append-only event log from files that each repeat an issue's full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, explode, lit, struct, when

from casemart.functions.timetext import parse_timestamp
from casemart.operators.rows import union_all
from casemart.plans.bronze.documents import parse_files, read_documents
from casemart.sources.journal import Journal
from casemart.sources.landing import DELIVERY_KEY, DeliveryStream
from casemart.sources.storage import new_work_folder
from casemart.sources.tables import FILES_PER_BATCH
from casemart.streaming.runner import (
    append_batch,
    deduplicate_stream,
    for_each_batch,
    read_appended,
)

# Deduplication key for events. Timestamps are compared as instants, regardless of their source format.
EVENT_COLUMNS = (
    "issue_id",
    "event_name",
    "event_ts",
    "triggered_by_user_id",
    "carrier",
)

_SCHEMA = """
    issue_id string, event_name string, event_ts timestamp, triggered_by_user_id string, carrier string,
    rejected struct<file_path: string, delivery_id: bigint, reason: string, raw_text: string>, destination string"""


def _rejection_struct(reason: Column, raw_text: Column) -> Column:
    """Build a struct with a rejected record's delivery key, rejection reason and raw text."""
    return struct(*DELIVERY_KEY, reason.alias("reason"), raw_text.alias("raw_text"))


def route_events(deliveries_df: DataFrame) -> DataFrame:
    """Extract events and assign each a `destination`. Events with unparseable timestamps are marked `rejected`."""
    events_df = read_documents(deliveries_df, ["Id", "events"]).withColumn(
        "entry", explode("events")
    )
    events_df = events_df.filter(col("Id").isNotNull() & col("entry").isNotNull())
    is_rejected = col("event_ts").isNull()
    return events_df.withColumn("event_ts", parse_timestamp("entry.timestamp")).select(
        col("Id").alias("issue_id"),
        col("entry.event").alias("event_name"),
        "event_ts",
        col("entry.by.Id").alias("triggered_by_user_id"),
        "entry.carrier",
        when(
            is_rejected,
            _rejection_struct(lit("unreadable_time"), col("entry.timestamp")),
        ).alias("rejected"),
        when(is_rejected, "quarantine").otherwise("log").alias("destination"),
    )


def _new_malformed_files(deliveries_df: DataFrame) -> DataFrame:
    """Return deduplicated malformed deliveries. They bypass the aggregation so the state store holds only keys."""
    malformed_df = (
        parse_files(deliveries_df)
        .filter(col("defect").isNotNull())
        .dropDuplicates(list(DELIVERY_KEY))
    )
    rejection = _rejection_struct(col("defect"), col("body"))
    return malformed_df.select(
        rejection.alias("rejected"), lit("quarantine").alias("destination")
    )


def run_event_log(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> None:
    """Append deduplicated events from new files to the log and quarantine unparseable files and events.

    The state store tracks which events have been written, so batches never need to scan the log. Any
    batch that quarantines records triggers an alert.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejection_metrics = Observation()
        observed_df = batch_df.observe(
            rejection_metrics, count("rejected").alias("rows")
        )
        append_batch(observed_df, f"{output_dir}/events", batch_id, "destination")
        Journal(spark, output_dir, f"batch-{batch_id}").alert(
            "quarantined_files_and_events", rejection_metrics.get["rows"]
        )

    source = DeliveryStream(spark, landing_dir, state_dir, output_dir)
    deliveries_df = source.rows(files_per_batch)
    deduplicated_df = union_all(
        [
            deduplicate_stream(route_events(deliveries_df)),
            _new_malformed_files(deliveries_df),
        ]
    )
    for_each_batch(deduplicated_df, write_batch, state_dir, every, source.catch_up)


def _read(spark: SparkSession, output_dir: str, destination: str) -> DataFrame:
    return read_appended(spark, f"{output_dir}/events", _SCHEMA).filter(
        col("destination") == destination
    )


def read_event_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the event log, with one row per distinct event."""
    return _read(spark, output_dir, "log").select(*EVENT_COLUMNS)


def read_event_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined records: malformed files and events with unparseable timestamps."""
    return (
        _read(spark, output_dir, "quarantine")
        .select("rejected.*", *EVENT_COLUMNS)
        .drop("event_ts")
    )


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into an event log and return it."""
    work_dir = new_work_folder(spark, "event-log")
    run_event_log(spark, data_dir, work_dir, f"{work_dir}/state")
    return read_event_log(spark, work_dir)
